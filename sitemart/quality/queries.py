"""Entry points for data quality checks on the Parquet sources in ``source_dir``.

Queries that write files use the new directory ``output_dir``, or a scratch directory by default.
"""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from sitemart.errors import QualityGateError
from sitemart.frames import create_literal_df
from sitemart.model.sources import COSTS, INCIDENTS, PROGRESS, USAGE
from sitemart.model.spec import Source
from sitemart.operators.aggregate import count_rows
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.queries import dim_date
from sitemart.plans.star import build_star
from sitemart.quality import accounting, audits, constraints, gate, profiles, references
from sitemart.quality.resolution import build_quarantine_cases
from sitemart.sinks.csv_files import read_csv, write_csv
from sitemart.storage.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

DEFAULT_LIMITS = gate.QualitySettings()
TIGHT_LIMITS = gate.QualitySettings(
    reject_threshold=0.01,
    progress_min=5,
    progress_max=95,
    equipment_hours_min=1,
    equipment_hours_max=16,
)


def reject_progress(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine progress reports with an invalid date, percentage or worker count."""
    return _quarantine(spark, source_dir, PROGRESS, output_dir)


def reject_costs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine cost entries with an invalid date or a negative amount."""
    return _quarantine(spark, source_dir, COSTS, output_dir)


def reject_usage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine usage records with an invalid date or out-of-range hours."""
    return _quarantine(spark, source_dir, USAGE, output_dir)


def reject_incidents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine incidents with an invalid date or a negative measure."""
    return _quarantine(spark, source_dir, INCIDENTS, output_dir)


def quarantine_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each run of invalid record versions, with its age and resolution time, if any."""
    return build_quarantine_cases(Batch.from_parquet(spark, source_dir))


def batch_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the superseded, rejected and accepted rows of each source."""
    return accounting.reconcile_row_counts(Batch.from_parquet(spark, source_dir))


def star_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema without publishing it and return its row counts.

    Covers the eleven warehouse tables and four quarantine tables.
    """
    star = build_star(Batch.from_parquet(spark, source_dir))
    counts = count_rows(star.tables | star.rejects)
    return create_literal_df(
        spark, counts.items(), "table_name string, row_count bigint"
    )


def quality_report_json(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved quality report as one row, without the run-specific id and timestamp."""
    report_df = _write_and_read_report(spark, source_dir, DEFAULT_LIMITS, output_dir)
    return report_df.drop("run_id", "generated_at").withColumn(
        "checks", to_json("checks")
    )


def quality_report(
    spark: SparkSession,
    source_dir: str,
    settings: gate.QualitySettings = DEFAULT_LIMITS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the saved quality report as one row per rule, each with the batch-level metrics."""
    report_df = _write_and_read_report(spark, source_dir, settings, output_dir)
    return report_df.selectExpr("*", "explode(checks) AS rule").selectExpr(
        "rule.name AS rule_name",
        "rule.passed",
        "rule.failed_rows",
        "input_rows",
        "accepted_rows",
        "rejected_rows",
        "reject_ratio",
        "passed AS report_passed",
    )


def quality_report_tight_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quality report under stricter thresholds. The same rows are quarantined."""
    return quality_report(spark, source_dir, TIGHT_LIMITS)


def gate_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gate's pass/fail result and any failed rules for each set of thresholds."""
    reports = gate.evaluate_batch(
        Batch.from_parquet(spark, source_dir), DEFAULT_LIMITS, TIGHT_LIMITS
    )
    named_reports = dict(zip(("default", "tight"), reports, strict=True))
    return create_literal_df(
        spark,
        [
            (name, r.passed, ", ".join(r.failed_rules) or None)
            for name, r in named_reports.items()
        ],
        "limits string, passed boolean, failed_rules string",
    )


def repeated_reports_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate same-day progress reports per project."""
    return _count_rule_violations(spark, source_dir, "unique_project_date")


def bad_percentages_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null or out-of-range progress percentages per project."""
    return _count_rule_violations(spark, source_dir, "progress_in_range")


def negative_costs_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cost entries with a negative amount per project."""
    return _count_rule_violations(spark, source_dir, "costs_non_negative")


def bad_hours_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count usage records with null or out-of-range operating hours per project."""
    return _count_rule_violations(spark, source_dir, "equipment_hours_in_range")


def missing_keys_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count ids and dates that fail to resolve to a required foreign key, per project."""
    return _count_rule_violations(spark, source_dir, "required_foreign_keys_present")


def reject_ratio_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's reject ratio and whether it is below the gate's threshold."""
    return profiles.compute_reject_ratio_by_project(
        Batch.from_parquet(spark, source_dir), DEFAULT_LIMITS
    )


def foreign_key_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with ids missing from the master data and flag whether they would abort a load."""
    return references.audit_unresolved_ids(Batch.from_parquet(spark, source_dir))


def join_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate ids in the master data."""
    return audits.find_duplicate_master_ids(Batch.from_parquet(spark, source_dir))


def audit_duplicate_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find (project, date) pairs with more than one progress report."""
    return audits.find_duplicate_project_days(Batch.from_parquet(spark, source_dir))


def audit_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find progress, cost and usage rows with an out-of-range value."""
    batch = Batch.from_parquet(spark, source_dir)
    return union_all(
        audits.find_out_of_range_values(batch, name) for name in audits.RANGE_AUDITS
    )


def audit_progress_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the range audit for planners, reading only the progress source."""
    return audits.find_out_of_range_values(
        Batch.from_parquet(spark, source_dir), "progress_range"
    )


def audit_negative_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the range audit for accountants, reading only the costs source."""
    return audits.find_out_of_range_values(
        Batch.from_parquet(spark, source_dir), "negative_costs"
    )


def audit_equipment_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the range audit for the equipment team, reading only the usage source."""
    return audits.find_out_of_range_values(
        Batch.from_parquet(spark, source_dir), "equipment_hours"
    )


def audit_orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find progress rows with an unknown project or an unparseable date."""
    return audits.find_orphan_progress(Batch.from_parquet(spark, source_dir))


def audit_unchecked_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find references between sites, workers and incidents that conflict with the master data."""
    return audits.find_inconsistent_references(Batch.from_parquet(spark, source_dir))


def audit_project_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find projects whose names are easily confused or would collide in views grouped by name."""
    return audits.find_ambiguous_project_names(Batch.from_parquet(spark, source_dir))


def constraint_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null values in each of the warehouse's NOT NULL columns."""
    batch = Batch.from_parquet(spark, source_dir)
    return constraints.audit_columns(batch, constraints.NOT_NULL).drop("longest_text")


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report values that violate the warehouse's range constraints."""
    batch = Batch.from_parquet(spark, source_dir)
    return constraints.audit_columns(batch, constraints.IN_RANGE).drop("longest_text")


def constraint_type_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report strings and numbers that would overflow their warehouse column types."""
    return constraints.audit_columns(
        Batch.from_parquet(spark, source_dir), constraints.TYPE_FIT
    )


def constraint_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicates on the warehouse's natural keys and composite grains."""
    return constraints.audit_unique_keys(Batch.from_parquet(spark, source_dir))


def date_parsing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, unparseable values and the date range of each of the six date columns."""
    return profiles.profile_date_parsing(Batch.from_parquet(spark, source_dir))


def default_filling_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows filled with each of the four column defaults."""
    return profiles.profile_default_values(Batch.from_parquet(spark, source_dir))


def number_loading_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count accepted values that would be rounded or become null when cast to warehouse types."""
    return profiles.profile_decimal_casts(Batch.from_parquet(spark, source_dir))


def reject_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count quarantined rows by the column that failed validation."""
    return profiles.count_reject_causes(Batch.from_parquet(spark, source_dir))


def daily_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count input rows per date for each of the four transaction sources."""
    return profiles.count_daily_rows(Batch.from_parquet(spark, source_dir))


def landing_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's completeness curve by days between event date and arrival."""
    return profiles.profile_arrival_delays(Batch.from_parquet(spark, source_dir))


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the date dimension's present and missing days per month, exposing mistyped years."""
    return profiles.profile_calendar_coverage(dim_date(spark, source_dir))


def _count_rule_violations(
    spark: SparkSession, source_dir: str, rule: str
) -> DataFrame:
    return profiles.count_violations_by_project(
        Batch.from_parquet(spark, source_dir), rule, DEFAULT_LIMITS
    )


def _write_and_read_report(
    spark: SparkSession,
    source_dir: str,
    settings: gate.QualitySettings,
    output_dir: str | None,
) -> DataFrame:
    """Run the quality gate, write its JSON report even on failure, and read the report back."""
    (report,) = gate.evaluate_batch(Batch.from_parquet(spark, source_dir), settings)
    path = f"{output_dir or create_scratch_dir(spark, 'quality')}/report.json"
    gate.write_report(spark, report, path, run_id=str(uuid4()))
    try:
        report.enforce()
    except QualityGateError as error:
        logger.warning("%s would not be published. %s", source_dir, error)
    return gate.read_reports(spark, path)


def _quarantine(
    spark: SparkSession, source_dir: str, source: Source, output_dir: str | None
) -> DataFrame:
    """Write a source's rejected rows to CSV and read them back."""
    rejected_df = Batch.from_parquet(spark, source_dir).rejects(source)
    path = output_dir or create_scratch_dir(spark, f"{source.name}_rejects")
    write_csv(rejected_df, path)
    return read_csv(spark, path, rejected_df.schema)
