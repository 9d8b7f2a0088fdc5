"""Audits that list invalid rows and keys so that data owners can fix the sources."""

from pyspark.sql import DataFrame

from sitemart.functions.dates import parse_date
from sitemart.functions.numbers import nan_to_null
from sitemart.model.sources import (
    CONTRACTORS,
    COSTS,
    INCIDENTS,
    MASTERS,
    PROGRESS,
    PROJECTS,
    SITES,
    USAGE,
    WORKERS,
)
from sitemart.model.spec import ORDER_COLUMN, Source
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import (
    null_safe_join,
    left_join_lookup,
    inner_join_dimension,
    union_all,
)
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import clean
from sitemart.storage.scratch import materialize

RANGE_AUDITS = {
    "progress_range": (PROGRESS, ("planned_progress_pct", "actual_progress_pct")),
    "negative_costs": (COSTS, ("planned_cost_myr", "actual_cost_myr")),
    "equipment_hours": (USAGE, ("operating_hours",)),
}


def find_duplicate_master_ids(batch: Batch) -> DataFrame:
    """Find duplicate master IDs, which would fan out fact rows in a join to the raw master data.

    A ``version_count`` of 1 means the rows are exact duplicates.
    """

    def count_versions(source: Source) -> DataFrame:
        field_exprs = [
            (
                f"{nan_to_null(field.name)} AS {field.name}"
                if field.is_decimal
                else field.name
            )
            for field in source.fields
        ]
        versions_df = summarize(
            batch.raw(source),
            field_exprs,
            copies="count(*)",
            last=f"max({ORDER_COLUMN})",
        )
        return summarize(
            versions_df,
            [
                f"'{source.name}' AS source_name",
                f"{source.record_key[0]} AS natural_id",
            ],
            row_count="sum(copies)",
            version_count="count(*)",
            last_src_order="max(last)",
        )

    return union_all(map(count_versions, MASTERS)).filter("row_count > 1")


def find_duplicate_project_days(batch: Batch) -> DataFrame:
    """Find project days with multiple progress reports and count their distinct actual values."""
    reports_df = batch.cleaned(PROGRESS).filter("report_date IS NOT NULL")
    return summarize(
        reports_df,
        PROGRESS.record_key,
        row_count="count(*)",
        actual_value_count="count(DISTINCT actual_progress_pct)",
        last_src_order=f"max({ORDER_COLUMN})",
    ).filter("row_count > 1")


def find_out_of_range_values(batch: Batch, audit_name: str) -> DataFrame:
    """Find rows that fail the named audit in ``RANGE_AUDITS``, flagging those later replaced.

    The raw columns are filtered first, so predicate pushdown can skip row groups with no
    violations. A second scan reads only record keys and positions.
    """
    source, columns = RANGE_AUDITS[audit_name]
    when_clauses = " ".join(
        f"WHEN {field.bounds.excludes(field.name)} THEN {field.name}"
        for field in source.pick(*columns)
    )
    is_out_of_range = " OR ".join(
        field.bounds.excludes(field.name) for field in source.pick(*columns)
    )
    flagged_df = clean(batch.raw(source).filter(is_out_of_range), source).selectExpr(
        *dict.fromkeys(
            [ORDER_COLUMN, "project_id", source.date_column, *source.record_key]
        ),
        f"CASE {when_clauses} END AS bad_value",
    )
    violations_df = materialize(flagged_df.dropna(subset="bad_value"))
    cleaned_df = batch.cleaned(source)
    key_cols = source.record_key
    versions_df = null_safe_join(
        cleaned_df, violations_df.select(*key_cols), key_cols, "left_semi"
    )
    last_positions_df = summarize(
        versions_df, key_cols, last_order=f"max({ORDER_COLUMN})"
    )
    return null_safe_join(violations_df, last_positions_df, key_cols).selectExpr(
        f"'{audit_name}' AS audit_name",
        ORDER_COLUMN,
        "project_id",
        f"{source.date_column} AS record_date",
        "bad_value",
        f"last_order > {ORDER_COLUMN} AS replaced",
    )


def find_orphan_progress(batch: Batch) -> DataFrame:
    """Find progress rows whose project or date is missing from its dimension.

    The date dimension has every valid date in the batch, so only unparseable dates can be missing.
    """
    joined_df = left_join_lookup(
        batch.raw(PROGRESS), batch.ids(PROJECTS), "project_id", "true AS known"
    )
    return joined_df.selectExpr(
        ORDER_COLUMN,
        "report_id",
        "project_id",
        "report_date AS report_date_text",
        "known IS NULL AS missing_project",
        f"{parse_date('report_date')} IS NULL AS missing_date",
    ).filter("missing_project OR missing_date")


def find_ambiguous_project_names(batch: Batch) -> DataFrame:
    """Find projects that share a name, exactly or after normalizing case and whitespace.

    ``namesakes`` counts exact matches, which views grouped by name merge. ``lookalikes`` counts
    normalized matches, which those views can split even though they may be the same project.
    Both counts include the project itself.
    """
    normalized_name = (
        r"lower(trim(regexp_replace(project_name, r'\s+', ' '))) AS folded"
    )
    projects_df = batch.last_rows(PROJECTS).selectExpr(
        "project_id", "project_name", normalized_name
    )
    name_counts_df = summarize(
        projects_df, ["folded", "project_name"], namesakes="count(*)"
    )
    collisions_df = summarize(
        name_counts_df, ["folded"], lookalikes="sum(namesakes)"
    ).filter("lookalikes > 1")
    ambiguous_df = null_safe_join(name_counts_df, collisions_df, ["folded"])
    return inner_join_dimension(
        projects_df.drop("folded"),
        ambiguous_df,
        "project_name",
        "namesakes",
        "lookalikes",
    )


def find_inconsistent_references(batch: Batch) -> DataFrame:
    """Find referential integrity violations that do not block a load.

    These are sites with an unknown project, workers with an unknown contractor, and incidents
    whose project or contractor differs from the master data for their site or worker.
    """

    def find_orphans(finding: str, child: Source, parent: Source) -> DataFrame:
        orphans_df = null_safe_join(
            batch.last_rows(child), batch.ids(parent), parent.record_key, "left_anti"
        )
        return orphans_df.selectExpr(
            f"'{finding}' AS finding",
            f"{child.record_key[0]} AS record_id",
            f"{parent.record_key[0]} AS stated_id",
        )

    def build_mismatch_sql(finding: str, id_col: str, master_struct: str) -> str:
        is_mismatch = (
            f"{master_struct} IS NOT NULL AND NOT {id_col} <=> {master_struct}.id"
        )
        return f"if({is_mismatch}, '{finding}', NULL), incident_id, {id_col}, {master_struct}.id"

    # The structs distinguish a master row with a null parent ID from a missing master row.
    sites_df = batch.last_rows(SITES)
    workers_df = batch.last_rows(WORKERS)
    with_site_df = left_join_lookup(
        batch.kept(INCIDENTS), sites_df, "site_id", "struct(project_id AS id) AS owner"
    )
    with_worker_df = left_join_lookup(
        with_site_df, workers_df, "worker_id", "struct(contractor_id AS id) AS employer"
    )
    mismatches_df = with_worker_df.selectExpr(
        f"stack(2, {build_mismatch_sql('incident_site_mismatch', 'project_id', 'owner')}, "
        f"{build_mismatch_sql('incident_employer_mismatch', 'contractor_id', 'employer')}) "
        "AS (finding, record_id, stated_id, master_id)"
    )
    return union_all(
        [
            mismatches_df.dropna(subset="finding"),
            find_orphans("site_unknown_project", SITES, PROJECTS),
            find_orphans("worker_unknown_contractor", WORKERS, CONTRACTORS),
        ]
    )
