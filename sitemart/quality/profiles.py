"""Profile how cleaning affects each column of a batch and where gate violations originate."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitemart.functions.dates import parse_date, utc_date
from sitemart.functions.metrics import reject_ratio
from sitemart.functions.text import literal
from sitemart.model.sources import SOURCES, TRANSACTIONS
from sitemart.model.spec import RECEIVED_AT_COLUMN, Field, Source
from sitemart.model.star import FACTS
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import REJECTED
from sitemart.quality import gate


def profile_date_parsing(batch: Batch) -> DataFrame:
    """Return null and unparseable value counts and the date range for each date column."""

    def get_metrics(_: Source, field: Field) -> dict[str, str] | None:
        if not field.is_date:
            return None
        date_expr = parse_date(field.name)
        return {
            "absent_rows": f"count_if({field.name} IS NULL)",
            "unreadable_rows": f"count({field.name}) - count({date_expr})",
            "first_date": f"min({date_expr})",
            "last_date": f"max({date_expr})",
        }

    return _profile_columns(SOURCES, batch.raw, get_metrics)


def profile_default_values(batch: Batch) -> DataFrame:
    """Count the input rows filled with a default value, for each column that has one."""

    def get_metrics(_: Source, field: Field) -> dict[str, str] | None:
        if field.default is None:
            return None
        null_count_expr = f"count_if({field.name} IS NULL)"
        return {"default_value": literal(field.default), "filled_rows": null_count_expr}

    return _profile_columns(SOURCES, batch.raw, get_metrics)


def profile_decimal_casts(batch: Batch) -> DataFrame:
    """Count the accepted values that are rounded or overflow on load, per decimal column."""

    def get_metrics(_: Source, field: Field) -> dict[str, str] | None:
        if not field.is_decimal:
            return None
        cast_expr = f"try_cast({field.name} AS {field.type.simpleString()})"
        return {
            "rounded_rows": f"count_if(CAST({cast_expr} AS double) <> {field.name})",
            "lost_rows": f"count({field.name}) - count({cast_expr})",
        }

    return _profile_columns(SOURCES, batch.kept, get_metrics)


def count_reject_causes(batch: Batch) -> DataFrame:
    """Count the deduplicated rows that fail each column's quarantine check."""

    def get_metrics(source: Source, field: Field) -> dict[str, str] | None:
        condition = source.quarantine.faults.get(field.name)
        if condition is None:
            return None
        return {
            "rejected_rows": f"count_if({REJECTED})",
            "faulty_rows": f"count_if({condition})",
        }

    return _profile_columns(TRANSACTIONS, batch.last_rows, get_metrics)


def count_daily_rows(batch: Batch) -> DataFrame:
    """Count each transaction source's input rows per valid date."""
    dates_df = union_all(
        batch.cleaned(s).selectExpr(
            f"{s.date_column} AS full_date", f"true AS {s.name}"
        )
        for s in TRANSACTIONS
    )
    count_exprs = {
        f"{source.name}_rows": f"count({source.name})" for source in TRANSACTIONS
    }
    return summarize(dates_df.dropna(subset="full_date"), ["full_date"], **count_exprs)


def profile_arrival_delays(batch: Batch) -> DataFrame:
    """Return the cumulative share of each source's dated rows by arrival delay in days.

    This shows how long to wait for late-arriving data before closing a period. Corrections count
    as separate rows.
    """
    delays_df = union_all(
        batch.cleaned(source).selectExpr(
            f"'{source.name}' AS source_name",
            f"datediff({utc_date(RECEIVED_AT_COLUMN)}, {source.date_column}) AS delay_days",
        )
        for source in TRANSACTIONS
    )
    # Aggregate to one row per delay so the date range bounds the size of each window partition.
    counts_df = summarize(
        delays_df.dropna(), ["source_name", "delay_days"], row_count="count(*)"
    )
    window = Window.partitionBy("source_name")
    running_total = F.sum("row_count").over(window.orderBy("delay_days"))
    return counts_df.withColumn(
        "share_landed", running_total / F.sum("row_count").over(window)
    )


def profile_calendar_coverage(dim_date_df: DataFrame) -> DataFrame:
    """Count the days with and without transactions for each month in the date dimension."""
    return summarize(
        dim_date_df,
        ["year", "month"],
        known_days="count(*)",
        absent_days="day(last_day(max(full_date))) - count(*)",
    )


def count_violations_by_project(
    batch: Batch, rule: str, settings: gate.QualitySettings
) -> DataFrame:
    """Count violations of a gate rule per project, before deduplication and quarantine.

    Reports with unparseable dates may be for different days, so they do not count as duplicates.
    """
    requires_date = rule == "unique_project_date"
    count_dfs = (
        gate.tally(
            fact,
            gate.add_placeholder_keys(batch, fact, batch.cleaned(fact.source)),
            [settings],
            judged=(
                f"{fact.source.date_column} IS NOT NULL" if requires_date else "true"
            ),
            by=["project_id"],
        )
        for fact in FACTS
    )
    rule_counts_df = union_all(df for df in count_dfs if rule in df.columns)
    violations_df = summarize(
        rule_counts_df, ["project_id"], failed_rows=f"sum({rule}[0])"
    )
    return violations_df.filter("failed_rows > 0")


def compute_reject_ratio_by_project(
    batch: Batch, settings: gate.QualitySettings
) -> DataFrame:
    """Compute the reject ratio of each project's transaction rows."""
    flagged_df = union_all(
        df.selectExpr("project_id", f"true AS {flag}")
        for source in TRANSACTIONS
        for flag, df in (
            ("delivered", batch.raw(source)),
            ("set_aside", batch.rejects(source)),
        )
    )
    project_counts_df = summarize(
        flagged_df,
        ["project_id"],
        input_rows="count(delivered)",
        rejected_rows="count(set_aside)",
    )
    return project_counts_df.selectExpr(
        "*",
        f"{reject_ratio('rejected_rows', 'input_rows')} AS reject_ratio",
        f"rejected_rows / input_rows < {settings.reject_threshold}D AS passed",
    )


def _profile_columns(
    sources: Iterable[Source],
    read_source: Callable[[Source], DataFrame],
    get_metrics: Callable[[Source, Field], Mapping[str, str] | None],
) -> DataFrame:
    """Return one row per column that ``get_metrics`` covers, scanning each source once."""
    profile_dfs = []
    for source in sources:
        column_exprs = []
        for field in source.fields:
            if metrics := get_metrics(source, field):
                labels = {
                    "source_name": literal(source.name),
                    "column_name": literal(field.name),
                }
                exprs = {**labels, "row_count": "count(*)", **metrics}
                column_exprs.append(
                    ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
                )
        if column_exprs:
            structs = ", ".join(f"struct({expr})" for expr in column_exprs)
            profile_df = read_source(source).selectExpr(f"array({structs}) AS columns")
            profile_dfs.append(profile_df.selectExpr("inline(columns)"))
    return union_all(profile_dfs)
