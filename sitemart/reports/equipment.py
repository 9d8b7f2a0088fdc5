"""Equipment reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitemart.functions.dates import calendar_attributes, month_start
from sitemart.functions.numbers import ratio, rounded_ratio, total
from sitemart.model.spec import HOURS_IN_DAY, ORDER_COLUMN
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import (
    null_safe_join,
    left_join_lookup,
    inner_join_dimension,
)
from sitemart.operators.numbering import median_per_key
from sitemart.operators.temporal import sessionize_days
from sitemart.storage.scratch import materialize

# 2^15 buckets give distinct counts with a standard error of about 0.6%.
SKETCH_LOG_BUCKETS = 15


def utilization_by_ownership(usage: DataFrame, equipment: DataFrame) -> DataFrame:
    """Compute mean utilisation by ownership type, month and weekend flag."""
    is_weekend = f"{calendar_attributes('usage_date')['is_weekend']} AS is_weekend"
    per_machine = summarize(
        usage,
        ["equipment_id", month_start("usage_date"), is_weekend],
        usage_rows="count(*)",
        utilization_pct=total("utilization_pct"),
    )
    return summarize(
        inner_join_dimension(per_machine, equipment, "equipment_id", "ownership_type"),
        ["ownership_type", "month_start", "is_weekend"],
        usage_rows="sum(usage_rows)",
        avg_utilization_pct=ratio("sum(utilization_pct)", "sum(usage_rows)"),
    )


def utilization_by_type(usage: DataFrame, equipment: DataFrame) -> DataFrame:
    """Aggregate utilisation, hours, fuel and maintenance cost by equipment type.

    Mean utilisation weights every usage record equally.
    """
    sum_exprs = _sum_exprs(
        "operating_hours", "idle_hours", "fuel_consumed_litres", "maintenance_cost_myr"
    )
    per_machine = summarize(
        usage,
        ["equipment_id"],
        records="count(*)",
        utilization=total("utilization_pct"),
        **sum_exprs,
    )
    return summarize(
        inner_join_dimension(per_machine, equipment, "equipment_id", "equipment_type"),
        ["equipment_type"],
        machine_count="count(*)",
        avg_utilization_pct=rounded_ratio(
            total("utilization"), "sum(records)", "decimal(6,2)"
        ),
        **sum_exprs,
    )


def double_bookings(usage: DataFrame) -> DataFrame:
    """Find days on which a machine was charged to multiple projects or for more than 24 hours.

    A min/max/sum aggregation finds these rare days first, so project ids are collected only
    for the matching rows.
    """
    key_columns = ["equipment_id", "usage_date"]
    bookings = materialize(
        usage.dropna(subset=["equipment_id", "project_id"]).select(
            *key_columns, "project_id", "operating_hours"
        )
    )
    conflicts = summarize(
        bookings,
        key_columns,
        is_shared="min(project_id) < max(project_id)",
        hours=total("operating_hours"),
    ).filter(f"is_shared OR hours > {HOURS_IN_DAY.high}")
    conflict_details = summarize(
        null_safe_join(
            bookings,
            materialize(conflicts.select(*key_columns)),
            key_columns,
            "left_semi",
        ),
        key_columns,
        usage_rows="count(*)",
        projects="collect_set(project_id)",
        operating_hours=total("operating_hours"),
    )
    return conflict_details.selectExpr(
        "equipment_id",
        "usage_date",
        "usage_rows",
        "CAST(size(projects) AS bigint) AS project_count",
        "array_join(sort_array(projects), '|') AS project_ids",
        "operating_hours",
        f"operating_hours > {HOURS_IN_DAY.high} AS over_24_hours",
    )


def deployments(usage: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize daily usage into deployments per machine and project.

    A gap longer than ``max_gap_days`` starts a new deployment.
    """
    key_columns = ["equipment_id", "project_id"]
    sum_exprs = _sum_exprs("operating_hours", "idle_hours", "maintenance_cost_myr")
    daily = summarize(usage, [*key_columns, "usage_date"], **sum_exprs)
    return summarize(
        sessionize_days(daily, key_columns, "usage_date", max_gap_days, "start_date"),
        [*key_columns, "start_date"],
        end_date="max(usage_date)",
        active_days="count(*)",
        **sum_exprs,
    )


def active_fleet(usage: DataFrame) -> DataFrame:
    """Estimate distinct active machines and projects per month, per quarter and overall.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """

    def hll_sketch_expr(column: str) -> str:
        # Hash the value first because hll_sketch_agg ignores empty strings.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_LOG_BUCKETS})"

    monthly_sketches = summarize(
        usage.filter("operating_hours > 0"),
        ["trunc(usage_date, 'quarter') AS quarter_start", month_start("usage_date")],
        usage_rows="count(*)",
        machines=hll_sketch_expr("equipment_id"),
        projects=hll_sketch_expr("project_id"),
    )
    grain = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' ELSE 'total' END"
    )
    estimates = monthly_sketches.rollup("quarter_start", "month_start").agg(
        expr(f"{grain} AS grain"),
        expr("sum(usage_rows) AS usage_rows"),
        expr("hll_sketch_estimate(hll_union_agg(machines)) AS machine_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(projects)) AS project_estimate"),
    )
    return estimates.selectExpr(
        "grain",
        "coalesce(month_start, quarter_start) AS period_start",
        "usage_rows",
        "machine_estimate",
        "project_estimate",
    )


def fleet_register(usage: DataFrame) -> DataFrame:
    """Return each machine's last usage date and project, plus lifetime hours and maintenance."""
    return summarize(
        usage,
        ["equipment_id"],
        last_used_on="max(usage_date)",
        last_project_id=f"max_by(project_id, struct(usage_date, {ORDER_COLUMN}))",
        **_sum_exprs("operating_hours", "maintenance_cost_myr"),
    )


def running_rates(usage: DataFrame) -> DataFrame:
    """Compute each machine's fuel and maintenance per operating hour; null if it never ran."""
    total_hours = total("operating_hours")
    return summarize(
        usage,
        ["equipment_id"],
        litres_per_hour=rounded_ratio(total("fuel_consumed_litres"), total_hours),
        maintenance_myr_per_hour=rounded_ratio(
            total("maintenance_cost_myr"), total_hours
        ),
    )


def fuel_anomalies(usage: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find usage records whose fuel per hour exceeds ``factor`` times the machine's median.

    The median is the baseline because, unlike the mean, it is robust to outliers.
    ``excess_litres`` is the fuel above that baseline, which may indicate a leak, theft or a
    data entry error.
    """
    fuel_rate = ratio("fuel_consumed_litres", "operating_hours")
    columns = ["usage_id", "equipment_id", "project_id", "usage_date"]
    daily_rates = materialize(
        usage.selectExpr(
            ORDER_COLUMN, *columns, "operating_hours", f"{fuel_rate} AS litres_per_hour"
        )
    )
    medians = median_per_key(
        daily_rates, ["equipment_id"], "litres_per_hour", ORDER_COLUMN, "usual"
    )
    return (
        left_join_lookup(daily_rates, medians, "equipment_id", "usual")
        .filter(f"usual > 0 AND litres_per_hour > {factor} * usual")
        .selectExpr(
            *columns,
            "litres_per_hour",
            "usual AS usual_litres_per_hour",
            "(litres_per_hour - usual) * operating_hours AS excess_litres",
        )
    )


def utilization_bands(usage: DataFrame, band_pct: int = 10) -> DataFrame:
    """Count usage records and sum idle hours per utilisation band."""
    band = f"CAST(utilization_pct div {band_pct} * {band_pct} AS int) AS from_pct"
    return summarize(usage, [band], usage_rows="count(*)", **_sum_exprs("idle_hours"))


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {column: total(column) for column in columns}
