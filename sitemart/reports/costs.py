"""Cost reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, lit, when

from sitemart.functions.dates import month_start, utc_date
from sitemart.functions.metrics import cost_variance
from sitemart.functions.numbers import ratio, rounded_ratio, total
from sitemart.model.sources import IS_MATERIAL_COST
from sitemart.model.spec import ORDER_COLUMN, RECEIVED_AT_COLUMN
from sitemart.operators.aggregate import summarize
from sitemart.operators.dedup import top_n_per_key
from sitemart.operators.joins import left_join_lookup, inner_join_dimension
from sitemart.operators.temporal import as_of_join
from sitemart.storage.scratch import materialize

QUANTILE_ACCURACY = 10_000

_COST_TOTALS = {name: total(name) for name in ("planned_cost_myr", "actual_cost_myr")}


def monthly_cost(costs: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate planned cost, actual cost and variance by project and month."""
    monthly = summarize(
        costs,
        ["project_id", month_start("cost_date")],
        cost_rows="count(*)",
        **_COST_TOTALS,
    )
    return inner_join_dimension(
        monthly, projects, "project_id", "project_name"
    ).selectExpr(
        "project_id",
        "project_name",
        "month_start",
        "cost_rows",
        *_COST_TOTALS,
        *_variance_exprs(),
    )


def daily_spend(costs: DataFrame) -> DataFrame:
    """Aggregate portfolio-wide planned and actual cost by ``date_key`` for cash planning."""
    return summarize(costs, ["date_key"], cost_rows="count(*)", **_COST_TOTALS)


def variance_by_type_and_category(costs: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate cost and variance by project type and cost category, with all subtotals."""
    per_project = summarize(costs, ["project_id", "cost_category"], **_COST_TOTALS)
    cube = (
        inner_join_dimension(per_project, projects, "project_id", "project_type")
        .cube("project_type", "cost_category")
        .agg(
            expr(
                "array('type_category', 'type', 'category', 'total')[grouping_id()] AS grain"
            ),
            *(expr(f"{sql} AS {name}") for name, sql in _COST_TOTALS.items()),
        )
    )
    return cube.selectExpr(
        "grain",
        "project_type",
        "cost_category",
        "actual_cost_myr AS total_actual_cost",
        "planned_cost_myr AS total_planned_cost",
        *_variance_exprs(),
    )


def cost_by_project_status(costs: DataFrame, project_versions: DataFrame) -> DataFrame:
    """Aggregate costs by project and its status as of the end of each cost date (UTC).

    ``project_versions`` holds every ingested version of each project. Costs dated before a
    project's first version are grouped under ``project_known = false``.
    """
    daily_costs = summarize(
        costs,
        ["project_id", "cost_date"],
        cost_rows="count(*)",
        actual_cost_myr=total("actual_cost_myr"),
    )
    closing_status = summarize(
        project_versions,
        ["project_id", f"{utc_date(RECEIVED_AT_COLUMN)} AS cost_date"],
        status=f"max_by(status, struct({RECEIVED_AT_COLUMN}, {ORDER_COLUMN}))",
    )
    return summarize(
        as_of_join(daily_costs, closing_status, "project_id", "cost_date", "project"),
        [
            "project_id",
            "project IS NOT NULL AS project_known",
            "project.status AS status_then",
        ],
        cost_rows="sum(cost_rows)",
        first_cost_date="min(cost_date)",
        last_cost_date="max(cost_date)",
        actual_cost_myr=total("actual_cost_myr"),
    )


def material_price_variance(costs: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute monthly variance from catalogue price per material; negative means overpaid."""
    purchases = costs.filter(
        f"{IS_MATERIAL_COST} AND quantity > 0 AND actual_cost_myr IS NOT NULL"
    )
    monthly = summarize(
        purchases,
        ["material_id", month_start("cost_date")],
        quantity=total("quantity"),
        actual_cost_myr=total("actual_cost_myr"),
    )
    with_prices = inner_join_dimension(
        monthly, materials, "material_id", "supplier_name", "unit_cost_myr"
    )
    return with_prices.selectExpr(
        "material_id",
        "month_start",
        "supplier_name",
        "unit_cost_myr",
        "quantity",
        "actual_cost_myr",
        f"{rounded_ratio('actual_cost_myr', 'quantity')} AS realized_unit_cost_myr",
        "CAST(quantity * unit_cost_myr - actual_cost_myr AS decimal(38,2)) AS price_variance_myr",
    )


def top_overruns(costs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each project's ``top_n`` largest overruns and their share of its total overrun."""
    overruns = materialize(
        costs.filter("actual_cost_myr > planned_cost_myr").selectExpr(
            *(
                ORDER_COLUMN,
                "project_id",
                "cost_id",
                "contractor_id",
                "cost_category",
                "cost_date",
            ),
            "CAST(actual_cost_myr - planned_cost_myr AS decimal(18,2)) AS overrun_myr",
        )
    )
    ranked = top_n_per_key(
        overruns,
        ["project_id"],
        [desc("overrun_myr"), ORDER_COLUMN],
        top_n,
        "overrun_rank",
    )
    totals = summarize(overruns, ["project_id"], all_overruns=total("overrun_myr"))
    return left_join_lookup(ranked, totals, "project_id", "all_overruns").selectExpr(
        "project_id",
        "overrun_rank",
        "cost_id",
        "contractor_id",
        "cost_category",
        "cost_date",
        "overrun_myr",
        f"{ratio('overrun_myr', 'all_overruns')} AS overrun_share",
    )


def cost_quantiles(costs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of actual cost by category and year using mergeable sketches.

    Each quantile is an observed value with a relative rank error of at most
    ``1 / QUANTILE_ACCURACY``.
    """
    approx_quantiles = summarize(
        costs.dropna(subset="actual_cost_myr"),
        ["cost_category", "CAST(year(cost_date) AS smallint) AS year"],
        cost_rows="count(*)",
        quantiles=f"percentile_approx(actual_cost_myr, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return approx_quantiles.selectExpr(
        "cost_category",
        "year",
        "cost_rows",
        "quantiles[0] AS p50_myr",
        "quantiles[1] AS p90_myr",
        "quantiles[2] AS p99_myr",
    )


def contractor_dependence(costs: DataFrame) -> DataFrame:
    """Measure each project's spend concentration to gauge its exposure to contractor failure.

    ``concentration`` is the Herfindahl index: the sum of squared spend shares, which is 1 for a
    single contractor. Ties for lead contractor are broken by the lowest ``contractor_id``.
    """
    contractor_spend = summarize(
        costs.filter("contractor_id IS NOT NULL AND actual_cost_myr > 0"),
        ["project_id", "contractor_id"],
        spend=total("actual_cost_myr"),
    )
    return summarize(
        contractor_spend,
        ["project_id"],
        contractor_count="count(*)",
        lead_contractor_id="min(struct(-spend, contractor_id)).contractor_id",
        lead_share=ratio("max(spend)", "sum(spend)"),
        concentration=ratio("sum(pow(spend, 2))", "pow(sum(spend), 2)"),
    )


def budget_runway(
    costs: DataFrame,
    projects: DataFrame,
    as_of_date: date | None,
    window_days: int = 90,
) -> DataFrame:
    """Estimate how many days each project's remaining budget lasts at its recent burn rate.

    The burn rate covers the ``window_days`` ending at the project's last cost on or before
    ``as_of_date``. Later entries (e.g. with a mistyped year) count towards total spend but not
    the burn rate. ``runs_short`` is true if the budget runs out before the planned end date.
    The runway is null if there is no recent spend.
    """
    valid_cost_date = when(col("cost_date") <= lit(as_of_date), col("cost_date"))
    cleaned_costs = costs.withColumn("cost_date", valid_cost_date)
    daily = summarize(
        cleaned_costs, ["project_id", "cost_date"], spent=total("actual_cost_myr")
    )
    age_days = datediff(
        F.max("cost_date").over(Window.partitionBy("project_id")), "cost_date"
    )
    recent_spend = f"sum(spent) FILTER (WHERE age < {window_days})"
    burn_rates = summarize(
        daily.withColumn("age", age_days),
        ["project_id"],
        last_cost_date="max(cost_date)",
        spent=f"coalesce({total('spent')}, 0)",
        myr_per_day=ratio(recent_spend, f"least(max(age) + 1, {window_days})"),
    )
    runway = ratio("budget_myr - least(spent, budget_myr)", "myr_per_day")
    return inner_join_dimension(
        burn_rates, projects, "project_id", "budget_myr", "planned_end_date"
    ).selectExpr(
        "project_id",
        "last_cost_date",
        "CAST(budget_myr - spent AS decimal(28,2)) AS remaining_myr",
        "myr_per_day",
        f"{runway} AS runway_days",
        f"{runway} < datediff(planned_end_date, last_cost_date) AS runs_short",
    )


def overruns_and_savings(costs: DataFrame) -> DataFrame:
    """Sum overruns and savings separately per category, since a net variance would hide them."""
    return summarize(
        costs,
        ["cost_category"],
        overrun_rows="count_if(budget_variance_myr < 0)",
        overrun_myr=total("if(budget_variance_myr < 0, -budget_variance_myr, 0)"),
        saving_rows="count_if(budget_variance_myr > 0)",
        saving_myr=total("if(budget_variance_myr > 0, budget_variance_myr, 0)"),
    )


def material_ledger(costs: DataFrame) -> DataFrame:
    """Return material cost entries, including those with an unknown material."""
    return costs.filter(IS_MATERIAL_COST).select(
        "cost_id",
        "cost_date",
        "project_id",
        "material_id",
        "quantity",
        "actual_cost_myr",
    )


def named_cost_entries(
    costs: DataFrame, projects: DataFrame, contractors: DataFrame
) -> DataFrame:
    """Denormalise costs with client, project and contractor names, dropping unmatched rows."""
    enriched = inner_join_dimension(
        costs, projects, "project_id", "project_name", "client_name"
    )
    return inner_join_dimension(
        enriched, contractors, "contractor_id", "contractor_name"
    ).select(
        "cost_id",
        "cost_date",
        "client_name",
        "project_name",
        "contractor_name",
        "cost_category",
        *_COST_TOTALS,
    )


def _variance_exprs() -> list[str]:
    variance = cost_variance("planned_cost_myr", "actual_cost_myr")
    return [
        f"{variance} AS cost_variance",
        f"{ratio(variance, 'planned_cost_myr')} AS cost_variance_ratio",
    ]
