"""Schedule reports.

Validated progress data has one row per project and day, so the size of each project's window
partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from sitemart.functions.dates import month_start
from sitemart.functions.metrics import risk_tier
from sitemart.functions.numbers import total
from sitemart.model.sources import PROGRESS
from sitemart.operators.aggregate import summarize
from sitemart.operators.dedup import get_latest_per_key
from sitemart.operators.joins import inner_join_dimension

FLAT_TREND_PCT_PER_DAY = 1e-6


def s_curve(progress: DataFrame, projects: DataFrame) -> DataFrame:
    """Return planned and actual progress by project and day. Both are already cumulative."""
    return inner_join_dimension(
        progress, projects, "project_id", "project_name"
    ).selectExpr(
        "project_id",
        "project_name",
        "report_date AS full_date",
        "planned_progress_pct",
        "actual_progress_pct",
    )


def quarterly_progress(progress: DataFrame) -> DataFrame:
    """Return each project's maximum and closing progress per quarter.

    The two differ if progress decreased. Dashboards label the maximum as "latest progress".
    """
    return summarize(
        progress,
        [
            "project_id",
            "CAST(year(report_date) AS smallint) AS year",
            "CAST(quarter(report_date) AS smallint) AS quarter",
        ],
        latest_actual_progress="max(actual_progress_pct)",
        closing_actual_progress="max_by(actual_progress_pct, report_date)",
    )


def delay_waterfall(progress: DataFrame) -> DataFrame:
    """Return monthly delay hours per project, with opening and closing running totals."""
    monthly = summarize(
        progress,
        ["project_id", month_start("report_date")],
        delay_hours=f"coalesce({total('delay_hours')}, 0)",
    )
    return _add_cumulative_delay(monthly, "cumulative_delay_hours").selectExpr(
        "project_id",
        "month_start",
        "CAST(cumulative_delay_hours - delay_hours AS decimal(28,2)) AS opening_delay_hours",
        "delay_hours",
        "cumulative_delay_hours",
    )


def delay_risk_history(progress: DataFrame) -> DataFrame:
    """Return each project's current and previous delay-risk tier at each month's last report."""
    monthly = summarize(
        progress,
        ["project_id", month_start("report_date")],
        assessment_date="max(report_date)",
        schedule_variance_pct="max_by(schedule_variance_pct, report_date)",
        delay_hours=total("delay_hours"),
    )
    project_window = Window.partitionBy("project_id").orderBy("month_start")
    return (
        _add_cumulative_delay(monthly, "delay_hours")
        .withColumn(
            "delay_risk", expr(risk_tier("schedule_variance_pct", "delay_hours"))
        )
        .withColumn("previous_risk", lag("delay_risk").over(project_window))
    )


def reporting_gaps(progress: DataFrame, min_missing_days: int = 3) -> DataFrame:
    """Find gaps between a project's consecutive reports and the progress change across each."""
    project_window = Window.partitionBy("project_id").orderBy("report_date")
    with_previous = progress.withColumns(
        {
            "earlier_date": lag("report_date").over(project_window),
            "earlier_pct": lag("actual_progress_pct").over(project_window),
        }
    )
    return with_previous.selectExpr(
        "project_id",
        "date_add(earlier_date, 1) AS gap_start",
        "date_sub(report_date, 1) AS gap_end",
        "datediff(report_date, earlier_date) - 1 AS missing_days",
        "actual_progress_pct - earlier_pct AS progress_change_pct",
    ).filter(f"missing_days >= {min_missing_days}")


def completion_forecast(progress: DataFrame) -> DataFrame:
    """Estimate each project's progress rate and days to completion by linear regression."""
    trends = summarize(
        progress,
        ["project_id"],
        report_count="count(*)",
        last_report_date="max(report_date)",
        remaining_pct="100 - max_by(actual_progress_pct, report_date)",
        slope="regr_slope(actual_progress_pct, unix_date(report_date))",
    )
    return trends.selectExpr(
        "project_id",
        "report_count",
        "last_report_date",
        f"if(abs(slope) < {FLAT_TREND_PCT_PER_DAY}, 0, slope) AS pct_per_day",
        f"if(slope >= {FLAT_TREND_PCT_PER_DAY}, remaining_pct / slope, NULL) AS days_to_complete",
    )


def latest_reports(progress: DataFrame) -> DataFrame:
    """Return the latest report for each project, with all source columns."""
    return get_latest_per_key(progress, ["project_id"], "report_date").select(
        *PROGRESS.columns
    )


def schedule_slippage(progress: DataFrame) -> DataFrame:
    """Return each project's reported days behind schedule, first such date and worst variance."""
    return summarize(
        progress,
        ["project_id"],
        report_days="count(*)",
        days_behind="count_if(schedule_variance_pct < 0)",
        first_day_behind="min(report_date) FILTER (WHERE schedule_variance_pct < 0)",
        worst_variance_pct="min(schedule_variance_pct)",
    )


def milestone_dates(
    progress: DataFrame, percentages: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Return the first report date on which each project reached each completion percentage."""
    milestone_exprs = {
        f"reached_{pct}_on": f"min(report_date) FILTER (WHERE completion_ratio * 100 >= {pct})"
        for pct in percentages
    }
    return summarize(
        progress,
        ["project_id"],
        completion_ratio="max(completion_ratio)",
        **milestone_exprs,
    )


def delay_by_weather(progress: DataFrame) -> DataFrame:
    """Aggregate delay hours and average on-site headcount by weather condition."""
    return summarize(
        progress,
        ["weather"],
        report_days="count(*)",
        total_delay_hours=total("delay_hours"),
        worst_delay_hours="max(delay_hours)",
        avg_workers_on_site="avg(workers_on_site)",
        last_reported_on="max(report_date)",
    )


def rounding_differences(progress: DataFrame) -> DataFrame:
    """Find reports whose stored variance does not reconcile with their stored percentages.

    The variance is computed from the raw values and rounded half to even, while each percentage
    is independently rounded half away from zero. Recomputing the variance from the stored
    percentages can therefore give a result that differs in the second decimal place.
    """
    return progress.selectExpr(
        *PROGRESS.record_key,
        "schedule_variance_pct",
        "actual_progress_pct - planned_progress_pct AS recomputed_variance_pct",
    ).filter("schedule_variance_pct <> recomputed_variance_pct")


def _add_cumulative_delay(monthly: DataFrame, output_column: str) -> DataFrame:
    project_window = Window.partitionBy("project_id").orderBy("month_start")
    return monthly.withColumn(
        output_column, F.sum("delay_hours").over(project_window).cast("decimal(28,2)")
    )
