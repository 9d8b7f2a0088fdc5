"""Safety reports. An incident whose ``reportable`` flag is null does not count as reportable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sitemart.functions.dates import calendar_attributes, month_start
from sitemart.functions.numbers import ratio
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import null_safe_join, inner_join_dimension, union_all
from sitemart.operators.temporal import as_of_join

HOURS_PER_WORKER_DAY = 8


def reportable_by_state_and_trade(
    incidents: DataFrame, sites: DataFrame, workers: DataFrame
) -> DataFrame:
    """Count total and reportable incidents by site state and worker trade."""
    incident_counts = summarize(
        incidents,
        ["site_id", "worker_id"],
        incidents="count(*)",
        reportable="count_if(reportable)",
    )
    counts_with_state = inner_join_dimension(incident_counts, sites, "site_id", "state")
    return summarize(
        inner_join_dimension(counts_with_state, workers, "worker_id", "trade"),
        ["state", "trade"],
        incident_count="sum(incidents)",
        reportable_incidents="sum(reportable)",
    )


def reportable_trend(incidents: DataFrame) -> DataFrame:
    """Aggregate monthly incident counts and lost days, overall and for reportable incidents."""
    return summarize(
        incidents,
        [month_start("incident_date")],
        incident_count="count(*)",
        reportable_incidents="count_if(reportable)",
        lost_time_days="coalesce(sum(lost_time_days), 0)",
        reportable_lost_days="coalesce(sum(lost_time_days) FILTER (WHERE reportable), 0)",
    )


def site_conditions(
    incidents: DataFrame, progress: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Add site conditions from the project's latest report as of each incident's date.

    The conditions are null if there is no report within ``max_age_days``.
    """
    condition_cols = ["report_date", "weather", "workers_on_site", "delay_hours"]
    join_keys = ["project_id", "incident_date"]
    reports = progress.selectExpr(
        "project_id", "report_date AS incident_date", *condition_cols
    )
    latest_reports = as_of_join(
        incidents.select(*join_keys).distinct(), reports, *join_keys, "report"
    )
    recent = latest_reports.filter(
        f"datediff(incident_date, report.report_date) <= {max_age_days}"
    )
    return null_safe_join(incidents, recent, join_keys, "left").selectExpr(
        "incident_id",
        *join_keys,
        "severity",
        *(f"report.{name}" for name in condition_cols),
    )


def incidents_by_type(incidents: DataFrame) -> DataFrame:
    """Count total, reportable and lost-time incidents by incident type."""
    return summarize(
        incidents,
        ["incident_type"],
        incident_count="count(*)",
        reportable_incidents="count_if(reportable)",
        lost_time_incidents="count_if(lost_time_days > 0)",
    )


def incidents_by_weekday(incidents: DataFrame) -> DataFrame:
    """Count incidents by quarter and day of the week."""
    calendar = calendar_attributes("incident_date")
    group_exprs = [
        f"{calendar[name]} AS {name}"
        for name in ("year", "quarter", "day_of_week", "is_weekend")
    ]
    return summarize(
        incidents,
        group_exprs,
        incident_count="count(*)",
        reportable_incidents="count_if(reportable)",
    )


def injury_rates(
    incidents: DataFrame, progress: DataFrame, months: int = 12
) -> DataFrame:
    """Compute each project's rolling lost-time injuries and lost days per million hours worked.

    Rates cover the trailing ``months`` and make large and small projects comparable. Hours are
    estimated from the reported workforce, so the rates are null for a window without reports.
    """
    monthly = summarize(
        union_all(
            [
                incidents.selectExpr(
                    "project_id", month_start("incident_date"), "lost_time_days"
                ),
                progress.selectExpr(
                    "project_id", month_start("report_date"), "workers_on_site"
                ),
            ]
        ),
        ["project_id", "month_start"],
        hours_worked=f"coalesce(sum(workers_on_site), 0) * {HOURS_PER_WORKER_DAY}",
        injuries="count_if(lost_time_days > 0)",
        lost_days="coalesce(sum(lost_time_days), 0)",
    )
    month_index = expr("year(month_start) * 12 + month(month_start)")
    window = (
        Window.partitionBy("project_id")
        .orderBy(month_index)
        .rangeBetween(1 - months, 0)
    )
    sums = {
        name: F.sum(name).over(window)
        for name in ("hours_worked", "injuries", "lost_days")
    }
    return monthly.withColumns(sums).selectExpr(
        "*",
        f"{ratio('injuries * 1e6', 'hours_worked')} AS frequency_rate",
        f"{ratio('lost_days * 1e6', 'hours_worked')} AS severity_rate",
    )
