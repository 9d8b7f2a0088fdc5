"""Reports that span multiple fact tables.

Fact tables are unioned and aggregated together rather than joined, which avoids join fan-out
and lets them share a single shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitemart.functions.dates import month_start
from sitemart.functions.metrics import budget_consumed_pct, risk_tier
from sitemart.functions.numbers import ratio, rounded_mean, total
from sitemart.model.sources import (
    CONTRACTORS,
    COSTS,
    INCIDENTS,
    PROGRESS,
    PROJECTS,
    TRANSACTIONS,
    WORKERS,
)
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import null_safe_join, inner_join_dimension, union_all
from sitemart.operators.numbering import rank_descending
from sitemart.plans.batch import Batch
from sitemart.reports.views import DELAY_RISK


def executive_overview(batch: Batch) -> DataFrame:
    """Return progress, delay risk, cost, equipment and safety metrics for each project.

    Projects with no fact rows are included.
    """
    risk = risk_tier("max_by(schedule_variance_pct, report_date)", total("delay_hours"))
    metrics = summarize(
        union_all(batch.loaded(source) for source in TRANSACTIONS),
        ["project_id"],
        planned_progress_pct="max(planned_progress_pct)",
        actual_progress_pct="max(actual_progress_pct)",
        delay_risk=f"CASE WHEN count(report_date) > 0 THEN {risk} END",
        actual_cost_myr=total("actual_cost_myr"),
        budget_variance_myr=total("budget_variance_myr"),
        avg_utilization_pct=rounded_mean("utilization_pct", "decimal(6,2)"),
        reportable_incidents="count_if(reportable)",
    )
    return null_safe_join(
        batch.loaded(PROJECTS), metrics, ["project_id"], "left"
    ).selectExpr(
        "project_id",
        "project_name",
        "status",
        "budget_myr",
        "planned_progress_pct",
        "actual_progress_pct",
        "delay_risk",
        "actual_cost_myr",
        "budget_variance_myr",
        f"{budget_consumed_pct('actual_cost_myr', 'budget_myr')} AS budget_consumed_pct",
        "avg_utilization_pct",
        "coalesce(reportable_incidents, 0) AS reportable_incidents",
    )


def project_month_summary(batch: Batch) -> DataFrame:
    """Aggregate progress, cost, equipment and safety metrics by project and month."""
    facts = union_all(
        batch.loaded(source).selectExpr("*", month_start(source.date_column))
        for source in TRANSACTIONS
    )
    monthly = summarize(
        facts,
        ["project_id", "month_start"],
        report_days="count(report_date)",
        actual_progress_pct="max(actual_progress_pct)",
        worker_days="coalesce(sum(workers_on_site), 0)",
        delay_hours=f"coalesce({total('delay_hours')}, 0)",
        actual_cost_myr=f"coalesce({total('actual_cost_myr')}, 0)",
        operating_hours=f"coalesce({total('operating_hours')}, 0)",
        incident_count="count(incident_date)",
        lost_time_days="coalesce(sum(lost_time_days), 0)",
    )
    incident_rate = ratio("1000 * incident_count", "worker_days")
    return monthly.withColumn("incidents_per_1000_worker_days", expr(incident_rate))


def earned_value(batch: Batch) -> DataFrame:
    """Compute earned value metrics as of each project's latest report, excluding later costs."""
    daily = summarize(
        union_all([batch.loaded(PROGRESS), batch.loaded(COSTS)]),
        ["project_id", "date_key"],
        report_date="max(report_date)",
        planned_pct="max(planned_progress_pct)",
        actual_pct="max(actual_progress_pct)",
        spent=total("actual_cost_myr"),
    )
    cumulative_spend = expr(
        "sum(spent) OVER (PARTITION BY project_id ORDER BY date_key)"
    )
    latest_status = summarize(
        daily.withColumn("spent", cumulative_spend).dropna(subset="report_date"),
        ["project_id"],
        status_date="max(report_date)",
        planned_pct="max_by(planned_pct, report_date)",
        actual_pct="max_by(actual_pct, report_date)",
        actual_cost_myr="CAST(coalesce(max_by(spent, report_date), 0) AS decimal(28,2))",
    )
    metrics = inner_join_dimension(
        latest_status, batch.loaded(PROJECTS), "project_id", "budget_myr"
    ).selectExpr(
        "project_id",
        "status_date",
        "budget_myr",
        f"{ratio('budget_myr * planned_pct', '100')} AS planned_value",
        f"{ratio('budget_myr * actual_pct', '100')} AS earned_value",
        "actual_cost_myr",
    )
    cost_index = ratio("earned_value", "actual_cost_myr")
    return metrics.selectExpr(
        "*",
        f"{cost_index} AS cost_index",
        f"{ratio('earned_value', 'planned_value')} AS schedule_index",
        f"{ratio('budget_myr', cost_index)} AS estimate_at_completion",
    )


def contractor_scorecard(batch: Batch) -> DataFrame:
    """Return each contractor's workforce, spend, overrun and safety metrics, ranked by spend."""
    workers = batch.loaded(WORKERS).selectExpr("contractor_id", "true AS employed")
    per_contractor_project = summarize(
        union_all([workers, batch.loaded(COSTS), batch.loaded(INCIDENTS)]),
        ["contractor_id", "nvl2(cost_date, project_id, NULL) AS billed_project"],
        workers="count(employed)",
        planned=total("planned_cost_myr"),
        actual=total("actual_cost_myr"),
        incidents="count(incident_date)",
        reportable="count_if(reportable)",
        lost_days="sum(lost_time_days)",
    )
    metrics = summarize(
        per_contractor_project,
        ["contractor_id"],
        worker_count="sum(workers)",
        project_count="count(billed_project)",
        planned_cost_myr=total("planned"),
        actual_cost_myr=total("actual"),
        incident_count="sum(incidents)",
        reportable_incidents="sum(reportable)",
        lost_time_days="sum(lost_days)",
    )
    scorecards = null_safe_join(
        batch.loaded(CONTRACTORS), metrics, ["contractor_id"], "left"
    ).selectExpr(
        "contractor_id",
        "contractor_name",
        "safety_rating",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics.columns[1:]),
    )
    return rank_descending(
        scorecards, "actual_cost_myr", "contractor_id", "spend_rank"
    ).selectExpr(
        "contractor_id",
        "contractor_name",
        "safety_rating",
        "worker_count",
        "project_count",
        "planned_cost_myr",
        "actual_cost_myr",
        f"{ratio('actual_cost_myr - planned_cost_myr', 'planned_cost_myr')} AS overrun_ratio",
        "spend_rank",
        "incident_count",
        "reportable_incidents",
        "lost_time_days",
    )


def delay_risk_matrix(batch: Batch) -> DataFrame:
    """Aggregate project count and budget by project type and delay-risk tier."""
    project_risk = inner_join_dimension(
        DELAY_RISK.over_batch(batch),
        batch.loaded(PROJECTS),
        "project_id",
        "project_type",
        "budget_myr",
    )
    return summarize(
        project_risk,
        ["project_type", "delay_risk"],
        project_count="count(*)",
        budget_myr=total("budget_myr"),
    )
