"""Entry points that compute a report from the Parquet sources in ``source_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitemart.model.sources import (
    CONTRACTORS,
    COSTS,
    EQUIPMENT,
    INCIDENTS,
    MATERIALS,
    PROGRESS,
    PROJECTS,
    SITES,
    USAGE,
    WORKERS,
)
from sitemart.plans.batch import Batch, read_loaded_sources
from sitemart.reports import (
    costs,
    equipment,
    fleet_network,
    portfolio,
    progress,
    safety,
    views,
)


def vw_project_progress_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's progress, schedule variance, total delay and average headcount."""
    return views.PROGRESS_SUMMARY.over_batch(Batch.from_parquet(spark, source_dir))


def vw_budget_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's planned cost, actual cost and budget consumption."""
    return views.BUDGET_VS_ACTUAL.over_batch(Batch.from_parquet(spark, source_dir))


def vw_equipment_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate utilisation, hours, fuel and maintenance cost by machine and project."""
    return views.EQUIPMENT_UTILIZATION.over_batch(Batch.from_parquet(spark, source_dir))


def vw_material_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantity, cost and realised unit cost by material and project."""
    return views.MATERIAL_CONSUMPTION.over_batch(Batch.from_parquet(spark, source_dir))


def vw_safety_incident_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incidents, lost days, medical cost and reportable cases by project and severity."""
    return views.SAFETY_SUMMARY.over_batch(Batch.from_parquet(spark, source_dir))


def vw_project_delay_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each project's delay risk from its latest report and total delay hours."""
    return views.DELAY_RISK.over_batch(Batch.from_parquet(spark, source_dir))


def progress_s_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's planned and actual progress by date."""
    return progress.s_curve(*read_loaded_sources(spark, source_dir, PROGRESS, PROJECTS))


def measure_latest_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's maximum and closing progress per quarter."""
    return progress.quarterly_progress(
        *read_loaded_sources(spark, source_dir, PROGRESS)
    )


def delay_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly and cumulative delay hours per project."""
    return progress.delay_waterfall(*read_loaded_sources(spark, source_dir, PROGRESS))


def delay_risk_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's current and previous delay-risk tier by month."""
    return progress.delay_risk_history(
        *read_loaded_sources(spark, source_dir, PROGRESS)
    )


def progress_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps of three or more days in which a project has no valid report."""
    return progress.reporting_gaps(*read_loaded_sources(spark, source_dir, PROGRESS))


def completion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each project's progress rate and days to completion."""
    return progress.completion_forecast(
        *read_loaded_sources(spark, source_dir, PROGRESS)
    )


def latest_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest progress report for each project."""
    return progress.latest_reports(*read_loaded_sources(spark, source_dir, PROGRESS))


def schedule_slippage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's reported days behind schedule, first such date and worst variance."""
    return progress.schedule_slippage(*read_loaded_sources(spark, source_dir, PROGRESS))


def milestone_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dates on which each project first reached 25%, 50%, 75% and 100% completion."""
    return progress.milestone_dates(*read_loaded_sources(spark, source_dir, PROGRESS))


def delay_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate delay hours and average on-site headcount by weather condition."""
    return progress.delay_by_weather(*read_loaded_sources(spark, source_dir, PROGRESS))


def rounding_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find reports with a rounding mismatch between the stored variance and percentages."""
    return progress.rounding_differences(
        *read_loaded_sources(spark, source_dir, PROGRESS)
    )


def monthly_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate planned cost, actual cost and variance by project and month."""
    return costs.monthly_cost(*read_loaded_sources(spark, source_dir, COSTS, PROJECTS))


def daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate portfolio-wide planned and actual cost by ``date_key``."""
    return costs.daily_spend(*read_loaded_sources(spark, source_dir, COSTS))


def measure_cost_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cost variance by project type and cost category, with subtotals."""
    return costs.variance_by_type_and_category(
        *read_loaded_sources(spark, source_dir, COSTS, PROJECTS)
    )


def cost_by_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate costs by project and its status as of each cost date."""
    batch = Batch.from_parquet(spark, source_dir)
    return costs.cost_by_project_status(batch.loaded(COSTS), batch.raw(PROJECTS))


def material_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly variance from catalogue price per material."""
    return costs.material_price_variance(
        *read_loaded_sources(spark, source_dir, COSTS, MATERIALS)
    )


def top_cost_overruns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten cost entries with the largest overruns in each project."""
    return costs.top_overruns(*read_loaded_sources(spark, source_dir, COSTS))


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of actual cost by category and year."""
    return costs.cost_quantiles(*read_loaded_sources(spark, source_dir, COSTS))


def contractor_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each project's spend concentration across contractors."""
    return costs.contractor_dependence(*read_loaded_sources(spark, source_dir, COSTS))


def budget_runway(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate how many days each project's remaining budget lasts at its recent burn rate.

    The burn rate uses costs dated on or before ``as_of``, which defaults to the latest
    ingestion date of the cost data.
    """
    batch = Batch.from_parquet(spark, source_dir)
    as_of = as_of or batch.last_landing_day(COSTS)
    return costs.budget_runway(batch.loaded(COSTS), batch.loaded(PROJECTS), as_of)


def overruns_and_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum overruns and savings separately per cost category."""
    return costs.overruns_and_savings(*read_loaded_sources(spark, source_dir, COSTS))


def material_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all valid material cost entries."""
    return costs.material_ledger(*read_loaded_sources(spark, source_dir, COSTS))


def named_cost_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cost entries denormalised with client, project and contractor names."""
    return costs.named_cost_entries(
        *read_loaded_sources(spark, source_dir, COSTS, PROJECTS, CONTRACTORS)
    )


def measure_avg_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean utilisation by ownership type, month and weekend flag."""
    return equipment.utilization_by_ownership(
        *read_loaded_sources(spark, source_dir, USAGE, EQUIPMENT)
    )


def utilization_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate utilisation, hours, fuel and maintenance cost by equipment type."""
    return equipment.utilization_by_type(
        *read_loaded_sources(spark, source_dir, USAGE, EQUIPMENT)
    )


def equipment_double_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days on which a machine was charged to multiple projects or for more than 24 hours."""
    return equipment.double_bookings(*read_loaded_sources(spark, source_dir, USAGE))


def equipment_deployments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize daily usage into deployments per machine and project."""
    return equipment.deployments(*read_loaded_sources(spark, source_dir, USAGE))


def approx_active_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct active machines and projects per month, per quarter and overall."""
    return equipment.active_fleet(*read_loaded_sources(spark, source_dir, USAGE))


def fleet_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each machine's latest assignment and lifetime totals."""
    return equipment.fleet_register(*read_loaded_sources(spark, source_dir, USAGE))


def running_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each machine's fuel and maintenance per operating hour."""
    return equipment.running_rates(*read_loaded_sources(spark, source_dir, USAGE))


def fuel_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find usage records whose fuel per operating hour exceeds twice the machine's median."""
    return equipment.fuel_anomalies(*read_loaded_sources(spark, source_dir, USAGE))


def utilization_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count usage records and sum idle hours per utilisation band."""
    return equipment.utilization_bands(*read_loaded_sources(spark, source_dir, USAGE))


def shared_equipment_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group projects connected by shared equipment, for joint fleet planning."""
    return fleet_network.shared_equipment_groups(
        *read_loaded_sources(spark, source_dir, USAGE)
    )


def delay_exposure_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count shared-equipment hops from each project to the nearest one with high delay risk."""
    batch = Batch.from_parquet(spark, source_dir)
    return fleet_network.delay_exposure(
        batch.loaded(USAGE), views.DELAY_RISK.over_batch(batch)
    )


def measure_reportable_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reportable incidents by the site's state and the worker's trade."""
    tables = read_loaded_sources(spark, source_dir, INCIDENTS, SITES, WORKERS)
    return safety.reportable_by_state_and_trade(*tables)


def reportable_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate reportable incidents and lost days by month."""
    return safety.reportable_trend(*read_loaded_sources(spark, source_dir, INCIDENTS))


def incident_site_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each incident with its project's last reported weather, headcount and delay."""
    return safety.site_conditions(
        *read_loaded_sources(spark, source_dir, INCIDENTS, PROGRESS)
    )


def injury_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trailing 12-month lost-time injury frequency and severity per project."""
    return safety.injury_rates(
        *read_loaded_sources(spark, source_dir, INCIDENTS, PROGRESS)
    )


def incidents_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total, reportable and lost-time incidents by incident type."""
    return safety.incidents_by_type(*read_loaded_sources(spark, source_dir, INCIDENTS))


def incidents_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count incidents by quarter and day of the week."""
    return safety.incidents_by_weekday(
        *read_loaded_sources(spark, source_dir, INCIDENTS)
    )


def delay_risk_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate project count and budget by project type and delay-risk tier."""
    return portfolio.delay_risk_matrix(Batch.from_parquet(spark, source_dir))


def executive_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return progress, cost, delay risk, utilisation and safety metrics for each project."""
    return portfolio.executive_overview(Batch.from_parquet(spark, source_dir))


def project_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all four fact tables by project and month."""
    return portfolio.project_month_summary(Batch.from_parquet(spark, source_dir))


def earned_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each project's earned value, performance indices and estimate at completion."""
    return portfolio.earned_value(Batch.from_parquet(spark, source_dir))


def contractor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return workforce, cost overrun and safety metrics for each contractor."""
    return portfolio.contractor_scorecard(Batch.from_parquet(spark, source_dir))
