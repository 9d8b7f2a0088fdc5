"""Entry points that stream the Parquet sources in ``source_dir`` through a new job."""

from pyspark.sql import DataFrame, SparkSession

from sitemart.model.sources import PROJECTS, SITES
from sitemart.model.spec import Source
from sitemart.plans.batch import Batch
from sitemart.storage.scratch import materialize, create_scratch_dir
from sitemart.streaming import jobs
from sitemart.streaming.backfill import backfill
from sitemart.streaming.feeds import FeedJob


def stream_progress_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the progress stream and return the current valid report per project and day."""
    return _run_streaming_job(spark, source_dir, jobs.ProgressIngest)


def stream_budget_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's spend and budget consumption, with corrections applied."""
    return _run_streaming_job(spark, source_dir, jobs.BudgetTracker, PROJECTS)


def stream_delay_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's delay-risk tier, accounting for late and out-of-order reports."""
    return _run_streaming_job(spark, source_dir, jobs.DelayRiskTracker, PROJECTS)


def stream_weekly_equipment_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's machine hours and fuel consumption per week."""
    return _run_streaming_job(spark, source_dir, jobs.WeeklyEquipmentHours)


def stream_reject_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily invalid and late row counts per feed, flagging days with a high reject rate."""
    return _run_streaming_job(spark, source_dir, jobs.RejectMonitor)


def stream_incident_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one alert per reportable incident, and whether a correction withdrew it."""
    return _run_streaming_job(spark, source_dir, jobs.IncidentAlerts, SITES)


def _run_streaming_job(
    spark: SparkSession,
    source_dir: str,
    job_cls: type[FeedJob],
    *master_sources: Source,
) -> DataFrame:
    """Backfill a new job from ``source_dir`` and return its result.

    Master data is materialized once to avoid deduplicating it in every micro-batch.
    """
    history = Batch.from_parquet(spark, source_dir)
    scratch_dir = create_scratch_dir(spark, "stream")
    static_dfs = [materialize(history.loaded(source)) for source in master_sources]
    return backfill(
        job_cls(spark, f"{scratch_dir}/store", *static_dfs),
        history,
        f"{scratch_dir}/feed",
    )
