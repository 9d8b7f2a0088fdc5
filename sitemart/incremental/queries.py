"""Entry points that load the Parquet sources in ``source_dir`` incrementally from an empty state.

Each increment runs in a new job instance, so it relies only on persisted state. Tables are written
to ``output_dir``, which defaults to a new scratch directory.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from operator import methodcaller
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from sitemart.incremental.history import project_history
from sitemart.incremental.jobs import (
    CostMergeJob,
    IncrementalJob,
    MonthlyCostTotalsJob,
    ProjectHistoryJob,
    WorkerDimensionJob,
)
from sitemart.incremental.star import IncrementalStarJob
from sitemart.model.sources import PROJECTS
from sitemart.plans.batch import Batch
from sitemart.storage.scratch import create_scratch_dir, temporary_stages
from sitemart.warehouse.runs import FolderLedger

Job = TypeVar("Job", bound=IncrementalJob)

PERIOD_CLOSES = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 7, 1, tzinfo=UTC))


def incremental_cost_merge(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = PERIOD_CLOSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge costs up to each cutoff, then the remainder, and replay the last closed period."""
    batch = Batch.from_parquet(spark, source_dir)
    job = _run_increments(CostMergeJob, batch, cutoffs, output_dir)
    job.replay(batch, increment_no=len(cutoffs))
    return job.current_costs()


def incremental_worker_upsert(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = PERIOD_CLOSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert workers up to each cutoff, then the remainder, keeping surrogate keys stable."""
    batch = Batch.from_parquet(spark, source_dir)
    return _run_increments(
        WorkerDimensionJob, batch, cutoffs, output_dir
    ).current_workers()


def incremental_star_load(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = PERIOD_CLOSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the star schema incrementally, recording each run, and return row-level key lineage."""
    batch = Batch.from_parquet(spark, source_dir)
    state_dir = output_dir or create_scratch_dir(spark, "star")
    run_ledger = FolderLedger(spark, f"{state_dir}/runs")
    steps = [methodcaller("advance", batch, until) for until in (*cutoffs, None)]
    for step in (*steps, methodcaller("replay", batch, len(cutoffs))):
        with run_ledger.recording({"raw_data_dir": source_dir}) as counts:
            properties = step(IncrementalStarJob(spark, state_dir)).properties
            counts.update(
                source_rows=properties["source_rows"],
                rejected_rows=properties["invalid_rows"],
            )
    return IncrementalStarJob(spark, state_dir).lineage()


def monthly_cost_restatement(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = PERIOD_CLOSES[-1],
    output_dir: str | None = None,
) -> DataFrame:
    """Return the project months whose totals are restated by costs received since ``cutoff``."""
    batch = Batch.from_parquet(spark, source_dir)
    state_dir = output_dir or create_scratch_dir(spark, "monthly_costs")
    cutoff_snapshot = MonthlyCostTotalsJob(spark, state_dir).advance(batch, cutoff)
    job = MonthlyCostTotalsJob(spark, state_dir)
    return job.restatement(cutoff_snapshot, job.advance(batch))


def scd2_project_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD2 history of each project's name, status, end date and budget."""
    history_dir = output_dir or create_scratch_dir(spark, "project_history")
    with temporary_stages():
        history_df = project_history(
            Batch.from_parquet(spark, source_dir).cleaned(PROJECTS)
        )
        history_df.write.parquet(history_dir)
    return spark.read.schema(history_df.schema).parquet(history_dir)


def scd2_incremental_update(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = PERIOD_CLOSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge project history up to each cutoff, then the rest, and replay the last closed period."""
    batch = Batch.from_parquet(spark, source_dir)
    job = _run_increments(ProjectHistoryJob, batch, cutoffs, output_dir)
    job.replay(batch, increment_no=len(cutoffs))
    return job.history()


def _run_increments(
    job_type: type[Job],
    batch: Batch,
    cutoffs: Sequence[datetime],
    output_dir: str | None,
) -> Job:
    state_dir = output_dir or create_scratch_dir(batch.spark, "increments")
    for until in (*cutoffs, None):
        job_type(batch.spark, state_dir).advance(batch, until)
    return job_type(batch.spark, state_dir)
