"""Jobs that merge sources incrementally by arrival time and resume from stored watermarks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, when

from sitemart.concurrency import for_each
from sitemart.functions.dates import month_start
from sitemart.incremental.history import HISTORY_SCHEMA, merge_scd2_history
from sitemart.incremental.tables import (
    GroupSummaryTable,
    ChangelogTable,
    QuarantineTable,
    RunningTotalsTable,
    StatefulJob,
)
from sitemart.model.sources import COSTS, PROJECTS, WORKERS
from sitemart.model.spec import (
    ORDER_COLUMN,
    RECEIVED_AT_COLUMN,
    Dimension,
    Fact,
    Source,
)
from sitemart.model.star import DIM_WORKER
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.operators.numbering import add_global_row_number
from sitemart.operators.positions import number_by_position
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import (
    REJECTED,
    apply_load_transforms,
    clean,
    filter_valid_rows,
)
from sitemart.storage.scratch import COMPACT_CODEC, materialize, temporary_stages
from sitemart.storage.snapshots import SnapshotTransaction, Snapshot

SourceFrames = Mapping[Source, DataFrame]
"""One increment's cleaned, materialized rows per source, tagged with ``increment_no``."""

Watermark = dict[str, int]
"""The latest arrival time that an increment covers, per source, in microseconds since the epoch."""

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


class IncrementalJob(StatefulJob, ABC):
    """Base class for jobs that maintain tables incrementally from a set of sources.

    An increment's changes and its watermark are committed atomically. Readers therefore see only
    complete increments, and after a crash the job simply reruns the interrupted one.

    Merges are idempotent, so each increment includes the previous watermark in its range. This
    picks up rows that arrived later with exactly that timestamp.
    """

    sources: ClassVar[tuple[Source, ...]]

    @abstractmethod
    def merge(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        """Apply an increment to the job's tables within the transaction."""

    def advance(
        self,
        batch: Batch,
        until: datetime | None = None,
        look_back: timedelta = timedelta(0),
    ) -> Snapshot:
        """Merge rows received from the watermark (inclusive) up to ``until`` (exclusive), if given.

        If rows can arrive out of order, set ``look_back`` to the maximum expected delay. If the
        watermark does not advance, the rows are merged into the last increment.
        """
        committed = self._watermarks()
        previous = committed[-1] if committed else {}
        start = {
            name: time - look_back // _MICROSECOND for name, time in previous.items()
        }
        if until is None:
            upper_bounds = self._newest_times(batch, start)
        else:
            upper_bounds = {
                s.name: (until - _EPOCH) // _MICROSECOND - 1 for s in self.sources
            }
        end = previous | {
            s: max(time, previous.get(s, time)) for s, time in upper_bounds.items()
        }
        watermarks = committed if committed and end == previous else [*committed, end]
        return self._apply(batch, start, watermarks, len(watermarks))

    def replay(self, batch: Batch, increment_no: int) -> Snapshot:
        """Reprocess an earlier increment. Only rows missed by the original run have any effect."""
        watermarks = self._watermarks()
        if not 1 <= increment_no <= len(watermarks):
            raise ValueError(f"There is no increment {increment_no} to replay")
        return self._apply(
            batch, [{}, *watermarks][increment_no - 1], watermarks, increment_no
        )

    def _watermarks(self) -> list[Watermark]:
        return self.store.latest().properties.get("watermarks", [])

    def _newest_times(self, batch: Batch, start: Watermark) -> Watermark:
        max_times_df = union_all(
            _filter_received_between(batch, source, start, {}).selectExpr(
                f"'{source.name}' AS source_name",
                f"unix_micros(max({RECEIVED_AT_COLUMN})) AS time",
            )
            for source in self.sources
        )
        return dict(max_times_df.dropna().collect())

    def _apply(
        self,
        batch: Batch,
        start: Watermark,
        watermarks: list[Watermark],
        increment_no: int,
    ) -> Snapshot:
        def stage_source(source: Source) -> DataFrame:
            cleaned_df = clean(
                _filter_received_between(
                    batch, source, start, watermarks[increment_no - 1]
                ),
                source,
            )
            return materialize(
                cleaned_df.withColumn("increment_no", lit(increment_no)), COMPACT_CODEC
            )

        txn = self.store.draft()
        with temporary_stages():
            self.merge(txn, for_each(self.spark, self.sources, stage_source))
        return txn.commit(watermarks=watermarks)


def assign_surrogate_keys(
    txn: SnapshotTransaction, table: Dimension | Fact, changes_df: DataFrame
) -> DataFrame:
    """Populate the surrogate key and ``first_increment`` in ``changes_df``.

    Both are permanent once assigned, even while a record is rejected. Valid records without a key
    get the next unused keys, in natural key order for dimensions and source row order for facts.
    For facts, ``changes_df`` is evaluated more than once.
    """
    needs_key_sql = f"before.{table.key} IS NULL AND NOT after.{REJECTED}"
    is_new = expr(needs_key_sql)
    if isinstance(table, Dimension):
        order_by = [~is_new, asc_nulls_last(f"after.{table.natural_key}")]
        numbered_df = add_global_row_number(changes_df, order_by, "position")
        new_key_count = numbered_df.filter(is_new).count()
    else:
        numbered_df, new_key_count = number_by_position(
            changes_df, f"after.{ORDER_COLUMN}", needs_key_sql, "position"
        )
    last_keys = txn.properties.setdefault("last_keys", {})
    last_key = last_keys.get(table.name, 0)
    last_keys[table.name] = last_key + new_key_count
    if last_keys[table.name] > table.max_key:
        raise OverflowError(f"{table.key} would exceed {table.max_key}")
    surrogate_key = when(is_new, last_key + col("position")).otherwise(
        col(f"before.{table.key}")
    )
    first_increment = when(is_new, col("after.increment_no")).otherwise(
        col("before.first_increment")
    )
    after_with_key = col("after").withField(
        table.key, surrogate_key.cast(table.fields[0].type)
    )
    return numbered_df.select(
        "before",
        after_with_key.withField("first_increment", first_increment).alias("after"),
    )


class CostMergeJob(IncrementalJob):
    """Maintain the current valid version of each cost. An invalid correction retracts the cost."""

    sources = (COSTS,)
    costs = ChangelogTable(COSTS, "increment_no int")
    quarantine = QuarantineTable(COSTS)
    tables = (costs, quarantine)

    def merge(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        steps = self.costs.upsert, self.quarantine.add
        for_each(self.spark, steps, lambda step: step(txn, updates[COSTS]))

    def current_costs(self) -> DataFrame:
        """Return the same costs as a full reload, each with the increment that delivered it."""
        valid_df = apply_load_transforms(
            filter_valid_rows(self.costs.rows(self.store.latest())), COSTS
        )
        return valid_df.selectExpr(
            "cost_id", ORDER_COLUMN, *COSTS.columns[1:], "increment_no"
        )

    def quarantined(self) -> DataFrame:
        return self.quarantine.rows(self.store.latest())


class WorkerDimensionJob(IncrementalJob):
    """Maintain the worker dimension as SCD1: attributes are overwritten and keys stay stable."""

    sources = (WORKERS,)
    workers = ChangelogTable(
        WORKERS, "increment_no int", "worker_key int", "first_increment int"
    )
    tables = (workers,)

    def merge(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        changes_df = self.workers.changes(txn, updates[WORKERS])
        self.workers.apply(txn, assign_surrogate_keys(txn, DIM_WORKER, changes_df))

    def current_workers(self) -> DataFrame:
        return self.workers.rows(self.store.latest()).selectExpr(
            *DIM_WORKER.columns, "first_increment", "increment_no AS current_increment"
        )


class ProjectHistoryJob(IncrementalJob):
    """Maintain the SCD2 project history. An increment updates only the projects it contains."""

    sources = (PROJECTS,)
    versions = GroupSummaryTable("project_history", HISTORY_SCHEMA, PROJECTS.record_key)
    tables = (versions,)

    def merge(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        def merge_history(projects_df: DataFrame) -> DataFrame:
            return merge_scd2_history(
                self.versions.rows_in(txn, projects_df), updates[PROJECTS]
            )

        self.versions.refresh(txn, updates[PROJECTS], merge_history)

    def history(self) -> DataFrame:
        return self.versions.rows(self.store.latest()).drop(ORDER_COLUMN)


class MonthlyCostTotalsJob(IncrementalJob):
    """Maintain actual cost totals per project and month.

    A corrected cost is subtracted from its old month and added to its new month.
    """

    sources = (COSTS,)
    costs = ChangelogTable(COSTS)
    totals = RunningTotalsTable(
        "monthly_totals",
        "project_id string, month_start date",
        amounts=["actual_cost_myr"],
    )
    tables = (costs, totals)

    def merge(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        changes_df = apply_load_transforms(
            filter_valid_rows(self.costs.upsert(txn, updates[COSTS])), COSTS
        )
        self.totals.add(txn, changes_df.selectExpr("*", month_start("cost_date")))

    def restatement(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return the project months whose row count or total differs between two snapshots."""
        combined_df = union_all(
            self.totals.rows(snapshot).selectExpr(
                *self.totals.key,
                f"row_count AS rows_{side}",
                f"actual_cost_myr AS actual_{side}_myr",
            )
            for side, snapshot in (("before", before), ("after", after))
        )
        metric_columns = [
            "rows_before",
            "rows_after",
            "actual_before_myr",
            "actual_after_myr",
        ]
        monthly_df = summarize(
            combined_df,
            self.totals.key,
            **{name: f"coalesce(max({name}), 0)" for name in metric_columns},
        )
        return monthly_df.filter(
            "rows_before <> rows_after OR actual_before_myr <> actual_after_myr"
        ).selectExpr(
            *self.totals.key,
            "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' "
            "ELSE 'changed' END AS change_type",
            *metric_columns,
        )


def _filter_received_between(
    batch: Batch, source: Source, start: Watermark, end: Watermark
) -> DataFrame:
    """Return a source's raw rows received between two watermarks, inclusive.

    The bare column is compared with literals so that predicate pushdown skips the files of other
    increments.
    """
    raw_df = batch.raw(source)
    if source.name in start:
        raw_df = raw_df.filter(
            f"{RECEIVED_AT_COLUMN} >= timestamp_micros({start[source.name]})"
        )
    if source.name in end:
        raw_df = raw_df.filter(
            f"{RECEIVED_AT_COLUMN} <= timestamp_micros({end[source.name]})"
        )
    return raw_df
