"""Stored table types that an incremental load or a micro-batch can update in a single commit.

Each table is hash-partitioned and sorted by key within partitions. An update reads and writes only
the affected partitions. Input rows are read more than once, so pass materialized DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.functions.numbers import total
from sitemart.model.spec import ORDER_COLUMN, Source
from sitemart.operators.aggregate import summarize
from sitemart.operators.changelog import (
    REVISION_COLUMN,
    SIGN_COLUMN,
    find_bulk_changes,
    find_changes,
    get_latest_entries,
    build_changelog_entries,
    get_latest_entries_by_anti_join,
)
from sitemart.operators.dedup import get_latest_per_key
from sitemart.operators.joins import null_safe_join
from sitemart.plans.cleaning import REJECT_REASON, REJECTED, filter_quarantined_rows
from sitemart.storage.scratch import COMPACT_CODEC, materialize
from sitemart.storage.snapshots import SnapshotTransaction, Snapshot, SnapshotStore

BULK_ROWS = 10_000
BULK_UPDATE_FRACTION = 0.01
"""A bulk merge needs at least ``BULK_ROWS`` rows and this fraction of the affected changelog."""


class StoredTable:
    """A table sorted by ``key`` and partitioned by ``partition_by`` (default: the full key)."""

    def __init__(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.name = name
        self.schema = schema
        self.key = key
        self._partition_by = partition_by or key

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's current rows as of ``snapshot``."""
        return self._folded(snapshot.read(self.name))

    def rows_in(self, snapshot: Snapshot, groups_df: DataFrame) -> DataFrame:
        """Return the rows matching ``groups_df``, which must include the partition columns."""
        return self._folded(
            null_safe_join(
                self._near(snapshot, groups_df), groups_df, groups_df.columns, "semi"
            )
        )

    def append(self, txn: SnapshotTransaction, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without reading existing data, and return them as stored."""
        return txn.append(self.name, rows, self._partition_by, self.key)

    def append_unseen(self, txn: SnapshotTransaction, rows: DataFrame) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(txn, null_safe_join(rows, self._near(txn, rows), self.key, "anti"))

    def compact(self, txn: SnapshotTransaction, max_folders: int) -> None:
        """Rewrite each partition that spans more than ``max_folders`` folders into one folder."""
        folder_counts = txn.folders_per_partition(self.name)
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }
        self._rewrite(txn, fragmented, self._folded)

    def _folded(self, entries: DataFrame) -> DataFrame:
        """Drop stored entries that later ones have superseded."""
        return entries

    def _touched(self, snapshot: Snapshot, rows: DataFrame) -> set[int]:
        partitions_df = rows.select(snapshot.partition(self._partition_by)).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def _near(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Read the stored entries, pruned to the partitions that ``rows`` hash to."""
        is_empty = not snapshot.paths(self.name)
        return snapshot.read(
            self.name, None if is_empty else self._touched(snapshot, rows)
        )

    def _rewrite(
        self,
        txn: SnapshotTransaction,
        partitions: set[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if partitions:
            rewritten_df = transform(txn.read(self.name, partitions))
            txn.drop_partitions(self.name, partitions)
            self.append(txn, rewritten_df)


class UpsertTable(StoredTable):
    """Keeps the latest row per key by ``order``, for writers that do not need the previous row."""

    def __init__(self, name: str, schema: str, key: Sequence[str], order: str) -> None:
        super().__init__(name, schema, key)
        self._order = order

    def _folded(self, entries: DataFrame) -> DataFrame:
        return get_latest_per_key(entries, self.key, self._order)


class QuarantineTable(UpsertTable):
    """All invalid rows received from a source, deduplicated, with their reject reason."""

    def __init__(self, source: Source) -> None:
        schema = (
            f"{ORDER_COLUMN} bigint, {source.cleaned_schema}, {REJECT_REASON} string"
        )
        super().__init__(
            f"{source.name}_quarantine", schema, [ORDER_COLUMN], ORDER_COLUMN
        )
        self._source = source

    def add(self, txn: SnapshotTransaction, cleaned_df: DataFrame) -> None:
        """Quarantine the invalid rows of ``cleaned_df``."""
        self.append(txn, filter_quarantined_rows(cleaned_df, self._source))


class ChangelogTable(StoredTable):
    """A source's latest cleaned rows plus any ``extra_columns``, stored as a changelog.

    Rejected rows are stored as tombstones, so that a late or replayed older valid row cannot
    restore a withdrawn record. The table is partitioned by record id alone, which co-locates all
    the daily rows of a project.
    """

    def __init__(self, source: Source, *extra_columns: str) -> None:
        columns = [
            f"{ORDER_COLUMN} bigint",
            source.cleaned_schema,
            f"{REJECTED} boolean",
            *extra_columns,
        ]
        schema = ", ".join(
            [*columns, f"{SIGN_COLUMN} int", f"{REVISION_COLUMN} bigint"]
        )
        super().__init__(source.name, schema, source.record_key, source.record_key[:1])

    def rows(self, snapshot: Snapshot) -> DataFrame:
        return get_latest_entries_by_anti_join(snapshot.read(self.name), self.key)

    def changes(
        self, snapshot: Snapshot, incoming_df: DataFrame, reread: bool = False
    ) -> DataFrame:
        """Return the changes ``incoming_df`` would make, as ``before`` and ``after`` structs.

        Set ``reread`` if the result will be read more than once.
        """
        changelog_df = self._near(snapshot, incoming_df)
        incoming_count = incoming_df.count()
        if (
            incoming_count >= BULK_ROWS
            and incoming_count >= BULK_UPDATE_FRACTION * changelog_df.count()
        ):
            return find_bulk_changes(changelog_df, incoming_df, self.key, ORDER_COLUMN)
        changes_df = find_changes(changelog_df, incoming_df, self.key, ORDER_COLUMN)
        return materialize(changes_df, COMPACT_CODEC) if reread else changes_df

    def apply(self, txn: SnapshotTransaction, changes_df: DataFrame) -> DataFrame:
        """Append ``changes_df`` to the changelog and return the changes as signed rows."""
        return self.append(txn, build_changelog_entries(changes_df, txn.version))

    def upsert(self, txn: SnapshotTransaction, incoming_df: DataFrame) -> DataFrame:
        """Insert new keys, update existing ones, and return the changes as signed rows."""
        return self.apply(txn, self.changes(txn, incoming_df))

    def _folded(self, entries: DataFrame) -> DataFrame:
        return get_latest_entries(entries, self.key)


class RunningTotalsTable(StoredTable):
    """A ``row_count`` and sums of ``amounts`` per key, updated incrementally from signed rows.

    Each sum tracks its non-null value count, so it reverts to null once all values are retracted.
    """

    def __init__(
        self,
        name: str,
        key_schema: str,
        amounts: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        sum_fields = (
            f"{amount} decimal(28,2), {amount}_values bigint" for amount in amounts
        )
        key = [column.split()[0] for column in key_schema.split(", ")]
        schema = ", ".join([key_schema, "row_count bigint", *sum_fields])
        super().__init__(name, schema, key, partition_by)
        self.amounts = amounts

    def add(self, txn: SnapshotTransaction, signed_df: DataFrame) -> None:
        """Add inserted rows to the totals and subtract retracted ones."""
        deltas, measures = [f"{SIGN_COLUMN} AS row_count"], {
            "row_count": "sum(row_count)"
        }
        for amount in self.amounts:
            count_col = f"{amount}_values"
            deltas += [
                f"{SIGN_COLUMN} * {amount} AS {amount}",
                f"nvl2({amount}, {SIGN_COLUMN}, 0) AS {count_col}",
            ]
            measures[amount] = (
                f"CASE WHEN sum({count_col}) > 0 THEN {total(amount)} END"
            )
            measures[count_col] = f"sum({count_col})"

        def apply_deltas(totals_df: DataFrame) -> DataFrame:
            combined_df = totals_df.unionByName(
                signed_df.selectExpr(*self.key, *deltas)
            )
            return summarize(combined_df, self.key, **measures).filter("row_count > 0")

        self._rewrite(txn, self._touched(txn, signed_df), apply_deltas)


class GroupSummaryTable(StoredTable):
    """Rows recomputed per key, for aggregates that cannot be retracted, such as a latest value."""

    def refresh(
        self,
        txn: SnapshotTransaction,
        changed_df: DataFrame,
        recompute: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the groups affected by ``changed_df`` with the output of ``recompute``."""
        groups_df = changed_df.select(*self.key).distinct()

        def replace_groups(rows: DataFrame) -> DataFrame:
            return null_safe_join(rows, groups_df, self.key, "anti").unionByName(
                recompute(groups_df)
            )

        self._rewrite(txn, self._touched(txn, changed_df), replace_groups)


class StatefulJob:
    """A job that stores its ``tables`` in ``folder``; see ``SnapshotStore`` for ``partitions``."""

    tables: ClassVar[tuple[StoredTable, ...]]

    def __init__(
        self, spark: SparkSession, folder: str, partitions: int | None = None
    ) -> None:
        self.spark = spark
        schemas = {table.name: table.schema for table in self.tables}
        self.store = SnapshotStore(spark, folder, schemas, partitions)

    def compact(self, max_folders: int = 16) -> Snapshot:
        """Compact partitions fragmented by repeated appends, without changing query results.

        The store supports a single writer, so schedule compaction between the job's own runs.
        """
        txn = self.store.draft()
        for_each(self.spark, self.tables, lambda table: table.compact(txn, max_folders))
        return txn.commit()
