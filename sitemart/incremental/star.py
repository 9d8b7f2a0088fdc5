"""Incremental load of the full star schema with stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from sitemart.concurrency import for_each
from sitemart.incremental.jobs import (
    SourceFrames,
    IncrementalJob,
    assign_surrogate_keys,
)
from sitemart.incremental.tables import ChangelogTable, QuarantineTable, StoredTable
from sitemart.model.sources import SOURCES
from sitemart.model.spec import ORDER_COLUMN, Dimension, Fact, Table
from sitemart.model.star import DIM_DATE, DIMENSIONS, FACTS, MASTER_DIMENSIONS, TABLES
from sitemart.operators.aggregate import summarize
from sitemart.operators.changelog import REVISIT_COLUMN
from sitemart.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    left_join_lookup,
    union_all,
)
from sitemart.plans.cleaning import (
    REJECTED,
    conform_to_schema,
    filter_valid_rows,
    add_derived_columns,
)
from sitemart.plans.star import build_calendar
from sitemart.reports.views import VIEWS
from sitemart.storage.scratch import COMPACT_CODEC, materialize
from sitemart.storage.snapshots import SnapshotTransaction, Snapshot


def _build_changelog_table(table: Dimension | Fact) -> ChangelogTable:
    columns = [f"{table.key} {table.fields[0].type.simpleString()}"]
    if isinstance(table, Fact):
        columns += [
            *(f"{dimension.key} int" for dimension in table.dimensions),
            "late_members int",
        ]
    return ChangelogTable(
        table.source, "increment_no int", "first_increment int", *columns
    )


class IncrementalStarJob(IncrementalJob):
    """Maintain the eleven tables to match a full load of all rows so far, except for key values.

    No quality gate is applied. A fact with a late-arriving dimension member is stored with a null
    foreign key, which is backfilled by the increment that delivers the member.
    """

    sources = SOURCES
    records = {
        table: _build_changelog_table(table) for table in (*MASTER_DIMENSIONS, *FACTS)
    }
    quarantines = {fact: QuarantineTable(fact.source) for fact in FACTS}
    calendar = StoredTable(
        DIM_DATE.name,
        f"{DIM_DATE.schema}, first_increment int",
        [DIM_DATE.key],
        ["year"],
    )
    tables = (*records.values(), *quarantines.values(), calendar)

    def merge(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        """Merge an increment and record its ``source_rows`` and ``invalid_rows`` in the commit."""
        merge_members = partial(self._merge_members, txn, updates)
        merge_results = for_each(self.spark, MASTER_DIMENSIONS, merge_members)
        new_member_ids = {
            dimension: ids_df
            for dimension, ids_df in merge_results.items()
            if ids_df is not None
        }
        key_lookups = for_each(
            self.spark, MASTER_DIMENSIONS, partial(self._member_keys, txn)
        )
        steps = [
            *(
                partial(
                    self._merge_facts, txn, updates, new_member_ids, key_lookups, fact
                )
                for fact in FACTS
            ),
            *(
                partial(self.quarantines[fact].add, txn, updates[fact.source])
                for fact in FACTS
            ),
            partial(self._extend_calendar, txn, updates),
        ]
        for_each(self.spark, steps, lambda step: step())

    def current(self) -> dict[str, DataFrame]:
        """Return the eleven tables and six views by name, all read from the latest snapshot."""
        snapshot = self.store.latest()
        tables = {
            t.name: conform_to_schema(self._stored(snapshot, t), t.fields)
            for t in TABLES
        }
        return tables | {view.name: view.over_tables(tables) for view in VIEWS}

    def lineage(self) -> DataFrame:
        """Return each stored row's keys, surviving source row and first increment.

        ``late_members`` counts the foreign keys whose dimension member arrived in a later
        increment than that source row.
        """
        snapshot = self.store.latest()

        def select_lineage(table: Table) -> DataFrame:
            columns = [] if table is DIM_DATE else [ORDER_COLUMN]
            if isinstance(table, Fact):
                columns += [
                    *(d.key for d in (*table.dimensions, DIM_DATE)),
                    "late_members",
                ]
            id_exprs = (
                f"'{table.name}' AS table_name",
                f"bigint({table.key}) AS own_key",
            )
            return self._stored(snapshot, table).selectExpr(
                *id_exprs, "first_increment", *columns
            )

        return union_all(map(select_lineage, TABLES)).selectExpr(
            *("table_name", "own_key", ORDER_COLUMN, "first_increment"),
            *(dimension.key for dimension in DIMENSIONS),
            "coalesce(late_members, 0) AS late_members",
        )

    def quarantined(self, fact: Fact) -> DataFrame:
        return self.quarantines[fact].rows(self.store.latest())

    def _stored(self, snapshot: Snapshot, table: Table) -> DataFrame:
        if table is DIM_DATE:
            return self.calendar.rows(snapshot)
        return add_derived_columns(
            filter_valid_rows(self.records[table].rows(snapshot)), table.source
        )

    def _merge_members(
        self, txn: SnapshotTransaction, updates: SourceFrames, dimension: Dimension
    ) -> DataFrame | None:
        """Upsert a dimension and return the natural keys of its new members, or None if none."""
        dim_table = self.records[dimension]
        changes_df = dim_table.changes(txn, updates[dimension.source])
        keyed_df = assign_surrogate_keys(txn, dimension, changes_df)
        dim_table.apply(txn, keyed_df)
        new_ids_df = keyed_df.filter("before IS NULL").select(
            f"after.{dimension.natural_key}"
        )
        return None if new_ids_df.isEmpty() else broadcast_if_small(new_ids_df)

    def _member_keys(self, txn: SnapshotTransaction, dimension: Dimension) -> DataFrame:
        columns = dimension.natural_key, dimension.key, "first_increment"
        return broadcast_if_small(
            materialize(self.records[dimension].rows(txn).select(*columns))
        )

    def _merge_facts(
        self,
        txn: SnapshotTransaction,
        updates: SourceFrames,
        new_member_ids: dict[Dimension, DataFrame],
        key_lookups: dict[Dimension, DataFrame],
        fact: Fact,
    ) -> None:
        """Upsert incoming fact rows and backfill stored rows whose dimension member just arrived.

        The null filter that finds those rows is pushed down to the scan, so row groups without an
        unresolved foreign key are skipped.
        """
        fact_table = self.records[fact]
        upserts_df = updates[fact.source]
        unresolved_dfs = [
            null_safe_join(
                txn.read(fact_table.name).filter(isnull(d.key)),
                ids_df,
                [d.natural_key],
                "semi",
            )
            for d, ids_df in new_member_ids.items()
            if d in fact.dimensions and txn.paths(fact_table.name)
        ]
        if unresolved_dfs:
            backfill_df = materialize(
                union_all(unresolved_dfs).withColumn(REVISIT_COLUMN, lit(True)),
                COMPACT_CODEC,
            )
            upserts_df = union_all([upserts_df, backfill_df])
        changes_df = assign_surrogate_keys(
            txn, fact, fact_table.changes(txn, upserts_df, reread=True)
        )
        after = col("after")
        late_member_count = lit(0)
        for d in fact.dimensions:
            first_increment_column = f"{d.key}_since"
            changes_df = left_join_lookup(
                changes_df.withColumn(d.natural_key, col(f"after.{d.natural_key}")),
                key_lookups[d],
                *(d.natural_key, d.key, f"first_increment AS {first_increment_column}"),
            )
            after = after.withField(d.key, col(d.key))
            late_member_count += expr(
                f"if({first_increment_column} > after.increment_no, 1, 0)"
            )
        resolved_after = after.withField("late_members", late_member_count).alias(
            "after"
        )
        fact_table.apply(txn, changes_df.select("before", resolved_after))

    def _extend_calendar(self, txn: SnapshotTransaction, updates: SourceFrames) -> None:
        dates_df = union_all(
            updates[source].selectExpr(
                f"date({source.date_column or 'NULL'}) AS full_date",
                "increment_no",
                REJECTED,
            )
            for source in SOURCES
        )
        count_exprs = {
            "source_rows": "count(*)",
            "invalid_rows": f"count_if({REJECTED})",
        }
        daily_counts_df = materialize(
            summarize(dates_df, ["full_date", "increment_no"], **count_exprs)
        )
        sum_exprs = (f"coalesce(sum({name}), 0)" for name in count_exprs)
        increment_no, *totals = daily_counts_df.selectExpr(
            "max(increment_no)", *sum_exprs
        ).first()
        txn.properties.update(zip(count_exprs, totals, strict=True))
        first_increment = lit(increment_no).cast("int")
        calendar_df = build_calendar(daily_counts_df).withColumn(
            "first_increment", first_increment
        )
        self.calendar.append_unseen(txn, calendar_df)
