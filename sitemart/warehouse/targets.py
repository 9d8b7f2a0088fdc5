"""Spark catalog warehouse targets for loading the star schema."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.errors import ReconciliationError
from sitemart.model.spec import Fact, Table
from sitemart.model.star import DIMENSIONS, FACTS, TABLES, require_all_tables
from sitemart.operators.aggregate import count_rows
from sitemart.reports.views import VIEWS
from sitemart.sinks.clustered import MONTH_KEY, write_clustered
from sitemart.sinks.jdbc import TableCount
from sitemart.storage.snapshots import SnapshotTransaction, Snapshot, SnapshotStore
from sitemart.warehouse.catalog import CatalogSchema
from sitemart.warehouse.pointer import (
    POINTER_VIEW,
    parse_batch_no,
    build_pointer_query,
    build_public_view_queries,
)
from sitemart.warehouse.runs import CatalogLedger, RunLedger

DEFAULT_CHUNK_ROWS = 5_000


class Warehouse(ABC):
    """A database schema holding the eleven star schema tables and a run ledger."""

    runs: RunLedger

    @abstractmethod
    def create(self) -> None:
        """Create the schema and its twelve tables if they do not exist, preserving all data."""

    @abstractmethod
    def load(self, tables: Mapping[str, DataFrame]) -> object:
        """Overwrite all star schema tables with ``tables``."""

    @abstractmethod
    def tables(self) -> dict[str, DataFrame]:
        """Return the star schema tables currently visible to readers."""

    @abstractmethod
    def analyze(self) -> None:
        """Refresh the query optimizer statistics for the live tables."""


class SnapshotWarehouse(Warehouse):
    """A Parquet-backed warehouse that atomically switches all tables and views to a new batch.

    Each batch is written, registered under versioned table names and committed to the snapshot
    store, from which a lost catalog can be rebuilt. A single statement then updates the pointer
    view (see ``pointer``). Fact tables are clustered by month and project. The batch number is the
    store version that first published the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema_name: str) -> None:
        self.spark = spark
        self.schema = CatalogSchema(spark, schema_name)
        self.runs = CatalogLedger(self.schema)
        schemas = {table.name: table.schema for table in DIMENSIONS}
        schemas |= {fact.name: f"{fact.schema}, {MONTH_KEY} int" for fact in FACTS}
        self.store = SnapshotStore(spark, folder, schemas)

    def create(self) -> None:
        """Initialize the catalog and sync it to the latest batch if it is new or stale."""
        ledger_path = f"{self.store.root}/runs"
        self.store.files.make_folder(ledger_path)
        self.schema.create(f"{self.store.root}/catalog")
        self.runs.create(ledger_path)
        existing_views = self.schema.view_names()
        view_queries = build_public_view_queries(self.schema.qualify(POINTER_VIEW))
        if POINTER_VIEW not in existing_views:
            self.schema.replace_view(POINTER_VIEW, build_pointer_query(0, {}))
        missing_views = view_queries.keys() - existing_views
        for_each(
            self.spark,
            missing_views,
            lambda name: self.schema.replace_view(name, view_queries[name]),
        )
        latest = self.store.latest()
        if self.live_batch() != _get_batch_no(latest):
            self._register(latest)
            self._point_at(latest)

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        require_all_tables(tables)
        transaction = self.store.draft()
        self.write_tables(transaction, TABLES, tables)
        self.publish(transaction)

    def write_tables(
        self,
        transaction: SnapshotTransaction,
        table_specs: Sequence[Table],
        tables: Mapping[str, DataFrame],
    ) -> None:
        """Write the tables listed in ``table_specs`` to the unpublished batch."""

        def write_table(table: Table) -> None:
            if isinstance(table, Fact):
                write_clustered(
                    table, tables[table.name], transaction.new_folder(table.name)
                )
            else:
                transaction.replace(table.name, tables[table.name])

        for_each(self.spark, reversed(table_specs), write_table)

    def publish(self, transaction: SnapshotTransaction) -> None:
        """Publish a fully written batch. On failure, the previous batch stays live."""
        published = [*transaction.properties.get("published", []), transaction.version]
        self._switch(transaction, batch_no=transaction.version, published=published)

    def restore(self, batch_no: int | None = None) -> None:
        """Restore a previously published batch, by default the one before the live batch.

        This is a metadata-only operation, so the batch's files must not have been cleaned up.
        """
        published = self.store.latest().properties.get("published", [])
        live_batch_no = self.live_batch()
        if batch_no is None:
            batch_no = max(
                (version for version in published if version < live_batch_no),
                default=None,
            )
        if batch_no not in published:
            raise ValueError(
                f"There is no such batch to restore; published were {published}"
            )
        self._switch(
            self.store.draft(like=self.store.at(batch_no)), published=published
        )

    def live_batch(self) -> int:
        """Return the batch number visible to SQL clients, or 0 if there is none.

        Falls back to the latest snapshot's batch if the catalog is not initialized.
        """
        if self.spark.catalog.tableExists(self.schema.qualify(POINTER_VIEW)):
            return parse_batch_no(self.schema.view_text(POINTER_VIEW))
        return _get_batch_no(self.store.latest())

    def tables(self) -> dict[str, DataFrame]:
        """Return DataFrames pinned to the live batch and unaffected by later publishes."""
        batch = self._live()
        table_dfs = for_each(
            self.spark, TABLES, lambda table: batch.read(table.name).drop(MONTH_KEY)
        )
        return {table.name: df for table, df in table_dfs.items()}

    def analyze(self) -> None:
        self.schema.analyze(partial(_versioned_table_name, self._live()))

    def statistics(self) -> DataFrame:
        """Return the statistics computed by ``analyze``, one row per column."""
        return self.schema.statistics(partial(_versioned_table_name, self._live()))

    def _live(self) -> Snapshot:
        return self.store.at(self.live_batch())

    def _switch(self, transaction: SnapshotTransaction, **properties: object) -> None:
        """Register and commit the batch, then update the pointer view.

        If the pointer was not updated, roll back the commit so that it cannot go live later.
        """
        self._register(transaction)
        committed = transaction.commit(**properties)
        try:
            self._point_at(committed)
        except Exception:
            pointer_updated = False
            try:
                pointer_updated = self.live_batch() == _get_batch_no(committed)
            finally:
                if not pointer_updated:
                    self.store.draft(like=self.store.at(committed.version - 1)).commit()
            if not pointer_updated:
                raise

    def _register(self, batch: Snapshot) -> None:
        def register_table(table: Table) -> None:
            (folder,), schema_ddl = (
                batch.paths(table.name),
                self.store.schemas[table.name],
            )
            partition_by = MONTH_KEY if isinstance(table, Fact) else None
            self.schema.create_table(
                _versioned_table_name(batch, table), schema_ddl, folder, partition_by
            )

        for_each(self.spark, TABLES if batch.folders else (), register_table)

    def _point_at(self, batch: Snapshot) -> None:
        qualified_names = {
            t: self.schema.qualify(_versioned_table_name(batch, t))
            for t in TABLES
            if batch.folders
        }
        self.schema.alter_view(
            POINTER_VIEW, build_pointer_query(_get_batch_no(batch), qualified_names)
        )


class ChunkedWarehouse(Warehouse):
    """Catalog-managed tables, such as those in a cloud warehouse, that are reloaded in place.

    These targets have no multi-table transactions, so readers can see a partial reload. To
    compensate, every load reconciles source and target row counts. A chunk is an insert batch or,
    for Parquet tables, a row group; large Parquet fact tables do best with a million rows per chunk.
    """

    def __init__(
        self,
        schema: CatalogSchema,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        location: str | None = None,
    ) -> None:
        if chunk_rows < 1:
            raise ValueError(f"A chunk must hold at least one row, not {chunk_rows}")
        self.spark, self.schema = schema.spark, schema
        self.runs = CatalogLedger(schema)
        self._chunk_rows = chunk_rows
        self._location = location

    def create(self) -> None:
        self.schema.create(self._location)
        for_each(
            self.spark, TABLES, lambda t: self.schema.create_table(t.name, t.schema)
        )
        self.runs.create()

    def load(self, tables: Mapping[str, DataFrame]) -> list[TableCount]:
        """Truncate and reload all tables, returning the reconciled row counts.

        Facts are truncated first and loaded last, so they never reference a missing dimension row.
        """
        require_all_tables(tables)
        for table in TABLES[::-1]:
            self.spark.sql(f"TRUNCATE TABLE {self.schema.qualify(table.name)}")
        for table_specs in (DIMENSIONS, FACTS):
            for_each(
                self.spark,
                table_specs,
                lambda table: self._insert(table, tables[table.name]),
            )
        counts = self.reconcile(tables)
        qualified_names = {name: self.schema.qualify(name) for name in tables}
        for_each(
            self.spark,
            VIEWS,
            lambda v: self.schema.replace_view(v.name, v.sql(qualified_names)),
        )
        return counts

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: self.schema.read(table.name) for table in TABLES}

    def analyze(self) -> None:
        self.schema.analyze(attrgetter("name"))

    def reconcile(self, tables: Mapping[str, DataFrame]) -> list[TableCount]:
        """Return expected and loaded row counts in load order, raising on the first mismatch."""
        expected = count_rows(tables)
        loaded = count_rows(self.tables())
        counts = [TableCount(t.name, expected[t.name], loaded[t.name]) for t in TABLES]
        for count in counts:
            if count.loaded_rows != count.expected_rows:
                raise ReconciliationError(*count)
        return counts

    def _insert(self, table: Table, rows: DataFrame) -> None:
        option_keys = "`parquet.block.row.count.limit`", "batchsize"
        options_sql = ", ".join(f"{key} = {self._chunk_rows}" for key in option_keys)
        target = f"{self.schema.qualify(table.name)} WITH ({options_sql})"
        self.spark.sql(
            f"INSERT INTO {target} BY NAME SELECT * FROM {{rows}}", rows=rows
        )


def _get_batch_no(snapshot: Snapshot) -> int:
    return snapshot.properties.get("batch_no", 0)


def _versioned_table_name(batch: Snapshot, table: Table) -> str:
    """Derive a catalog table name from the table's folder, which is unique per load attempt."""
    (folder,) = batch.folders[table.name]
    return "batch_" + folder.lstrip("0").replace("-", "_").replace("/", "_")
