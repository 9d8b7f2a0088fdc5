"""Bulk loads into the existing tables of a relational database."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.errors import ReconciliationError
from sitemart.storage.scratch import materialize, temporary_stages

LOAD_ATTEMPTS = 3


class TableCount(NamedTuple):
    """Expected and loaded row counts for a table."""

    table_name: str
    expected_rows: int
    loaded_rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC connection. Credentials belong in ``properties``; they are never persisted or shown.

    Attributes:
        max_connections: Maximum number of tasks connected to the database concurrently.
        batch_size: Number of rows written or fetched per round trip.
        empty_statement: SQL template that clears a table within a transaction. ``TRUNCATE`` is much
            faster, but is only safe on databases that can roll it back.
        analyze_statement: SQL template that refreshes statistics, e.g. ``ANALYZE {schema}.{table}``,
            for databases that do not refresh them automatically.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 5_000
    empty_statement: str = "DELETE FROM {table}"
    analyze_statement: str | None = None

    def replace_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> list[TableCount]:
        """Like ``append_rows``, but the transaction first clears the tables in reverse order."""
        clear_statements = [
            self.empty_statement.format(table=table) for table in reversed(tables)
        ]
        return self.append_rows(spark, tables, *clear_statements)

    def append_rows(
        self, spark: SparkSession, tables: Mapping[str, DataFrame], *pre_statements: str
    ) -> list[TableCount]:
        """Atomically append rows to existing tables, matching columns by name.

        Each input is materialized and loaded in parallel into a staging table, where its row count
        is verified. A single transaction then runs ``pre_statements`` and inserts into the target
        tables in order, so any failure leaves them unchanged.
        """
        quote = self.quoting(spark, exact=True)
        target_cols = {
            table: self._stored_columns(table, df) for table, df in tables.items()
        }
        counts, inserts = [], []
        with temporary_stages(), ExitStack() as cleanup_stack:
            for table, df in for_each(
                spark, tables, lambda t: materialize(tables[t])
            ).items():
                staging_table = f"{table}_{uuid4().hex[:12]}"
                self._write(staging_table, df.limit(0), "errorifexists")
                cleanup_stack.callback(
                    self.execute, spark, f"DROP TABLE {staging_table}"
                )
                counts.append(self._fill(staging_table, table, df))
                columns = ", ".join(map(quote, target_cols[table]))
                inserts.append(
                    f"INSERT INTO {table} ({columns}) SELECT * FROM {staging_table}"
                )
            self.execute(spark, *pre_statements, *inserts)
        return counts

    def read(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``key``."""
        bounds_query = (
            f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._scan(spark, query=bounds_query).first()
        return self._scan(
            spark,
            dbtable=table,
            partitionColumn=key,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.max_connections,
            fetchsize=self.batch_size,
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute DDL or DML statements in a single transaction, which Spark itself cannot do."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def table_names(self, spark: SparkSession, schema: str) -> set[str] | None:
        """Return the lowercase table names in a schema, or None if the schema does not exist."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            normalized = (
                schema.upper()
                if metadata.storesUpperCaseIdentifiers()
                else schema.lower()
            )
            pattern = normalized.replace("_", f"{metadata.getSearchStringEscape()}_")
            if not metadata.getSchemas(None, pattern).next():
                return None
            results = metadata.getTables(None, pattern, "%", None)
            return {
                results.getString("TABLE_NAME").lower()
                for _ in iter(results.next, False)
            }

    def quoting(self, spark: SparkSession, exact: bool = False) -> Callable[[str], str]:
        """Return a function that quotes identifiers.

        Unless ``exact`` is set, names are uppercased if the database uppercases unquoted ones.
        """
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            quote = metadata.getIdentifierQuoteString()
            upper = metadata.storesUpperCaseIdentifiers()
        normalize_case = str.upper if upper and not exact else str
        return (
            lambda name: quote + normalize_case(name).replace(quote, 2 * quote) + quote
        )

    def _connection(self, spark: SparkSession) -> closing:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _stored_columns(self, table: str, df: DataFrame) -> list[str]:
        """Resolve the columns of ``df`` to the target table's column names, ignoring case."""
        target_df = self._scan(df.sparkSession, dbtable=table)
        target_cols = {name.lower(): name for name in target_df.columns}
        unknown_cols = [name for name in df.columns if name.lower() not in target_cols]
        if unknown_cols:
            raise ValueError(f"{table} has no column for: {', '.join(unknown_cols)}")
        return [target_cols[name.lower()] for name in df.columns]

    def _fill(self, staging_table: str, table: str, df: DataFrame) -> TableCount:
        """Load an empty staging table and verify its row count.

        A task that fails just after committing is retried and inserts duplicates. The staging table
        has no unique constraint to reject them, so it is cleared and reloaded on a count mismatch.
        """
        spark, expected = df.sparkSession, df.count()
        for _ in range(LOAD_ATTEMPTS):
            self._write(staging_table, df, "append")
            (loaded,) = self._scan(
                spark, query=f"SELECT count(*) AS loaded FROM {staging_table}"
            ).first()
            if loaded == expected:
                return TableCount(table, expected, loaded)
            self.execute(spark, self.empty_statement.format(table=staging_table))
        raise ReconciliationError(table, expected, loaded)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, mode=mode, properties=dict(self.properties))

    def _scan(self, spark: SparkSession, **options: str | int) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, **self.properties, **options)
            .load()
        )
