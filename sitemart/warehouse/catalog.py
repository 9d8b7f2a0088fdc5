"""Manage the Spark catalog schema that exposes a warehouse to SQL clients."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from sitemart.concurrency import for_each
from sitemart.frames import create_literal_df
from sitemart.functions.text import literal
from sitemart.model.spec import Table
from sitemart.model.star import TABLES

_STATISTICS_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "min_value double, max_value double, distinct_estimate bigint"
)


def plain_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL; otherwise raise ``ValueError``."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name


class CatalogSchema:
    """A schema identified by its name parts, such as ``("site_dw",)`` or ``("lake", "site_dw")``."""

    def __init__(self, spark: SparkSession, *name_parts: str) -> None:
        self.spark = spark
        self.name = ".".join(map(plain_identifier, name_parts))

    def qualify(self, relation: str) -> str:
        return f"{self.name}.{relation}"

    def read(self, relation: str) -> DataFrame:
        """Read a table or view in the schema the way a SQL client would."""
        return self.spark.sql(f"SELECT * FROM {self.qualify(relation)}")

    def create(self, location: str | None = None) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} {_location_clause(location)}"
        )

    def create_table(
        self,
        name: str,
        columns_ddl: str,
        location: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create a table if absent: external Parquet if ``location`` is set, otherwise managed."""
        table = self.qualify(name)
        storage_clause = (
            f"USING parquet {_location_clause(location)}" if location else ""
        )
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) {storage_clause} {partition_clause}"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def replace_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")

    def alter_view(self, name: str, query: str) -> None:
        """Redefine a view atomically. ``CREATE OR REPLACE`` would drop it first."""
        self.spark.sql(f"ALTER VIEW {self.qualify(name)} AS {query}")

    def view_names(self) -> set[str]:
        views = self.spark.sql(f"SHOW VIEWS IN {self.name}").collect()
        return {view.viewName for view in views if not view.isTemporary}

    def view_text(self, name: str) -> str:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualify(name)} AS JSON"
        ).first()
        return json.loads(metadata_json)["view_text"]

    def analyze(self, get_table_name: Callable[[Table], str]) -> None:
        """Compute catalog row counts and column statistics for the star schema's tables."""
        statement = "ANALYZE TABLE {} COMPUTE STATISTICS FOR ALL COLUMNS"
        names = [self.qualify(get_table_name(table)) for table in TABLES]
        for_each(self.spark, names, lambda name: self.spark.sql(statement.format(name)))

    def statistics(self, get_table_name: Callable[[Table], str]) -> DataFrame:
        """Return the statistics from ``analyze``, one row per column, without scanning any data."""
        stats_by_table = for_each(
            self.spark, TABLES, lambda t: self._column_statistics(t, get_table_name(t))
        )
        rows = [row for table_stats in stats_by_table.values() for row in table_stats]
        return create_literal_df(self.spark, rows, _STATISTICS_SCHEMA)

    def _column_statistics(self, table: Table, name: str) -> list[tuple]:
        describe_sql = f"DESCRIBE EXTENDED {self.qualify(name)}"
        (metadata_json,) = self.spark.sql(f"{describe_sql} AS JSON").collect()[0]
        row_count = int(json.loads(metadata_json)["statistics"]["num_rows"])
        rows = []
        for field in table.fields:
            stats = dict(self.spark.sql(f"{describe_sql} {field.name}").collect())
            has_min_max = isinstance(field.type, NumericType) and stats["min"] != "NULL"
            min_value, max_value = (
                float(stats[bound]) if has_min_max else None for bound in ("min", "max")
            )
            null_count = int(stats["num_nulls"])
            distinct_count = int(stats["distinct_count"])
            rows.append(
                (
                    table.name,
                    field.name,
                    row_count,
                    null_count,
                    min_value,
                    max_value,
                    distinct_count,
                )
            )
        return rows


def _location_clause(location: str | None) -> str:
    return f"LOCATION {literal(location)}" if location else ""
