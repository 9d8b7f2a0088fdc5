"""A relational database warehouse that enforces the load rules as table constraints."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from sitemart.model.spec import Dimension, Fact, Field, Table
from sitemart.model.star import (
    DIM_DATE,
    DIM_MATERIAL,
    DIM_WORKER,
    TABLES,
    require_all_tables,
)
from sitemart.sinks.jdbc import Database, TableCount
from sitemart.warehouse.catalog import plain_identifier
from sitemart.warehouse.runs import EVENT_TABLE, MAX_ERROR_LENGTH, RunLedger
from sitemart.warehouse.targets import Warehouse

# Length limits count code points, but some databases count UTF-16 units (up to two per code point).
_UNITS_PER_CHARACTER = 2
_VARCHAR_UNITS_PER_CHAR = 8_000

_EVENT_COLUMNS_DDL = (
    "event_id bigint NOT NULL, run_id varchar(36) NOT NULL, status varchar(10) NOT NULL, "
    "event_time timestamp NOT NULL, source_rows bigint, rejected_rows bigint, "
    f"error_message varchar({_UNITS_PER_CHARACTER * MAX_ERROR_LENGTH}), "
    f"config_snapshot varchar({_VARCHAR_UNITS_PER_CHAR})"
)


class DatabaseWarehouse(Warehouse):
    """Stores the star schema and run events in one database schema, with one transaction per load.

    Report views use Spark SQL, so they are not created in the database. Use ``View.over_tables``.
    """

    def __init__(
        self, spark: SparkSession, database: Database, schema_name: str
    ) -> None:
        self._spark, self._database = spark, database
        self._schema = plain_identifier(schema_name)
        self.runs = _DatabaseLedger(spark, database, f"{self._schema}.{EVENT_TABLE}")

    def create(self) -> None:
        existing_tables = self._database.table_names(self._spark, self._schema)
        definitions = {
            table.name: ", ".join(self._definition(table)) for table in TABLES
        }
        self._database.execute(
            self._spark,
            *([f"CREATE SCHEMA {self._schema}"] if existing_tables is None else []),
            *(
                f"CREATE TABLE {self._schema}.{name} ({definition})"
                for name, definition in {
                    **definitions,
                    EVENT_TABLE: _EVENT_COLUMNS_DDL,
                }.items()
                if name not in (existing_tables or ())
            ),
        )

    def load(self, tables: Mapping[str, DataFrame]) -> list[TableCount]:
        require_all_tables(tables)
        ordered_tables = {
            f"{self._schema}.{table.name}": tables[table.name] for table in TABLES
        }
        return self._database.replace_tables(self._spark, ordered_tables)

    def tables(self) -> dict[str, DataFrame]:
        return {
            t.name: self._database.read(
                self._spark, f"{self._schema}.{t.name}", t.key
            ).selectExpr(
                *(
                    f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}"
                    for f in t.fields
                )
            )
            for t in TABLES
        }

    def analyze(self) -> None:
        if self._database.analyze_statement:
            format_args = (
                {"schema": self._schema, "table": table.name} for table in TABLES
            )
            statements = map(self._database.analyze_statement.format_map, format_args)
            self._database.execute(self._spark, *statements)

    def _definition(self, table: Table) -> Iterator[str]:
        """Yield the DDL for a table's columns and constraints."""
        quote = self._database.quoting(self._spark)
        parents = (*table.dimensions, DIM_DATE) if isinstance(table, Fact) else ()
        required = {
            table.key,
            *(p.key for p in parents if p not in (DIM_MATERIAL, DIM_WORKER)),
        }
        for field in table.fields:
            not_null = " NOT NULL" if field.required or field.name in required else ""
            yield f"{quote(field.name)} {_column_type(field)}{not_null}"
        yield f"PRIMARY KEY ({table.key})"
        yield from (
            f"CHECK (NOT ({f.bounds.excludes(f.name)}))"
            for f in table.fields
            if f.bounds
        )
        yield from (
            f"FOREIGN KEY ({p.key}) REFERENCES {self._schema}.{p.name}" for p in parents
        )
        if unique_columns := _unique_columns(table):
            yield f"UNIQUE ({', '.join(unique_columns)})"


class _DatabaseLedger(RunLedger):
    def __init__(self, spark: SparkSession, database: Database, table: str) -> None:
        super().__init__(spark)
        self._database, self._table = database, table

    def _store(self, events: DataFrame) -> None:
        self._database.append_rows(self._spark, {self._table: events})

    def _stored(self) -> DataFrame:
        events = self._database.read(self._spark, self._table, "event_id")
        return events.toDF(*map(str.lower, events.columns))


def _column_type(field: Field) -> str:
    if field.type != StringType():
        return field.type.simpleString()
    return f"varchar({_UNITS_PER_CHARACTER * (field.max_length or _VARCHAR_UNITS_PER_CHAR)})"


def _unique_columns(table: Table) -> list[str]:
    if isinstance(table, Fact):
        surrogate_keys = {d.natural_key: d.key for d in table.dimensions}
        return [
            surrogate_keys.get(column, DIM_DATE.key)
            for column in table.source.unique_key
        ]
    return [table.natural_key if isinstance(table, Dimension) else "full_date"]
