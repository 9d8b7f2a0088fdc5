"""Compare Spark results with reference SQL queries run by DuckDB over the same files."""

import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sitemart.plain_sql import statement

_STDOUT_LOCK = Lock()


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        scan = f"read_parquet('{files}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM {scan}")
    return connection


def run_reference_query(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run the library's named reference SQL query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(statement(query_name)).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as sorted tuples, with UTC timestamps regardless of the system time zone."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in _to_arrow(table).columns), strict=True)
    )


def plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles_with_column(column: str, plans: Iterable[str]) -> int:
    """Count the shuffles in ``plans`` whose input includes ``column``."""
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def assert_tables_equal(actual: pa.Table | DataFrame, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _to_arrow(actual)
    assert _column_types(actual_table) == _column_types(
        wanted
    ), f"{_column_types(actual_table)} != {_column_types(wanted)}"
    assert_rows_equal(to_sorted_tuples(actual_table), to_sorted_tuples(wanted))


def assert_rows_equal(actual: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a small tolerance for floating-point values."""
    actual = _sort_rows(actual)
    wanted = _sort_rows(wanted)
    for actual_row, expected_row in zip(actual, wanted, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
