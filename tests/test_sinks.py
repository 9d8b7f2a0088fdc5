"""Tests that data round-trips through each sink unchanged."""

import math
import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sitemart.errors import MissingSourceError
from sitemart.frames import create_empty_df, create_literal_df
from sitemart.model.sources import SITES
from sitemart.model.star import FACT_USAGE
from sitemart.plans.queries import fact_equipment_usage
from sitemart.reports.views import BUDGET_VS_ACTUAL
from sitemart.sinks.clustered import ClusteredFacts
from sitemart.sinks.csv_files import read_csv, write_csv
from sitemart.sinks.jdbc import Database
from sitemart.warehouse.load import LoadSettings, open_warehouse, run_load
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    plan,
    to_sorted_tuples,
)
from tests.one_row_batch import Delivery


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS,
        "a\rb",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '\\"',
        "\\",
        "#x",
        "\t",
        "text",
        "a\0b",
    ]
    numbers = [None, math.inf, -math.inf, 0.1 + 0.2, 1e300]
    rows = [(text, None, None, text) for text in strings]
    rows += [(None, number, date(225, 3, 4), None) for number in numbers]
    schema = "text string, number double, day date, again string"
    write_csv(create_literal_df(spark, rows, schema), str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), schema).collect(), rows)


def test_empty_csv_export_includes_header(spark, tmp_path):
    write_csv(create_empty_df(spark, "a int, b string"), str(tmp_path / "out"))
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == ["a,b\n"]


def test_clustered_facts_overwrite_with_sorted_monthly_partitions(
    spark, tiny_dir, tmp_path
):
    usage_df = fact_equipment_usage(spark, tiny_dir)
    sink = ClusteredFacts(spark, str(tmp_path))
    sink.replace(
        {FACT_USAGE: usage_df.limit(1).replace(usage_df.first().date_key, 19990101)}
    )
    sink.replace({FACT_USAGE: usage_df})
    assert_rows_equal(
        sink.read(FACT_USAGE).drop("month_key").collect(), usage_df.collect()
    )

    (table_dir,) = sink.store.latest().paths(FACT_USAGE.name)
    files = list(Path(table_dir.removeprefix("file:")).glob("month_key=*/*.parquet"))
    date_keys = sorted(row.date_key for row in usage_df.collect())
    assert len(files) == len({date_key // 100 for date_key in date_keys}) > 1
    for file in files:
        project_keys = pq.ParquetFile(file).read()["project_key"].to_pylist()
        assert project_keys == sorted(project_keys)

    start_key = date_keys[len(date_keys) // 3]
    end_key = date_keys[len(date_keys) // 2]
    filtered_df = sink.read(FACT_USAGE, (start_key, end_key))
    assert filtered_df.count() == sum(
        start_key <= date_key <= end_key for date_key in date_keys
    )
    assert re.search(
        rf"PartitionFilters: .*month_key#\d+ <= {end_key // 100}", plan(filtered_df)
    )


@pytest.fixture
def database(spark):
    """Create an in-memory Derby database with a table that holds one stale row."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    stale_df = create_literal_df(
        spark, [(Decimal(9), "stale", 99)], "amount decimal(18,2), note string, ID int"
    )
    stale_df.write.jdbc(url, "entries")
    return Database(url, max_connections=2, batch_size=3)


def test_bulk_load_matches_columns_by_name_and_preserves_nulls_and_schema(
    spark, database
):
    rows = [
        (n, text, Decimal("1234567890123456.10") if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    entries_df = create_literal_df(
        spark, rows, "id int, note string, amount decimal(18,2)"
    )
    database.replace_tables(spark, {"entries": entries_df})
    loaded_df = database.read(spark, "entries", "id")
    assert loaded_df.columns == ["amount", "note", "ID"]
    assert_rows_equal(to_sorted_tuples(loaded_df.select("id", "note", "amount")), rows)


def test_unknown_column_is_rejected_before_table_is_cleared(spark, database):
    with pytest.raises(ValueError, match="no column for: surplus"):
        database.replace_tables(
            spark, {"entries": spark.sql("SELECT 1 AS id, 2 AS surplus")}
        )
    assert database.read(spark, "entries", "id").count() == 1


@pytest.mark.parametrize(
    "value", ["int(raise_error('lost'))", "9999999999"], ids=["plan", "fill"]
)
def test_failed_load_preserves_existing_rows(spark, database, value):
    with pytest.raises(Exception, match="lost|outside the range"):
        database.replace_tables(spark, {"entries": spark.sql(f"SELECT {value} AS id")})
    assert database.read(spark, "entries", "id").count() == 1
    assert database.table_names(spark, "app") == {"entries"}


def test_full_load_populates_database_with_enforced_constraints(
    spark, database, tmp_path
):
    raw_dir = Delivery().change(SITES, site_name="Gate\n区 ").write(tmp_path / "raw")
    settings = LoadSettings(
        raw_dir,
        str(tmp_path / "exports"),
        source_format="parquet",
        warehouse_target="database",
        database=database,
    )
    run_load(spark, settings)
    with pytest.raises(MissingSourceError):
        run_load(spark, replace(settings, raw_data_dir=str(tmp_path / "nothing")))

    warehouse = open_warehouse(spark, settings)
    tables = warehouse.tables()
    for name in ("dim_site", "dim_date", "fact_safety_incidents"):
        assert_tables_equal(tables[name], run_reference_query(raw_dir, name))
    assert BUDGET_VS_ACTUAL.over_tables(tables).first().actual_cost_myr == 1100
    history_df = warehouse.runs.history()
    assert to_sorted_tuples(history_df.select("status", "source_rows")) == [
        ("FAILED", None),
        ("SUCCESS", 10),
    ]
    assert "derby" not in str(history_df.collect())
    for set_clause in ("project_key = 2", "quantity = -1", "cost_category = NULL"):
        with pytest.raises(Exception, match="IntegrityConstraintViolation"):
            database.execute(
                spark, f"UPDATE site_dw.fact_project_costs SET {set_clause}"
            )


def test_table_is_reloaded_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([1, 2, 1])

    def write_with_simulated_retry(*args, **kwargs):
        for _ in range(next(write_counts)):
            original_jdbc(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    database.replace_tables(
        spark, {"entries": create_literal_df(spark, [(1,), (2,)], "id int")}
    )
    assert to_sorted_tuples(database.read(spark, "entries", "id").select("id")) == [
        (1,),
        (2,),
    ]


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    connection = Database(
        "jdbc:example://host/db?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(connection)
