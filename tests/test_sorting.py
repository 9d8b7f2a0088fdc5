"""Tests for sorting by position, with the rows shuffled as compressed blocks."""

import math

import pytest

from sitemart.operators import sorting
from sitemart.operators.sorting import sort_by_position
from sitemart.sinks.csv_files import write_csv

SCHEMA = "place bigint, text string, amount double, crew int, flag boolean"


def test_sort_produces_balanced_globally_ordered_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorting, "_BUFFER_BYTES", 100_000)
    num_rows = 50_021
    ranks_df = spark.range(num_rows, numPartitions=2).selectExpr(
        f"id * 7919 % {num_rows} AS rank"
    )
    input_df = ranks_df.selectExpr("rank * rank * rank - 1000 AS place", "rank")
    write_csv(
        sort_by_position(input_df, "place", 4_000).drop("place"),
        str(tmp_path / "sorted"),
    )
    ranks_per_file = [
        file.read_text().split()[1:] for file in sorted(tmp_path.glob("sorted/part-*"))
    ]
    assert [int(rank) for ranks in ranks_per_file for rank in ranks] == list(
        range(num_rows)
    )
    assert len(ranks_per_file) == 13
    assert max(map(len, ranks_per_file)) <= 4_400


@pytest.mark.parametrize("range_rows", [1, 3, 100])
def test_sort_preserves_values_with_null_duplicate_and_extreme_positions(
    spark, range_rows
):
    expected = [
        (None, "first", 1.5, 1, True),
        (-(2**63), "", -0.0, 0, False),
        (0, None, 0.0, None, None),
        (7, 'two\r\n"lines" ', math.nan, -1, True),
        (7, 'two\r\n"lines" ', math.nan, -1, True),
        (2**63 - 2, "工地 🏗", math.inf, 2**31 - 1, False),
        (2**63 - 1, "NA", None, 3, None),
    ]
    input_df = spark.createDataFrame(expected[::-1], SCHEMA).coalesce(2)
    actual = sort_by_position(input_df, "place", range_rows).collect()
    assert repr(list(map(tuple, actual))) == repr(expected)


@pytest.mark.parametrize("count", [0, 3])
def test_sort_preserves_header_and_rows_when_all_positions_are_null(
    spark, tmp_path, count
):
    input_df = spark.range(count).selectExpr("bigint(NULL) AS place", "'x' AS text")
    write_csv(sort_by_position(input_df, "place", 1), str(tmp_path / "sorted"))
    (file,) = tmp_path.glob("sorted/part-*")
    assert file.read_text() == "place,text\n" + ",x\n" * count
