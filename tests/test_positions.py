"""Tests for deduplicating and numbering rows by position."""

import pytest

from sitemart.frames import create_literal_df
from sitemart.operators import joins
from sitemart.operators.positions import number_by_position, number_last_rows
from tests.comparison import assert_rows_equal, plan, to_sorted_tuples

SCHEMA = "record int, place bigint, valid boolean"


@pytest.mark.parametrize("spread", [False, True])
def test_numbers_latest_rows_across_blocks_gaps_and_negative_positions(
    spark, request, spread
):
    if spread:
        request.getfixturevalue("many_tasks")
    positions = [-(2**63), *range(-70, 900), *range(10**6, 10**9, 10**7), 2**63 - 1]
    rows = [(n * n % 1201 or None, pos, n % 7 > 0) for n, pos in enumerate(positions)]
    latest_rows = {row[0]: row for row in rows}.values()
    row_numbers = {
        pos: n
        for n, pos in enumerate(sorted(r[1] for r in latest_rows if r[2]), start=1)
    }
    input_df = create_literal_df(spark, rows[::-1], SCHEMA)
    numbered_df = number_last_rows(input_df, ["record"], "place", "valid", "number")
    assert_rows_equal(
        to_sorted_tuples(numbered_df),
        [(*row, row_numbers.get(row[1])) for row in latest_rows],
    )


def test_duplicate_and_null_positions_get_unique_numbers_without_fan_out(spark):
    rows = [
        (1, 5, True),
        (1, 5, True),
        (2, 5, True),
        (2, 6, True),
        (3, None, True),
        (4, 5, False),
    ]
    input_df = create_literal_df(spark, rows, SCHEMA)
    assert_rows_equal(
        to_sorted_tuples(
            number_last_rows(input_df, ["record"], "place", "valid", "number")
        ),
        [(1, 5, True, 1), (2, 6, True, 2), (3, None, True, 3), (4, 5, False, None)],
    )
    numbered_df, count = number_by_position(input_df, "place", "valid", "position")
    assert (count, {row.position for row in numbered_df.collect()}) == (
        5,
        {1, 2, 3, 4, 5, None},
    )


def test_table_over_size_limit_is_not_broadcast(spark, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for length, is_broadcast in ((1, True), (100, False)):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS name")
        joined_df = spark.range(99).join(
            joins.broadcast_if_small(lookup_df), "id", "left"
        )
        assert ("Broadcast" in plan(joined_df)) is is_broadcast
