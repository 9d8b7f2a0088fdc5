"""Test generic operators against brute-force results on skewed, multi-partition data."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import asc_nulls_last, expr

from sitemart.frames import create_empty_df, create_literal_df
from sitemart.operators import changelog
from sitemart.operators.aggregate import compare_versions, compute_fingerprints
from sitemart.operators.dedup import get_latest_per_key
from sitemart.operators.joins import left_join_lookup, inner_join_dimension
from sitemart.operators.numbering import (
    median_per_key,
    add_global_row_number,
    rank_descending,
)
from sitemart.operators.temporal import as_of_join, sessionize_days, build_scd2_versions
from sitemart.storage.scratch import materialize
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "key string, position int, value double"


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 3 + [None, "", "a", "A", "b", "c"]
    values = [None, 0.0, 0.0, 1.5, 2.0, 7.0]
    return [
        (rng.choice(keys), n, rng.choice(values))
        for n in rng.sample(range(10_000), 300)
    ]


@pytest.fixture
def table(spark, rows):
    return create_literal_df(spark, rows, SCHEMA).repartition(5)


def test_get_latest_per_key_keeps_entire_latest_row(table, rows):
    latest = {row[0]: row for row in sorted(rows, key=lambda row: row[1])}
    assert_rows_equal(
        get_latest_per_key(table, ["key"], "position").collect(), latest.values()
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(table, rows):
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    numbered_df = add_global_row_number(table, [asc_nulls_last("key"), "position"], "n")
    assert_rows_equal(
        numbered_df.collect(), [(*row, n) for n, row in enumerate(ordered, start=1)]
    )


def test_row_numbering_handles_empty_input(spark):
    assert (
        add_global_row_number(
            create_empty_df(spark, SCHEMA), ["position"], "n"
        ).collect()
        == []
    )


def test_equal_values_share_a_rank(table, rows):
    non_null_rows = [row for row in rows if row[2] is not None]
    ranked_df = rank_descending(
        table.dropna(subset="value"), "value", "position", "rank"
    )
    expected = [
        (*row, 1 + sum(r[2] > row[2] for r in non_null_rows)) for row in non_null_rows
    ]
    assert_rows_equal(ranked_df.collect(), expected)


def test_medians_are_exact(table, rows):
    groups = defaultdict(list)
    for key, position, value in rows:
        if value is not None:
            groups[key].append(value * position)
    scaled_df = table.withColumn("value", expr("value * position"))
    medians_df = median_per_key(scaled_df, ["key"], "value", "position", "median")
    assert_rows_equal(
        medians_df.collect(), [(k, statistics.median(v)) for k, v in groups.items()]
    )


def test_dimension_joins_are_null_safe(spark):
    fact_df = create_literal_df(spark, [("a",), ("A",), (None,), ("",)], "id string")
    dim_df = create_literal_df(spark, [("a", 1), (None, 2)], "id string, key int")
    matches = [("a", 1), (None, 2)]
    assert_rows_equal(
        inner_join_dimension(fact_df, dim_df, "id", "key").collect(), matches
    )
    assert_rows_equal(
        left_join_lookup(fact_df, dim_df, "id", "key").collect(),
        [*matches, ("A", None), ("", None)],
    )


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    days_df = create_literal_df(
        spark,
        [("a", day(n)) for n in (0, 1, 4, 5)] + [(None, day(2))],
        "k string, d date",
    )
    states = [
        ("a", day(1), "open"),
        ("a", day(5), None),
        (None, day(0), "odd"),
        ("b", day(0), "other"),
    ]
    actual_df = as_of_join(
        days_df,
        create_literal_df(spark, states, "k string, d date, s string"),
        "k",
        "d",
        "then",
    )
    assert_rows_equal(
        actual_df.select("k", "d", "then.d", "then.s").collect(),
        [
            ("a", day(0), None, None),
            ("a", day(1), day(1), "open"),
            ("a", day(4), day(1), "open"),
            ("a", day(5), day(5), None),
            (None, day(2), day(0), "odd"),
        ],
    )


def test_sessionize_days_max_gap_is_inclusive(spark):
    days_df = create_literal_df(
        spark, [("a", day(n)) for n in (0, 7, 15, 16)], "k string, d date"
    )
    actual = sessionize_days(days_df, ["k"], "d", 7, "start").orderBy("d").collect()
    assert [row.start for row in actual] == [day(0), day(0), day(15), day(15)]


def test_scd2_versions_open_on_change_without_gaps(table, rows):
    versions = defaultdict(list)
    for key, time, value in sorted(rows, key=lambda row: row[1]):
        history = versions[key]
        if not history or history[-1][2] != value:
            if history:
                history[-1][4] = time
            history.append([key, len(history) + 1, value, time, None])
    expected = [version for history in versions.values() for version in history]
    assert_rows_equal(
        build_scd2_versions(table, "key", "position", ["value"]).collect(), expected
    )


def test_changelog_state_and_signed_sum_match_latest_rows(spark, rows):
    log_df = create_empty_df(spark, f"{SCHEMA}, sign int, revision bigint")
    null_key_rows = [row for row in rows if row[0] is None]
    for revision, increment in enumerate(
        (rows[:20], null_key_rows, [], rows[20:], rows[:20])
    ):
        changes = changelog.find_changes(
            log_df, create_literal_df(spark, increment, SCHEMA), ["key"], "position"
        )
        log_df = materialize(
            log_df.unionByName(changelog.build_changelog_entries(changes, revision))
        )
    latest = {row[0]: row for row in sorted(rows, key=lambda row: row[1])}
    current_df = changelog.get_latest_entries(log_df, ["key"]).drop("sign", "revision")
    assert_rows_equal(current_df.collect(), latest.values())
    assert log_df.selectExpr("sum(sign * position)").first()[0] == sum(
        row[1] for row in latest.values()
    )
    assert log_df.filter("revision = 4").isEmpty()


def test_fingerprints_ignore_row_order_but_not_null_position(spark):
    versions = {
        "one": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "moved": [(None, "a"), ("b", "c")],
        "empty": [],
    }
    dfs = {
        n: create_literal_df(spark, rows, "x string, y string")
        for n, rows in versions.items()
    }
    actual = compute_fingerprints(dfs)
    assert actual["one"] == actual["reordered"] != actual["moved"] and actual[
        "empty"
    ] == (0, 0)


def test_compare_versions_distinguishes_null_from_empty_string(spark):
    def make_names_df(*values):
        return create_literal_df(spark, zip(values), "name string")

    before = {"some": make_names_df("a", None, "gone"), "none": make_names_df()}
    after = {"some": make_names_df("a", "a", None, "", ""), "none": make_names_df()}
    actual = compare_versions(before, after, "label").collect()
    assert_rows_equal(actual, [("some", 3, 5, 2), ("none", 0, 0, 0)])
