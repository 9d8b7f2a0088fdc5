"""Tests for bulk incremental loads, which merge records by key and position."""

import pytest

from sitemart.frames import create_literal_df
from sitemart.incremental import tables
from sitemart.incremental.queries import incremental_cost_merge, incremental_star_load
from sitemart.operators.changelog import find_bulk_changes, find_changes
from tests.comparison import (
    assert_tables_equal,
    run_reference_query,
    plan,
    count_shuffles_with_column,
)


@pytest.mark.parametrize("repeated", [[], [("new", 2, "fresh", None)]])
def test_bulk_change_detection_matches_row_level_detection(spark, repeated):
    existing = [
        ("old", 1),
        ("stale", 9),
        ("replayed", 3),
        (None, 4),
        ("waiting", 2),
        ("idle", 7),
    ]
    log_entries = [(key, position, "stored", 1, 1) for key, position in existing]
    log_entries += [("old", 1, "stored", -1, 2), ("old", 5, "corrected", 1, 2)]
    incoming = [
        ("old", 70),
        ("old", 6),
        ("stale", 8),
        ("replayed", 3),
        (None, 11),
        ("new", 2),
    ]
    rows = [(key, position, "fresh", None) for key, position in [*incoming, ("new", 1)]]
    rows += [("waiting", 2, "again", True), ("old", 1, "again", True), *repeated]
    base_schema = "record string, place bigint, note string"
    changelog_df = create_literal_df(
        spark, log_entries, f"{base_schema}, sign int, revision bigint"
    )
    incoming_df = create_literal_df(spark, rows, f"{base_schema}, revisit boolean")
    actual = find_bulk_changes(changelog_df, incoming_df, ["record"], "place").collect()
    assert len(actual) == 4
    assert set(actual) == set(
        find_changes(changelog_df, incoming_df, ["record"], "place").collect()
    )


def test_bulk_star_load_matches_reference_and_reads_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tables, "BULK_ROWS", 50)
    lineage_df = incremental_star_load(spark, awkward_dir)
    assert count_shuffles_with_column("src_order", [plan(lineage_df)]) == 0
    assert_tables_equal(
        lineage_df, run_reference_query(awkward_dir, "incremental_star_load")
    )


def test_bulk_cost_merge_matches_reference_and_reads_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tables, "BULK_ROWS", 1)
    costs_df = incremental_cost_merge(spark, awkward_dir)
    assert count_shuffles_with_column("quantity", [plan(costs_df)]) == 0
    assert_tables_equal(
        costs_df, run_reference_query(awkward_dir, "incremental_cost_merge")
    )
