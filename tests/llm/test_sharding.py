"""Tests that shards are balanced, contiguous, stratified by source and deterministic."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sitemart.frames import create_literal_df
from sitemart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import LONG_TEXT, collect_sorted, add_conflicting_columns

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["hot"] * 600 + ["books"] * 250 + [None] * 100 + [""] * 53


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, [(n, source, None) for n, source in enumerate(SOURCES)], SCHEMA
    )


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(rows):
    assignments = collect_sorted(assign_shards(rows, 7), "shard", "slot", "source")
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 7)
    for shard in range(7):
        for limit in (70, 1000):
            source_counts = Counter(
                source for n, slot, source in assignments if n == shard and slot < limit
            )
            for source, size in Counter(SOURCES).items():
                assert (
                    abs(
                        source_counts[source]
                        - source_counts.total() * size / len(SOURCES)
                    )
                    <= 2
                )


def test_assignments_depend_on_seed_but_not_partitioning(rows):
    def collect_assignments(df, seed):
        return collect_sorted(assign_shards(df, 7, seed=seed), "shard", "slot")

    baseline = collect_assignments(rows, 0)
    assert (
        baseline
        == collect_assignments(rows.repartition(5), 0)
        != collect_assignments(rows, 1)
    )
    assert len({shard for shard, _ in baseline[:30]}) == 7


def test_many_small_sources_do_not_skew_shards(spark):
    rows = [(n, "hot" if n % 2 else f"site {n}", "") for n in range(2_000)]
    hot_source_df = assign_shards(create_literal_df(spark, rows, SCHEMA), 4).filter(
        "source = 'hot'"
    )
    assert all(
        220 < count < 280
        for count in Counter(collect_sorted(hot_source_df, "shard")).values()
    )


@pytest.mark.parametrize("count", [0, 3, 12])
def test_null_and_duplicate_rows_are_each_assigned_a_slot(spark, count):
    rows = ([(None, None, None), (1, "a", LONG_TEXT), (1, "a", "")] * 4)[:count]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "Shard", "row", "draw", "_range"
    )
    assignments = collect_sorted(
        assign_shards(docs_df, 5), "shard", "slot", "row", "_range"
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 5)
    assert [row[2:] for row in assignments] == [("extra", "extra")] * count


def test_each_shard_is_written_as_one_file_in_slot_order(rows, tmp_path):
    write_shards(rows, str(tmp_path / "shards"), 3)
    expected = sorted(
        zip(
            collect_sorted(assign_shards(rows, 3), "shard", "slot"), range(len(SOURCES))
        )
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) == 3 and written_ids == [doc_id for _, doc_id in expected]
