"""Tests for the pigeonhole similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from sitemart.frames import create_literal_df
from sitemart.llm import near_duplicates
from sitemart.llm.near_duplicates import group_near_duplicates, deduplicate_by_group
from sitemart.llm.segments import Segments, SimilarityConfig
from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
)


def generate_borderline_pairs(percent, num_pairs=150):
    """Generate text pairs of varying size, each at the similarity threshold or one word below it."""
    rng, texts = random.Random(percent), []
    for pair_id in range(num_pairs):
        union = [f"p{pair_id}w{n}" for n in range(rng.randint(1, 160))]
        overlap = -(-percent * len(union) // 100) - (pair_id % 4 == 0)
        split = rng.choice((overlap, rng.randint(overlap, len(union))))
        texts += [" ".join(union[:split]), " ".join(union[:overlap] + union[split:])]
    return texts


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_compatible_set_sizes_share_band_with_enough_segments(percent):
    config = SimilarityConfig(1, percent)
    sizes = np.arange(600)
    primary, secondary = (
        np.array(config.placement(sizes, is_secondary)).T
        for is_secondary in (False, True)
    )
    for smaller in range(1, 600):
        band, num_segments, max_distance = primary[smaller]
        for larger in range(smaller, min(600, 100 * smaller // percent + 1)):
            larger_placement = (
                primary[larger] if primary[larger][0] == band else secondary[larger]
            )
            distance = (100 - percent) * (smaller + larger) // (100 + percent)
            assert (band, num_segments) == tuple(larger_placement[:2])
            assert (
                distance <= min(max_distance, larger_placement[2])
                and max_distance < num_segments
            )


def test_deletion_signature_matches_set_without_shingle():
    config = SimilarityConfig(1, 80)
    (shingles,) = config.hashed_sets([" ".join(map(str, range(70))).encode()])
    segment_indices, signatures = Segments(config, [shingles], False).deletions()
    assert (
        signatures[0]
        == Segments(config, [shingles[1:]], False).signatures[segment_indices[0]]
    )


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_probing_alone_finds_all_pairs_at_threshold(spark, monkeypatch, percent):
    monkeypatch.setattr(near_duplicates, "_LEADERS_TRIED", 0)
    texts = generate_borderline_pairs(percent)
    clusters_df = group_near_duplicates(documents(spark, texts), 1, percent)
    expected = brute_force.find_similarity_clusters(dict(enumerate(texts)), 1, percent)
    assert sorted(to_sorted_tuples(clusters_df)) == expected


@pytest.mark.usefixtures("many_tasks")
def test_chains_dense_clusters_and_edge_cases_match_brute_force(spark):
    chain = [generate_text(150, 1)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    dense_cluster = [
        replace_random_words(generate_text(140, 2), seed % 6, seed)
        for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A",
        "a b",
        "A\tB",
        "a b c",
        "la la la",
        *chain,
        *dense_cluster,
    ]
    random.Random(3).shuffle(texts)
    docs_df = add_conflicting_columns(
        documents(spark, texts), "n_shingles", "digest", "node", "group"
    )
    clusters_df = group_near_duplicates(docs_df, 3, 90)
    assert sorted(
        to_sorted_tuples(clusters_df)
    ) == brute_force.find_similarity_clusters(dict(enumerate(texts)), 3, 90)


def test_verification_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    texts = [
        replace_random_words(generate_text(200, 4), seed % 2, seed)
        for seed in range(2_000)
    ]
    assert set(
        collect_sorted(group_near_duplicates(documents(spark, texts)), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) <= 2_000


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (9, LONG_TEXT),
        (-7, replace_random_words(LONG_TEXT, 50, 0)),
        (1, None),
        (2, ""),
        (None, "no id"),
    ]
    rows += [
        (3, "twice"),
        (3, "twice"),
        (4, "a lesser text"),
        (4, "twice"),
        (5, "a lesser text"),
    ]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "component_id", "row", "_recency"
    )
    deduplicated_df = deduplicate_by_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "text", "row") == [
        (rows[i][1], "extra") for i in (1, 2, 3, 5, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
