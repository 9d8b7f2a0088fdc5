"""Tests for suffix sorting and exact substring deduplication against brute-force references."""

import os
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemart.frames import create_literal_df
from sitemart.llm import repeats
from sitemart.llm.repeats import remove_repeats
from sitemart.llm.suffix_sort import sort_suffixes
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

SUFFIXES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=12
).map(b"".join)


def collect_dedup_results(result_df):
    return [
        (kept_bytes, len(spans))
        for kept_bytes, spans in collect_sorted(
            result_df, "kept_bytes", "removed_spans"
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(SUFFIXES, max_size=40), st.sampled_from([1, 14, 70, 500]))
def test_deep_shallow_sort_matches_builtin_sort(suffixes, shallow_depth):
    order, lcp_lengths = sort_suffixes(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)
    assert list(lcp_lengths[1:]) == [
        len(os.path.commonprefix(p)) for p in pairwise(sorted(suffixes))
    ]


def test_removes_only_repeats_of_at_least_minimum_length(spark):
    passage = generate_text(100, 2).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:400]}>",
        f"é{passage[:400]}è {passage[:400]}é",
        f"({passage[1:400]})",
        passage[:200],
        passage[200:400],
        "q" * 400,
        "r" * 401,
        generate_text(9_000, 3) + passage[:450],
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "document", "spans", "others", "N_BYTES"
    )
    result_df = remove_repeats(docs_df)
    assert collect_dedup_results(result_df) == brute_force.remove_repeated_spans(
        texts, 400
    )
    assert set(collect_sorted(result_df, "document", "spans")) == {("extra", "extra")}


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("size", [12, 60])
def test_splitting_skewed_buckets_preserves_all_matches(
    spark, set_conf, monkeypatch, size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(size)
    passage = generate_text(25, 4)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        generate_noise() + passage[rng.randrange(9) :] + generate_noise()
        for _ in range(60)
    ]
    texts += [
        generate_noise() + passage[20 : 10 + size] + generate_noise() for _ in range(60)
    ]
    texts += [
        replace_random_words(generate_text(60, 5), 3, seed) for seed in range(30)
    ] + [generate_text(30, 6)] * 40
    calls, original_settle = [], repeats._settle
    monkeypatch.setattr(
        repeats, "_settle", lambda *args: calls.append(args) or original_settle(*args)
    )
    result_df = remove_repeats(documents(spark, texts), size, group_size=16)
    assert collect_dedup_results(result_df) == brute_force.remove_repeated_spans(
        texts, size
    )
    assert len(calls) > 1


def test_finds_repeat_at_end_of_long_text_with_null_and_duplicate_ids(spark):
    suffix = LONG_TEXT[-600:]
    other_text = generate_text(100, 7)
    rows = [
        (1, LONG_TEXT),
        (1, "short"),
        (2, other_text),
        (2, other_text),
        (None, f"|{suffix}"),
        (None, None),
    ]
    kept_bytes = (
        remove_repeats(create_literal_df(spark, rows, SCHEMA))
        .toArrow()["kept_bytes"]
        .to_pylist()
    )
    assert sorted(kept_bytes) == sorted(
        [LONG_TEXT[:-600].encode(), b"short", b"", b"", b"|", b""]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
