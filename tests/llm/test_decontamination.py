"""Tests for benchmark decontamination, checked against a brute-force reference."""

import numpy as np
import pytest

from sitemart.frames import create_literal_df
from sitemart.llm import decontamination
from sitemart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import plan
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    collect_sorted,
    add_conflicting_columns,
    words,
)

QUESTION = words(20, 2)
WINDOW = " ".join(QUESTION[3:16])
ITEMS = [
    (9, " ".join(QUESTION)),
    (10, f"Shared: {WINDOW}?"),
    (10, f"Shared: {WINDOW}?"),
    (11, "Short, item"),
    (12, "ÉCOLE"),
    (13, None),
    (14, "?!"),
    (None, "nameless item"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    WINDOW.replace(" ", " -\n").title(),
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[12:]),
    " ".join(QUESTION * 2),
    "a SHORT item, a nameless item, and short",
    "item école",
    f"{LONG_TEXT} {WINDOW}",
]
RESULT_COLUMNS = "n_words", "n_hit", "item_ids"


@pytest.fixture
def benchmark(spark):
    return create_literal_df(spark, ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 170], ids=["whole", "in parts"])
def test_contamination_matches_brute_force(spark, benchmark, broadcast_bytes):
    docs_df = add_conflicting_columns(
        documents(spark, TEXTS), "N_HIT", "hit_spans", "item_id"
    )
    result_df = find_contamination(
        docs_df, benchmark, max_broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force.contamination(
        TEXTS, ITEMS
    )


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    def hash_with_collisions(hashes, width):
        return hashes[: max(len(hashes) - width + 1, 0)] % np.uint64(2)

    monkeypatch.setattr(decontamination, "hash_windows", hash_with_collisions)
    result_df = find_contamination(documents(spark, TEXTS[:-1]), benchmark)
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force.contamination(
        TEXTS[:-1], ITEMS
    )


def test_drops_rows_at_five_percent_threshold_and_preserves_others(spark, benchmark):
    at_threshold, below_threshold = (WINDOW + " filler" * count for count in (247, 248))
    rows = [
        (1, at_threshold),
        (2, below_threshold),
        (2, below_threshold),
        (None, None),
        (None, WINDOW),
    ]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "contaminated", "row"
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns and "Exchange" not in plan(clean_df)
    assert collect_sorted(clean_df, "text", "contaminated") == [
        (below_threshold, "extra")
    ] * 2 + [(None, "extra")]


def test_span_removal_deletes_only_contaminated_words(spark, benchmark):
    texts = [f"Été ({WINDOW}) and short-item.", "clean  text", None]
    clean_df = remove_contaminated_spans(documents(spark, texts), benchmark)
    assert collect_sorted(clean_df, "text") == [
        ("Été () and .",),
        ("clean  text",),
        (None,),
    ]


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result_df = find_contamination(documents(spark, [WINDOW]), benchmark.limit(0))
    assert collect_sorted(result_df, *RESULT_COLUMNS, "contaminated") == [
        (13, 0, [], False)
    ]
