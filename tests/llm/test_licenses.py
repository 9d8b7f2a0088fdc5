"""Tests for license detection: the containment join (against brute force) and labeling."""

import random

import pytest

from sitemart.frames import create_literal_df
from sitemart.llm.licenses import find_notices, scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    collect_sorted,
    add_conflicting_columns,
)


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(25)]
    weights = [1 / (n + 1) for n in range(25)]

    def sample_words():
        return rng.choices(vocabulary, weights, k=rng.randint(1, 14))

    templates = [sample_words() for _ in range(12)] + [[], ["absent"]]
    doc_blocks = [[sample_words() for _ in range(4)] for _ in range(60)]
    expected = [
        (doc_id, block_no, template_no, overlap)
        for doc_id, blocks in enumerate(doc_blocks)
        for block_no, block in enumerate(blocks)
        for template_no, template in enumerate(templates)
        if (overlap := len({*block} & {*template}))
        and 100 * overlap >= percent * len({*template})
    ]
    docs_df = documents(
        spark, ("\n\n".join(map(" ".join, blocks)) for blocks in doc_blocks)
    )
    notices_df = find_notices(
        docs_df, [("label", " ".join(words)) for words in templates], percent
    )
    assert (
        sorted(notices_df.select("doc_id", "block", "template", "overlap").collect())
        == expected
        != []
    )


def test_notices_get_their_most_specific_label(spark):
    wrapped_mit_notice = (
        "# Permission is hereby granted, free of charge, to any person obtaining\n"
        "# a copy of this program and associated documentation files, to deal\n"
        "# in the program without restriction."
    )
    labels_by_text = {
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "Version 3 of the General Public License (GNU) applies.": ["gpl-3"],
        "Under the MIT or BSD license.": ["bsd", "mit"],
        wrapped_mit_notice: ["mit"],
        "Released under the house license.": [],
        "They want all rights.\r\nThe table is reserved.": [],
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, labels_by_text)), "labels", "score"
    )
    assert [row[0] for row in actual] == list(labels_by_text.values())
    assert [round(row[1], 2) for row in actual] == [1, 1, 1, 1, 0.96, 0, 0]


def test_phrase_word_offsets_across_blocks_and_at_end_of_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC cc by.\n\nNC, thunder the mit license; UNDER the MİT license",
        f"{LONG_TEXT} under the MIT license",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "words", "blocks", "labels", "row_id"
    )
    actual = collect_sorted(
        scan_licenses(docs_df), "n_words", "places.start", "places.label"
    )
    assert [row[0] for row in actual] == [
        len(brute_force.alphanumeric_words(t)) for t in texts
    ]
    expected_matches = [([], [])] * len(EDGE_CASE_TEXTS) + [
        ([0, 3], ["cc-by-nc"] * 2),
        ([200_000], ["mit"]),
    ]
    assert [row[1:] for row in actual] == expected_matches


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark):
    rows = [(1, "All rights reserved"), (1, "none"), (None, "All rights reserved")] * 2
    actual = (
        scan_licenses(create_literal_df(spark, rows, SCHEMA))
        .select("n_words", "score")
        .collect()
    )
    assert sorted(actual) == [(1, 0)] * 2 + [(3, 1)] * 4


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    result_df = scan_licenses(
        documents(spark, ["under the MIT license"]), templates=[], phrases={}
    )
    assert collect_sorted(result_df, "n_words", "labels", "score") == [(4, [], 0)]
