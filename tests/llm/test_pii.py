"""Tests for PII detection and redaction. All addresses, numbers, keys and names are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemart.frames import create_literal_df
from sitemart.llm import crf
from sitemart.llm.pii import FINDINGS_SCHEMA, find_personal_data, redact, train_tagger
from sitemart.llm.pii_examples import create_examples_df, generate_examples
from sitemart.llm.pii_patterns import find_pattern_matches
from sitemart.llm.word_shapes import Tokens
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    collect_sorted,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"a@._+-( )0é٣",
    "1",
    "255",
    "256",
    "1.2",
    "b.c",
    "4111 1111",
    "4111111111111111",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_examples_df(spark))


def path_score(scores, transitions, labels):
    path = [0, *labels, 0]
    return (
        scores[range(len(labels)), labels].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_matches(text) == brute_force.pattern_spans(text)


def test_long_character_runs_are_matched_in_linear_time():
    assert find_pattern_matches("a" * 300_000 + "@ " + "0" * 300_000) == []
    assert find_pattern_matches("0" * 5_000 + ".1.1.1") == [("ip", 0, 5_006)]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    expected = [
        max(
            product(range(3), repeat=len(emissions)),
            key=lambda p: path_score(emissions, transitions, list(p)),
        )
        for emissions in np.split(scores, np.cumsum(lengths)[:-1])
    ]
    assert crf.viterbi(scores, lengths, transitions).tolist() == [*sum(expected, ())]


def test_gradient_matches_finite_difference_of_negative_log_likelihood():
    rng = np.random.default_rng(1)
    lengths = np.array([4])
    labels = [0, 1, 2, 1]
    vocabulary = np.arange(3, dtype=np.uint64)
    contexts = crf._build_context_indices(
        vocabulary, rng.integers(4, size=(4, 2), dtype=np.uint64), lengths
    )
    parameters = [rng.normal(size=(5, 5, 3)), rng.normal(size=(3, 3))]
    direction = [rng.normal(size=values.shape) for values in parameters]

    def compute_loss(step):
        weights, transitions = (
            values + step * delta for values, delta in zip(parameters, direction)
        )
        scores = crf._emission_scores(weights, *contexts)
        path_scores = [
            path_score(scores, transitions, list(p))
            for p in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, transitions, labels
        )

    gradients = crf._compute_gradients(
        *parameters, *contexts, lengths, np.eye(3)[labels]
    )
    directional_derivative = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_skipping_unambiguous_background_tokens_matches_full_viterbi(tagger):
    tokens = Tokens([text.encode() for text, _ in generate_examples(300, seed=5)])
    scores = tagger.crf.emissions(tokens.attributes, tokens.counts)
    expected = crf.viterbi(scores, tokens.counts, tagger.crf.transitions)
    assert (
        tagger.crf.decode(tokens.attributes, tokens.counts).tolist()
        == expected.tolist()
    )


def test_held_out_examples_are_tagged_accurately(tagger):
    texts, spans = zip(*generate_examples(1_000, seed=9))
    expected, actual = (
        {(i, *span) for i, doc_spans in enumerate(spans_by_doc) for span in doc_spans}
        for spans_by_doc in (spans, tagger.tag(list(texts)))
    )
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_ignores_clean_texts_and_detects_pii_at_end_of_long_text(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} a.b@example.org",
        "🙂 é 10.0.0.1 or call 555-010-9999",
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "spans")
    actual = collect_sorted(
        find_personal_data(docs_df, tagger), "pattern_spans", "spans"
    )
    email = ("email", len(LONG_TEXT) + 1, len(LONG_TEXT) + 16)
    ip = ("ip", 4, 12)
    expected = [[[], []]] * len(EDGE_CASE_TEXTS) + [
        [[email], [email]],
        [[ip], [ip, ("phone", 21, 33)]],
    ]
    assert [
        [[tuple(span.values()) for span in spans] for spans in row] for row in actual
    ] == expected


def test_redaction_replaces_only_pii_spans(spark, tagger):
    expected_by_input = {
        "Dear Jo Example, mail jo@example.org.": "Dear [NAME], mail [EMAIL].",
        f'größe token = "{"a1b2" * 10}" end': 'größe token = "[SECRET]" end',
        "a mistyped card 4111111111111112 here": "a mistyped card [CARD] here",
        "both x@10.0.0.1 at once": "both [EMAIL] at once",
        "Version 2.0 of 2024-01-05 costs 1,200.": "Version 2.0 of 2024-01-05 costs 1,200.",
        None: None,
    }
    rows = [*enumerate(expected_by_input), (5, None), (None, "")]
    docs_df = add_conflicting_columns(create_literal_df(spark, rows, SCHEMA), "row")
    redacted_df = redact(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df, "text") == [
        (text,) for text in [*expected_by_input.values(), None, ""]
    ]


def test_handles_empty_input_and_invalid_training_data(spark, tagger):
    assert find_personal_data(documents(spark, []), tagger).collect() == []
    for rows in ([], [(None, None), ("", []), ("text", [None, (None, 0, 4)])]):
        untrained_tagger = train_tagger(
            create_literal_df(spark, rows, f"text string, spans {FINDINGS_SCHEMA}")
        )
        assert untrained_tagger.find(["call 555-010-9999 or a@b.c"])[1] == [
            [("email", 21, 26)]
        ]
