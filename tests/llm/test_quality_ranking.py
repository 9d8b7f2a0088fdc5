"""Tests for the Bradley-Terry ranker and its quantile threshold."""

import numpy as np
import pytest

from sitemart.frames import create_literal_df
from sitemart.llm import quality_ranking
from sitemart.llm.frames import stage
from sitemart.llm.quality_ranking import (
    fit_ranker,
    fit_quantile_threshold,
    train_classifier,
)
from sitemart.llm.signals import add_quality_signals
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(text, variant):
    """Create a synthetic low-quality example by corrupting the text in one of three ways."""
    return [text.upper(), text.replace(" ", " | "), text.split()[0].join(" " * 80)][
        variant % 3
    ]


QUALITY_LABELS = [int(i % 4 > 0) for i in range(120)]
TEXTS = [
    (
        generate_text(30 + 7 * (i % 40), i)
        if is_clean
        else corrupt_text(generate_text(60, i), i)
    )
    for i, is_clean in enumerate(QUALITY_LABELS)
]


@pytest.fixture(scope="module")
def measured(spark):
    return stage(
        add_conflicting_columns(
            add_quality_signals(documents(spark, TEXTS)), "quality", "merit", "winner"
        )
    )


@pytest.fixture(scope="module")
def classifier(spark, measured):
    edge_case_labels = [
        (None, 1),
        (70, None),
        (71, 0),
        (71, 1),
        (72, 5),
        (999, 0),
        (1, 1),
    ]
    labels_df = create_literal_df(
        spark, [*enumerate(QUALITY_LABELS[:60]), *edge_case_labels], LABEL_SCHEMA
    )
    return train_classifier(measured, labels_df)


def test_classifies_unlabeled_documents_correctly(classifier, measured):
    assert collect_sorted(classifier.score(measured), "accepted") == [
        (bool(q),) for q in QUALITY_LABELS
    ]
    assert classifier.quantile == 0.25


def test_edge_case_texts_get_valid_scores(spark, classifier):
    scored_df = classifier.score(
        add_quality_signals(documents(spark, [*EDGE_CASE_TEXTS, LONG_TEXT]))
    )
    scores = [score for (score,) in collect_sorted(scored_df, "score")]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_filtering_leaves_accepted_rows_unchanged(spark, classifier):
    rows = [(1, TEXTS[0]), (2, TEXTS[1]), (2, TEXTS[1]), (None, TEXTS[2])]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "score", "n_words", "row"
    )
    accepted_df = classifier.keep_accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert collect_sorted(accepted_df, "text", "score") == [
        (TEXTS[i], "extra") for i in (1, 1, 2)
    ]


def test_ranker_fitted_on_pairwise_preferences_supports_any_quantile_threshold(spark):
    texts = [generate_text(100, 0).replace(" ", "#", 9 * (i // 2)) for i in range(20)]
    signals_df = stage(add_quality_signals(documents(spark, texts)))
    pairs = [(i, i + 2) for i in range(18)] + [(None, 1), (1, 999)]
    ranker = fit_ranker(
        signals_df, create_literal_df(spark, pairs, "winner_id long, loser_id long")
    )
    for quantile, num_accepted in ((0, 20), (0.3, 14), (0.35, 14), (1, 0)):
        scored_df = fit_quantile_threshold(ranker, signals_df, quantile).score(
            signals_df
        )
        assert collect_sorted(scored_df, "accepted") == [
            (i < num_accepted,) for i in range(20)
        ]


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    observed = np.where(first_wins[:, None], differences, -differences)
    assert quality_ranking._fit_logistic_weights(observed, 1e-6) == pytest.approx(
        true_weights, abs=0.1
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]], ids=["none", "one kind"])
def test_accepts_all_documents_when_labels_are_empty_or_single_class(
    spark, measured, labels
):
    scored_df = train_classifier(
        measured, create_literal_df(spark, labels, LABEL_SCHEMA)
    ).score(measured)
    assert set(collect_sorted(scored_df, "score", "accepted")) == {(0.5, True)}
