"""Quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's raw score (``merit``) is a weighted sum of its text features. The probability that one
document is preferred to another is the logistic function of their raw score difference. Pairs
determine a ranking but no decision threshold, so the threshold (``bar``) is set at a quantile of
the raw scores over the whole corpus.

``signals_df`` arguments must have the columns added by ``signals.add_quality_signals``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from sitemart.frames import create_literal_df
from sitemart.llm.frames import column
from sitemart.llm.signals import add_quality_signals

MAX_LABELLED_ROWS = 20_000
MAX_PAIRS = 60_000
PAIRS_PER_DOCUMENT = 6

_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_words", "word_chars"),
    ("n_words - n_letter_words", "n_words"),
    ("n_words - n_distinct_words", "n_words"),
    ("greatest(n_top_word - 1, 0)", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_dup_line_words", "n_words"),
    ("n_lines - n_ended_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
# All features are in [0, 1]. The square root variants increase sensitivity to small ratios.
FEATURES = (
    "1 / sqrt(1 + n_words)",
    *(
        f"({numerator}) / greatest({denominator}, 1)"
        for numerator, denominator in _RATIO_FEATURES
    ),
    *(
        f"sqrt(({numerator}) / greatest({denominator}, 1))"
        for numerator, denominator in _RATIO_FEATURES
    ),
)

_BINS_PER_UNIT = 256
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per entry in ``FEATURES``."""

    weights: tuple[float, ...]

    def merit(self) -> Column:
        terms = (
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, FEATURES)
        )
        return expr(" + ".join(terms))


@dataclass(frozen=True)
class Classifier:
    """A ranker and a raw score threshold, ``bar``, that rejects a ``quantile`` share of the corpus."""

    ranker: Ranker
    bar: float
    quantile: float

    def score(self, signals_df: DataFrame) -> DataFrame:
        """Add ``merit``, ``score`` and ``accepted``, overwriting existing columns of those names.

        ``score`` is the probability of being preferred to a document at the threshold. Every row is
        scored, including null and empty texts, and identical texts get identical scores. Rows
        scoring at least 0.5 are accepted.
        """
        raw_scores_df = signals_df.withColumn("merit", self.ranker.merit())
        scored_df = raw_scores_df.withColumn(
            "score", 1 / (1 + exp(self.bar - col("merit")))
        )
        return scored_df.withColumn("accepted", col("score") >= 0.5)

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose ``text`` is accepted, unchanged and without a shuffle."""
        wrapped_df = docs.select(
            "text", struct(*map(column, docs.columns)).alias("row")
        )
        return (
            self.score(add_quality_signals(wrapped_df))
            .filter("accepted")
            .select("row.*")
        )


def train_classifier(
    signals_df: DataFrame,
    labels_df: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
) -> Classifier:
    """Train a classifier on ``labels_df`` (doc_id, quality) to rank label 1 above label 0.

    The weights are fitted on at most ``max_labelled_rows`` documents; the quantile is calibrated on
    all documents and labels. ``signals_df`` is scanned several times, so materialize it first.
    Null labels, conflicting labels and labels with no matching document are ignored. Unless both
    classes are present, nothing is learnt and every document is accepted with a score of 0.5.
    """
    matched_labels_df = _get_consensus_labels(labels_df).join(
        signals_df, "doc_id", "left_semi"
    )
    ranker = fit_ranker(
        signals_df, build_preference_pairs(matched_labels_df, max_labelled_rows)
    )
    return (
        calibrate(ranker, signals_df, labels_df)
        if any(ranker.weights)
        else Classifier(ranker, 0, 0)
    )


def build_preference_pairs(
    labels_df: DataFrame, max_rows: int = MAX_LABELLED_ROWS, seed: int = 0
) -> DataFrame:
    """Pair positive documents (``winner_id``) with negative ones (``loser_id``).

    Each class contributes a seeded sample of at most half of ``max_rows``. Each document appears
    in a limited number of pairs, which avoids a full cross join.
    """
    shuffled_df = labels_df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
    positive_ids, negative_ids = (
        shuffled_df.filter(col("quality") == label)
        .limit(max_rows // 2)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    n_pairs = (
        PAIRS_PER_DOCUMENT * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    loser_ids = np.random.default_rng(seed).permutation(
        np.resize(negative_ids, n_pairs)
    )
    pairs = zip(np.resize(positive_ids, n_pairs).tolist(), loser_ids.tolist())
    return create_literal_df(
        labels_df.sparkSession, pairs, "winner_id long, loser_id long"
    )


def fit_ranker(
    signals_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = 1e-3,
) -> Ranker:
    """Minimize the L2-regularized mean logistic loss on ``preferences_df`` (winner_id, loser_id).

    Fits on a sample of at most ``max_pairs`` pairs. Pairs with a null or unknown id are ignored,
    and duplicate pairs count once per occurrence. With no pairs, all weights are 0.
    """
    pairs_df = preferences_df.select("winner_id", "loser_id").dropna()
    sample = (
        pairs_df.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs).toArrow()
    )
    winner_ids, loser_ids = (ids.to_pylist() for ids in sample.columns)
    doc_ids_df = create_literal_df(
        signals_df.sparkSession, zip({*winner_ids, *loser_ids}), "doc_id long"
    )
    feature_table = (
        signals_df.join(broadcast(doc_ids_df), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min(array(*map(expr, FEATURES))).alias("features"))
        .toArrow()
    )
    features_by_id = dict(
        zip(feature_table["doc_id"].to_pylist(), feature_table["features"].to_numpy())
    )
    pair_diffs = [
        features_by_id[a] - features_by_id[b]
        for a, b in zip(winner_ids, loser_ids)
        if a in features_by_id and b in features_by_id
    ]
    feature_diffs = np.array(pair_diffs).reshape(-1, len(FEATURES))
    return Ranker(tuple(_fit_logistic_weights(feature_diffs, ridge).tolist()))


def fit_quantile_threshold(
    ranker: Ranker, signals_df: DataFrame, quantile: float
) -> Classifier:
    """Set the threshold to reject as many documents as possible, up to the fraction ``quantile``.

    Raw scores in the same histogram bin, including ties, fall on the same side of the threshold.
    """
    bins, (counts,) = _build_score_histogram(ranker, signals_df, ["true"])
    cumulative_counts = np.cumsum(counts)
    return _build_classifier_at_bin(
        ranker, bins, counts, int(np.sum(cumulative_counts <= quantile * counts.sum()))
    )


def calibrate(
    ranker: Ranker, signals_df: DataFrame, labels_df: DataFrame
) -> Classifier:
    """Set the threshold at the quantile that misclassifies the fewest labelled documents.

    Ties are broken by the widest raw score margin around the threshold.
    """
    labelled_df = signals_df.drop("quality").join(
        _get_consensus_labels(labels_df), "doc_id", "left"
    )
    bins, (counts, positives, negatives) = _build_score_histogram(
        ranker, labelled_df, ["true", "quality = 1", "quality = 0"]
    )
    errors = np.concatenate([[0], np.cumsum(positives - negatives)])
    margins = np.zeros(len(errors))
    margins[1:-1] = np.diff(bins)
    return _build_classifier_at_bin(
        ranker, bins, counts, int(np.lexsort([-margins, errors])[0])
    )


def _get_consensus_labels(labels_df: DataFrame) -> DataFrame:
    valid_df = labels_df.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    consensus_label = when(F.min("quality") == F.max("quality"), F.min("quality"))
    return valid_df.groupBy("doc_id").agg(consensus_label.alias("quality"))


def _fit_logistic_weights(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Fit the weights by Newton's method, with no intercept as it cancels in every difference."""
    n_pairs, n_features = feature_diffs.shape
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS if n_pairs else 0):
        misrank_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = ridge * weights - feature_diffs.T @ misrank_probs / n_pairs
        hessian = (
            (feature_diffs.T * (misrank_probs * (1 - misrank_probs)))
            @ feature_diffs
            / n_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _build_score_histogram(
    ranker: Ranker, signals_df: DataFrame, conditions: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty raw score bins and their row counts for each condition.

    Features are bounded, so the number of bins is limited by the weights, not the corpus size.
    """
    binned = signals_df.groupBy(floor(ranker.merit() * _BINS_PER_UNIT))
    rows = binned.agg(
        *(count_if(expr(condition)) for condition in conditions)
    ).collect()
    histogram = np.array(sorted(rows), np.int64).reshape(-1, 1 + len(conditions)).T
    return histogram[0], histogram[1:]


def _build_classifier_at_bin(
    ranker: Ranker, bins: np.ndarray, counts: np.ndarray, cutoff_idx: int
) -> Classifier:
    """Accept bins from ``cutoff_idx`` onward, centering the threshold in the preceding gap."""
    if not len(bins):
        return Classifier(ranker, 0, 0)
    edges = np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2])
    threshold = (edges[cutoff_idx] + 1 + edges[cutoff_idx + 1]) / 2 / _BINS_PER_UNIT
    return Classifier(
        ranker, float(threshold), float(counts[:cutoff_idx].sum() / counts.sum())
    )
