"""Predict whether an incident is reportable from what is known when it is first logged."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import left_join_lookup
from sitemart.storage.scratch import materialize

# Severity, lost days and medical cost are assessed later and would cause target leakage.
FEATURES = (
    "incident_type",
    "trade",
    "skill_level",
    "employment_type",
    "cidb_grade",
    "safety_margin",
)

BASELINE_SAFETY_RATING = 80

# Feature hashing keeps the model size fixed regardless of the dirty text columns' cardinality.
NUM_HASHED_FEATURES = 2**12
REGULARIZATION = 0.01


def add_incident_features(
    incidents: DataFrame, workers: DataFrame, contractors: DataFrame
) -> DataFrame:
    """Join worker and contractor features to each incident; unmatched ids give nulls."""
    rating_expr = (
        f"least(greatest(coalesce(safety_rating, {BASELINE_SAFETY_RATING}), 0), 100)"
    )
    margin_expr = f"CAST(round({rating_expr}) - {BASELINE_SAFETY_RATING} AS double) AS safety_margin"
    with_workers_df = left_join_lookup(
        incidents, workers, "worker_id", "trade", "skill_level", "employment_type"
    )
    return left_join_lookup(
        with_workers_df, contractors, "contractor_id", "cidb_grade", margin_expr
    )


def score_incidents(history: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``reportable_probability`` to ``incidents`` using a logistic model fit on ``history``.

    Both inputs must have the ``FEATURES`` columns. Identical training rows are aggregated into one
    weighted row, so the cost of an optimiser pass does not grow with the number of incidents. If
    ``history`` has a single class, every incident gets the smoothed base rate (0.5 if it is empty).
    """
    labelled_df = history.dropna(subset="reportable")
    training_df = materialize(
        summarize(
            labelled_df,
            [*FEATURES, "CAST(reportable AS double) AS label"],
            weight="count(*)",
        )
    )
    positive_count, total_count = training_df.selectExpr(
        "sum(label * weight)", "sum(weight)"
    ).first()
    if not positive_count or positive_count == total_count:
        base_rate = ((positive_count or 0) + 1) / ((total_count or 0) + 2)
        return incidents.withColumn("reportable_probability", lit(base_rate))

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, tol=1e-4
    )
    scored_df = estimator.fit(hasher.transform(training_df)).transform(
        hasher.transform(incidents)
    )
    probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        *incidents.columns, probability.alias("reportable_probability")
    )
