"""Entry points that train models on the Parquet sources in ``source_dir``.

Predictive models are trained on rows before ``cutoff`` and score only rows on or after it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitemart.learning import incident_triage
from sitemart.learning.cost_outturn import HAS_VALID_COSTS, OutturnModel
from sitemart.learning.machine_profiles import segment_machines
from sitemart.model.sources import CONTRACTORS, COSTS, INCIDENTS, USAGE, WORKERS
from sitemart.plans.batch import read_loaded_sources
from sitemart.storage.scratch import materialize

TRAINING_CUTOFF = date(2025, 7, 1)


def cost_overrun_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the planned, actual and predicted cost of each holdout entry."""
    costs, contractors = read_loaded_sources(spark, source_dir, COSTS, CONTRACTORS)
    output_cols = ["cost_id", "planned_cost_myr", "actual_cost_myr"]
    valid_df = materialize(
        costs.filter(HAS_VALID_COSTS).select(
            *output_cols, "cost_date", "cost_category", "contractor_id"
        )
    )
    is_training = col("cost_date") < cutoff
    model = OutturnModel.fit(valid_df.filter(is_training), contractors)
    return model.predict(valid_df.filter(~is_training), contractors).select(
        *output_cols, "predicted_cost_myr"
    )


def reportable_incident_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability that each holdout incident is reportable, with its actual label."""
    incidents = incident_triage.add_incident_features(
        *read_loaded_sources(spark, source_dir, INCIDENTS, WORKERS, CONTRACTORS)
    )
    is_training = col("incident_date") < cutoff
    scored_df = incident_triage.score_incidents(
        incidents.filter(is_training), incidents.filter(~is_training)
    )
    return scored_df.select("incident_id", "reportable", "reportable_probability")


def equipment_usage_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each machine's usage profile and assign it to one of four segments."""
    return segment_machines(*read_loaded_sources(spark, source_dir, USAGE))
