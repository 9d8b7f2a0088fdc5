"""Predict actual costs from planned costs.

The model is multiplicative: actual = planned * exp(sum of effects), with one effect each for the
cost category, the contractor's grade, its safety rating band and the contractor itself. The
number of contractors grows with the data, so effects are stored as lookup tables rather than as a
coefficient vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import null_safe_join, left_join_lookup
from sitemart.storage.scratch import materialize

FACTORS = ("cost_category", "cidb_grade", "rating_band", "contractor_id")
"""Ordered coarse to fine, so that a contractor without history inherits its peers' effects."""

SMOOTHING_PRIOR_COUNT = 20
"""Pseudo-count of zero-residual entries that shrinks each effect towards 0."""

HAS_VALID_COSTS = "planned_cost_myr > 0 AND actual_cost_myr IS NOT NULL"
"""Filter for the cost entries that can be used for training or evaluation."""

_GROUP_COLUMNS = ("cost_category", "contractor_id")


@dataclass(frozen=True)
class OutturnModel:
    """One lookup table per factor, mapping each value to its ``effect`` on log(actual/planned)."""

    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, costs: DataFrame, contractors: DataFrame) -> OutturnModel:
        """Fit each factor to the residuals of the preceding factors.

        Costs are scanned once and aggregated by category and contractor. Each group uses its
        median log ratio, which is robust to rare large overruns and suits an absolute error metric.
        """
        # Add one cent to keep the logarithm finite when the actual cost is zero.
        log_ratio_expr = "ln((actual_cost_myr + 0.01D) / (planned_cost_myr + 0.01D))"
        groups_df = summarize(
            costs.filter(HAS_VALID_COSTS),
            _GROUP_COLUMNS,
            entries="count(*)",
            log_ratio=f"percentile_approx({log_ratio_expr}, 0.5)",
        )
        groups_df = materialize(_join_contractor_features(groups_df, contractors))
        effects: dict[str, DataFrame] = {}
        smoothed_mean = f"sum(entries * (log_ratio - explained)) / (sum(entries) + {SMOOTHING_PRIOR_COUNT})"
        for factor in FACTORS:
            effects[factor] = materialize(
                summarize(
                    _add_total_effect(groups_df, effects),
                    [factor],
                    effect=smoothed_mean,
                )
            )
        return cls(effects)

    def predict(self, costs: DataFrame, contractors: DataFrame) -> DataFrame:
        """Add ``predicted_cost_myr``. Factor values not seen in training have zero effect.

        Effects are summed per group first, so the cost entries need only a single join.
        """
        groups_df = _join_contractor_features(
            costs.select(*_GROUP_COLUMNS).distinct(), contractors
        )
        total_effects_df = materialize(
            _add_total_effect(groups_df, self.effects).select(
                *_GROUP_COLUMNS, "explained"
            )
        )
        prediction = (
            "CAST(planned_cost_myr AS double) * exp(explained) AS predicted_cost_myr"
        )
        return null_safe_join(costs, total_effects_df, _GROUP_COLUMNS).selectExpr(
            *costs.columns, prediction
        )


def _join_contractor_features(df: DataFrame, contractors: DataFrame) -> DataFrame:
    return left_join_lookup(
        df,
        contractors,
        "contractor_id",
        "cidb_grade",
        "safety_rating div 10 AS rating_band",
    )


def _add_total_effect(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add ``explained``, the sum of the effects that apply to each row."""
    df = df.withColumn("explained", lit(0.0))
    for factor, effect_df in effects.items():
        df = (
            left_join_lookup(df, effect_df, factor, "effect")
            .withColumn("explained", expr("explained + coalesce(effect, 0)"))
            .drop("effect")
        )
    return df
