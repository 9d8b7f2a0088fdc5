"""Cluster machines by usage to identify idle, heavily used and repair-prone equipment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from sitemart.concurrency import for_each
from sitemart.functions.numbers import ratio, total
from sitemart.operators.aggregate import summarize
from sitemart.storage.scratch import materialize

FEATURES = {
    "avg_utilization_pct": ratio(total("utilization_pct"), "count(*)"),
    "avg_operating_hours": ratio(total("operating_hours"), "count(*)"),
    "maintenance_share": ratio("count_if(maintenance_cost_myr > 0)", "count(*)"),
}

# A single k-means run can converge to a poor local optimum, so keep the best of several seeds.
SEEDS = (1, 2, 3)


def segment_machines(usage: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each machine's ``FEATURES`` and ``segment_no``, ranked by ascending mean utilisation.

    Features are scaled to unit variance, and constant features are ignored.
    """
    machines_df = materialize(
        summarize(usage.dropna(subset="equipment_id"), ["equipment_id"], **FEATURES)
    )
    stddevs = machines_df.selectExpr(
        *(f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in FEATURES)
    ).first()
    if not any(stddevs):
        return machines_df.withColumn("segment_no", lit(1))

    weights = (1 / stddev if stddev else 0.0 for stddev in stddevs)
    scaled_cols = (
        col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )
    features_df = machines_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    models = for_each(
        usage.sparkSession,
        SEEDS,
        lambda seed: KMeans(k=num_segments, seed=seed).fit(features_df),
    )
    clustered_df = min(
        models.values(), key=lambda model: model.summary.trainingCost
    ).transform(features_df)

    cluster_means = clustered_df.groupBy("prediction").avg(*FEATURES).collect()
    ranked_clusters = [
        cluster for cluster, *_ in sorted(cluster_means, key=lambda row: row[1:])
    ]
    segment_no = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return clustered_df.select(*machines_df.columns, segment_no.alias("segment_no"))
