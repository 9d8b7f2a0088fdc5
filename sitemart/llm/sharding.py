"""Stratified sharding: assign rows to shards that each preserve the overall data mixture.

Each stratum is shuffled with a seed and spaced evenly over the interval from 0 to 1. Sorting all
rows by this fractional rank interleaves the strata proportionally, so any contiguous range of
rows, including every shard and every part of a shard, has a proportional share of each stratum.

Both sorts are range-partitioned, so a skewed stratum is spread across many tasks.
Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from sitemart.llm.frames import columns_except, stage
from sitemart.operators.joins import null_safe_join
from sitemart.operators.numbering import add_global_row_number

_NUM_PHASES = 1 << 30


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot`` (the gapless position within the shard).

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. The
    result depends only on ``stratum_col``, ``key_col`` and ``seed``, not on how ``df`` is
    partitioned. Null is treated as a regular stratum. Rows with a null or duplicate key each get a
    distinct position, but their relative order is nondeterministic.

    All columns pass through both sorts unchanged. For wide rows use ``write_shards``.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hashed_df = stage(
        df.select(
            struct(*columns_except(df, ["shard", "slot"])).alias("row"),
            col(stratum_col).alias("stratum"),
            xxhash64(lit(seed), key_col).alias("draw"),
            col(key_col).alias("key"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    shuffled_df = add_global_row_number(
        hashed_df, ["stratum", "draw", "key", "copy"], "number"
    )
    stratum_stats_df = shuffled_df.groupBy("stratum").agg(
        F.min("number").alias("first"), count("*").alias("size")
    )
    # Give each stratum its own phase offset; otherwise all tiny strata would cluster around 0.5.
    phase = (pmod(xxhash64(lit(seed), "stratum"), lit(_NUM_PHASES)) + 0.5) / _NUM_PHASES
    fractional_rank = (col("number") - col("first") + phase) / col("size")
    with_stats_df = null_safe_join(shuffled_df, stage(stratum_stats_df), ["stratum"])
    ranked_df = with_stats_df.select("row", "number", fractional_rank.alias("fraction"))
    interleaved_df = add_global_row_number(ranked_df, ["fraction", "number"], "place")
    total_rows = max(hashed_df.count(), 1)
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"(place - 1) * {num_shards} div {total_rows}")
    )
    shard_offset_sql = f"(shard * {total_rows} + {num_shards - 1}) div {num_shards}"
    return sharded_df.selectExpr(
        "row.*", "int(shard) AS shard", f"place - 1 - {shard_offset_sql} AS slot"
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    stratum_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write each shard as one Parquet file sorted by slot, under the new directory ``path``.

    Assignments are computed by ``assign_shards`` on the key columns only and then joined back to
    the full rows, which keeps wide rows out of its sorts.
    """
    row_struct = struct(*columns_except(df, ["shard", "slot"])).alias("whole")
    key_cols = [col(stratum_col).alias("stratum"), col(key_col).alias("key")]
    with_id_df = stage(
        df.select(row_struct, *key_cols, monotonically_increasing_id().alias("tag"))
    )
    assignments_df = assign_shards(
        with_id_df.drop("whole"), num_shards, "stratum", "key", seed
    )
    sharded_df = (
        with_id_df.select("whole", "tag")
        .join(assignments_df, "tag")
        .select("whole.*", "shard", "slot")
    )
    sorted_df = sharded_df.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
