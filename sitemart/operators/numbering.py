"""Consecutive row numbers, ranks and medians without a single-partition window."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, isnotnull

from sitemart.operators.joins import null_safe_join
from sitemart.storage.scratch import materialize

ROW_BITS = 33
ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**ROW_BITS - 1}"
"""SQL for a row's index within its partition, which Spark stores in the lower bits of the ID."""


def add_global_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    at_most: int | None = None,
) -> DataFrame:
    """Number the rows 1..N by ``order``, which must have no ties; raise if N exceeds ``at_most``.

    Rows are range-partitioned, sorted, indexed within each partition and materialized.
    Materializing pins the sampled range bounds, so executor loss cannot change the numbering. A
    row's number is its index within its partition plus the sizes of all preceding partitions. Only
    those sizes, one per shuffle partition, are collected to the driver.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*", "spark_partition_id() AS _range", f"{ROW_IN_PARTITION} AS _place"
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    if at_most is not None and sum(partition_sizes.values()) > at_most:
        raise OverflowError(
            f"{name} would reach {sum(partition_sizes.values())}, but ends at {at_most}"
        )
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = f"from_json('{json.dumps(list(accumulate(preceding_sizes, initial=1)))}', 'array<long>')"
    return partitioned_df.withColumn(
        name, expr(f"{offsets_sql}[_range] + _place")
    ).drop("_range", "_place")


def rank_descending(
    rows: DataFrame, value_column: str, tiebreaker: str, name: str
) -> DataFrame:
    """Rank all rows by ``value_column`` in descending order; ties share the minimum rank.

    ``tiebreaker`` must be a unique column. It lets a heavily skewed value span several partitions.
    """
    numbered_df = add_global_row_number(
        rows, [desc(value_column), tiebreaker], "_position"
    )
    ranks_df = numbered_df.groupBy(value_column).agg(F.min("_position").alias(name))
    return null_safe_join(numbered_df.drop("_position"), ranks_df, [value_column])


def median_per_key(
    rows: DataFrame, key: Sequence[str], value_column: str, tiebreaker: str, name: str
) -> DataFrame:
    """Compute the exact median of non-null values per key, averaging the middle two if needed.

    Spark's built-in ``median`` holds an entire group in one task's memory. Instead, this numbers
    all rows by key and value, then selects each key's middle rows by row number.
    """
    values_df = rows.filter(isnotnull(value_column)).select(
        *key, value_column, tiebreaker
    )
    numbered_df = add_global_row_number(
        values_df, [*key, value_column, tiebreaker], "_position"
    )
    middle_positions_df = (
        numbered_df.groupBy(*key)
        .agg(expr("min(_position) + max(_position) AS ends"))
        .selectExpr("explode(array(ends div 2, (ends + 1) div 2)) AS _position")
    )
    middle_rows_df = numbered_df.join(middle_positions_df, "_position", "left_semi")
    return middle_rows_df.groupBy(*key).agg(avg(value_column).alias(name))
