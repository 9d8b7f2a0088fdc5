"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the ``row_number`` limit map-side, so each task shuffles at most ``n`` rows
    per key regardless of skew. Null keys form one group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_column``."""
    return top_n_per_key(df, key, [desc(order_column)], 1, "_recency").drop("_recency")
