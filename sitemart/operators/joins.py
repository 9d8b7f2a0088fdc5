"""Null-safe joins, broadcast hints and unions of multiple DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_BYTES = 128 * 2**20

HASH_ENTRY_BYTES = 64
"""Approximate size of a narrow row in a hash table, excluding string data."""


def null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``key`` columns with null-safe equality, keeping the key columns of ``rows``.

    ``other`` should have one row per key. No broadcast is forced, because every master table grows
    with the data: Spark broadcasts ``other`` while its size is under the threshold. Above that,
    each side is shuffled separately, which lets adaptive query execution split skewed partitions of
    ``rows``. Avoid consecutive joins on the same key: they share a shuffle and lose skew handling.
    """
    key_aliases = {column: f"_other_{column}" for column in key}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in key_aliases.items()
    )
    joined_df = rows.join(other.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def left_join_lookup(
    rows: DataFrame, table: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Left join ``columns`` (SQL expressions over ``table``); they are null for unmatched keys."""
    return null_safe_join(rows, table.selectExpr(key, *columns), [key], "left")


def inner_join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Like ``left_join_lookup``, but drop rows with an unmatched key."""
    return null_safe_join(rows, dimension.selectExpr(key, *columns), [key])


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if its hash table fits in ``MAX_BROADCAST_BYTES``.

    Spark estimates size from file or shuffle statistics, and by then has often shuffled the wide
    side of the join too. If ``size`` is omitted, the table is scanned to estimate it, so it should
    be materialized. No hint is added if broadcast joins are disabled in the session.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        ("-", "0")
    ):
        return table
    if size is None:
        string_sizes = (
            f"ifnull(octet_length({c}), 0)"
            for c, dtype in table.dtypes
            if dtype == "string"
        )
        row_size_sql = " + ".join([f"{HASH_ENTRY_BYTES}L", *string_sizes])
        (size,) = table.selectExpr(f"ifnull(sum({row_size_sql}), 0)").first()
    return broadcast(table) if size <= MAX_BROADCAST_BYTES else table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
