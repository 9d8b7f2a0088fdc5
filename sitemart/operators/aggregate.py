"""Grouped aggregations, plus row counts, checksums and comparisons across multiple DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitemart.functions.text import literal
from sitemart.operators.joins import union_all


def summarize(rows: DataFrame, by: Sequence[str], **measures: str) -> DataFrame:
    """Group by columns or aliased SQL expressions and compute the named measures."""
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in measures.items())
    return rows.groupBy(*map(expr, by)).agg(*agg_exprs)


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each named DataFrame using a single Spark action."""
    tagged_df = union_all(
        df.selectExpr(f"{literal(name)} AS name") for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


def compute_fingerprints(dfs: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Return the row count and an order-independent checksum of each named DataFrame.

    No input rows are shuffled. Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    hashed_df = union_all(
        df.selectExpr(
            f"{literal(name)} AS name",
            f"xxhash64({', '.join(f'`{c}`, isnull(`{c}`)' for c in df.columns)}) AS digest",
        )
        for name, df in dfs.items()
    )
    totals_df = summarize(
        hashed_df,
        ["name"],
        size="count(*)",
        checksum="sum(CAST(digest AS decimal(28)))",
    )
    fingerprints = {
        name: (size, int(checksum)) for name, size, checksum in totals_df.collect()
    }
    return dict.fromkeys(dfs, (0, 0)) | fingerprints


def compare_versions(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and ``rows_new`` for each name in ``label_column``.

    A row is new if no row in ``before`` matches it on all columns, using null-safe equality. Rows
    are grouped by their own columns, so comparing two versions of an aggregated report can reuse
    their existing partitioning.
    """

    def compare_table(name: str) -> DataFrame:
        sides = {"_before": before, "_after": after}
        combined_df = union_all(
            dfs[name].selectExpr("*", *(f"{flag == side} AS {flag}" for flag in sides))
            for side, dfs in sides.items()
            if name in dfs
        )
        columns = [
            f"`{column}`" for column in combined_df.columns if column not in sides
        ]
        counts_df = summarize(
            combined_df, columns, **{side: f"count_if({side})" for side in sides}
        )
        return counts_df.selectExpr(
            f"{literal(name)} AS {label_column}",
            "coalesce(sum(_before), 0) AS rows_before",
            "coalesce(sum(_after), 0) AS rows_after",
            "coalesce(sum(_after) FILTER (WHERE _before = 0), 0) AS rows_new",
        )

    return union_all(map(compare_table, {**before, **after}))
