"""Temporal operators: as-of joins, sessionization and SCD Type 2 versioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, last, when

from sitemart.operators.joins import null_safe_join, union_all
from sitemart.operators.numbering import add_global_row_number


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_col: str,
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Join each ``left_df`` row to the latest ``right_df`` row on or before its date.

    Both inputs must have at most one row per ``key_col`` and ``date_col``, so aggregate events to
    daily grain first. Each window partition is then bounded by the number of dates, regardless of
    event volume. The match is added as the struct ``output_col``, which is null if there is none.
    """
    timeline_df = union_all(
        [
            left_df.selectExpr("*", "true AS _asks"),
            right_df.selectExpr(
                key_col, date_col, f"struct(*) AS {output_col}", "false AS _asks"
            ),
        ]
    )
    window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        output_col, last(output_col, ignorenulls=True).over(window)
    )
    return filled_df.filter("_asks").drop("_asks")


def sessionize_days(
    df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    max_gap_days: int,
    output_col: str,
) -> DataFrame:
    """Add each row's session start date. A gap over ``max_gap_days`` starts a new session.

    ``df`` must have one row per key and date, which bounds the size of each window partition.
    """
    window = Window.partitionBy(*key_cols).orderBy(date_col)
    is_same_session = datediff(date_col, lag(date_col).over(window)) <= max_gap_days
    session_starts_df = df.withColumn(
        output_col, when(is_same_session, None).otherwise(col(date_col))
    )
    return session_starts_df.withColumn(output_col, F.max(output_col).over(window))


def build_scd2_versions(
    df: DataFrame,
    key_col: str,
    time_col: str,
    tracked_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's history into SCD Type 2 versions with validity periods.

    ``df`` must have one row per key and timestamp. A new version starts at a key's first row and
    whenever any of ``tracked_cols`` changes. The result has the key, ``version_no``, the tracked
    columns, ``valid_from`` and an exclusive ``valid_to``, which is null for the current version.
    Each of ``extra_cols`` is taken from the version's first row, and ``next_<column>`` holds its
    value in the next version.

    The number of rows per key is unbounded, so this avoids a window partitioned by key. Adjacent
    rows are matched with a self-join on global row numbers, which are evenly distributed.
    """
    tracked_struct = f"struct({', '.join([key_col, *tracked_cols])})"
    columns = [key_col, time_col, *tracked_cols, *extra_cols]
    numbered_df = add_global_row_number(
        df.select(*columns), [key_col, time_col], "_position"
    )
    changes_df = _join_adjacent_row(numbered_df, -1, tracked_struct).filter(
        f"NOT {tracked_struct} <=> _neighbour"
    )

    versions_df = add_global_row_number(
        changes_df.select(*columns), [key_col, time_col], "_position"
    )
    first_positions_df = versions_df.groupBy(key_col).agg(
        F.min("_position").alias("_first")
    )
    with_next_df = _join_adjacent_row(
        versions_df, 1, f"struct({', '.join([key_col, time_col, *extra_cols])})"
    )
    lead_cols = {"valid_to": time_col} | {
        f"next_{column}": column for column in extra_cols
    }
    return null_safe_join(with_next_df, first_positions_df, [key_col]).selectExpr(
        key_col,
        "CAST(_position - _first + 1 AS int) AS version_no",
        *tracked_cols,
        f"{time_col} AS valid_from",
        *(
            f"CASE WHEN _neighbour.{key_col} <=> {key_col} THEN _neighbour.{column} END AS {alias}"
            for alias, column in lead_cols.items()
        ),
        *extra_cols,
    )


def _join_adjacent_row(
    numbered_df: DataFrame, offset: int, value_expr: str
) -> DataFrame:
    shifted_df = numbered_df.selectExpr(
        f"_position - ({offset}) AS _position", f"{value_expr} AS _neighbour"
    )
    return numbered_df.join(shifted_df, "_position", "left")
