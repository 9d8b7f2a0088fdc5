"""Upserts implemented as an append-only changelog of signed rows.

An entry with ``sign`` 1 inserts a row, and the same row with ``sign`` -1 retracts it. Each entry
belongs to a numbered ``revision`` of the log. An upsert therefore writes only changed rows, and any
sum can be maintained incrementally by adding ``sign * value``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, isnull, lag, lead, lit, struct

from sitemart.operators.aggregate import summarize
from sitemart.operators.dedup import get_latest_per_key, top_n_per_key
from sitemart.operators.joins import broadcast_if_small, null_safe_join, union_all
from sitemart.operators.positions import PositionBitmaps, has_distinct_positions
from sitemart.storage.scratch import COMPACT_CODEC, materialize

SIGN_COLUMN = "sign"
REVISION_COLUMN = "revision"

REVISIT_COLUMN = "revisit"
"""Optional flag that forces an incoming row to be reapplied even if it is already stored."""


def find_changes(
    log_df: DataFrame, incoming_df: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Return one row per key changed by ``incoming_df``, with ``before`` and ``after`` structs.

    The row with the highest ``order_column`` is kept regardless of arrival time, so stale rows and
    replays are no-ops. ``before`` is null for a new key.

    ``incoming_df`` is read twice, so it should be materialized. When it is small, Spark broadcasts
    its keys and the rest of the log is never shuffled. Even for a hot key, the window contains only
    one incoming row plus one row per revision that changed the key.
    """
    stored_df = null_safe_join(
        _filter_insert_entries(log_df), incoming_df.select(*key), key, "left_semi"
    )
    row_struct = struct(*stored_df.drop(REVISION_COLUMN).columns)
    is_revisit = REVISIT_COLUMN if REVISIT_COLUMN in incoming_df.columns else "false"
    ranked_df = incoming_df.withColumn("_precedence", expr(f"if({is_revisit}, 1, -1)"))
    latest_df = top_n_per_key(
        ranked_df, key, [desc(order_column), desc("_precedence")], 1, "_recency"
    )
    window = Window.partitionBy(*key).orderBy(
        order_column, "_precedence", REVISION_COLUMN
    )
    compared_df = union_all(
        [stored_df.withColumn("_precedence", lit(0)), latest_df]
    ).select(
        lag(row_struct).over(window).alias("before"),
        row_struct.alias("after"),
        ((col("_precedence") != 0) & lead("_precedence").over(window).isNull()).alias(
            "wins"
        ),
    )
    return compared_df.filter("wins").drop("wins")


def find_bulk_changes(
    log_df: DataFrame, incoming_df: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Return the same result as ``find_changes``, optimized for large batches.

    Only the key and the integer ``order_column`` are shuffled to distinguish new keys, conflicting
    keys and stale rows. Full rows are then compared for conflicting keys only. Both inputs should
    be materialized. The result is cheap to read repeatedly.
    """
    is_revisit = (
        f"{REVISIT_COLUMN} IS TRUE"
        if REVISIT_COLUMN in incoming_df.columns
        else "false"
    )
    revisits_df = incoming_df.filter(is_revisit)
    regular_df = incoming_df.filter(f"NOT ({is_revisit})")
    if (
        not has_distinct_positions(regular_df, order_column)
        or not log_df.filter(isnull(order_column)).isEmpty()
    ):
        return materialize(
            find_changes(log_df, incoming_df, key, order_column), COMPACT_CODEC
        )
    sides = {
        "stored": _filter_insert_entries(log_df),
        "arrived": regular_df,
        "revisited": revisits_df,
    }
    orders_df = union_all(
        df.selectExpr(*key, f"{order_column} AS {side}") for side, df in sides.items()
    )
    max_orders_df = summarize(
        orders_df, key, **{side: f"max({side})" for side in sides}
    )
    changed_keys_df = max_orders_df.filter(
        "stored IS NULL OR arrived > stored OR revisited IS NOT NULL"
    )
    positions_df = changed_keys_df.selectExpr(
        "posexplode(array(stored, arrived)) AS (side, place)",
        "coalesce(stored, revisited) IS NULL AS is_new",
    )
    bitmaps = PositionBitmaps(
        positions_df,
        "place",
        _new="is_new",
        _rival="side = 1 AND NOT is_new",
        _held="side = 0",
    )
    marked_df = bitmaps.mark(regular_df, order_column)
    existing_df = bitmaps.mark(log_df, order_column).filter("_held")
    conflicts_df = union_all(
        [marked_df.filter("_rival").select(*regular_df.columns), revisits_df]
    )
    resolved_df = materialize(
        find_changes(
            existing_df.select(*log_df.columns), conflicts_df, key, order_column
        ),
        COMPACT_CODEC,
    )
    template_df = _filter_insert_entries(log_df).drop(REVISION_COLUMN).limit(0)
    inserts_df = union_all([template_df, marked_df.filter("_new")])
    return union_all(
        [resolved_df, inserts_df.select(struct(*template_df.columns).alias("after"))]
    )


def build_changelog_entries(changes_df: DataFrame, revision: int) -> DataFrame:
    """Convert ``changes_df`` to signed changelog entries for the given revision."""
    entries_df = changes_df.selectExpr(
        f"explode(map(-1, before, 1, after)) AS ({SIGN_COLUMN}, entry)"
    )
    return entries_df.dropna().selectExpr(
        "entry.*", SIGN_COLUMN, f"{revision}L AS {REVISION_COLUMN}"
    )


def get_latest_entries(log_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the current entry for each key. The result is itself a valid, compacted changelog."""
    return get_latest_per_key(log_df.filter(f"{SIGN_COLUMN} = 1"), key, REVISION_COLUMN)


def get_latest_entries_by_anti_join(log_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``get_latest_entries`` for a materialized log, with no shuffle if retractions are few."""
    retractions_df = log_df.filter(f"{SIGN_COLUMN} = -1").selectExpr(
        *(f"{c} AS _{c}" for c in (*key, REVISION_COLUMN))
    )
    is_superseded = " AND ".join(
        [*(f"{c} <=> _{c}" for c in key), f"{REVISION_COLUMN} < _{REVISION_COLUMN}"]
    )
    return log_df.filter(f"{SIGN_COLUMN} = 1").join(
        broadcast_if_small(retractions_df), expr(is_superseded), "anti"
    )


def _filter_insert_entries(log_df: DataFrame) -> DataFrame:
    return log_df.filter(f"{SIGN_COLUMN} = 1").drop(SIGN_COLUMN)
