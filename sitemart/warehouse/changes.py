"""Record-level change data capture across reloads, which reassign every surrogate key."""

from pyspark.sql import DataFrame

from sitemart.concurrency import for_each
from sitemart.model.spec import ORDER_COLUMN, Fact, Table
from sitemart.model.star import DIM_DATE, TABLES
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import broadcast_if_small, union_all
from sitemart.operators.positions import PositionBitmaps, block_id_sql
from sitemart.plans.cleaning import apply_load_transforms, filter_valid_rows
from sitemart.plans.star import StagedStar
from sitemart.storage.scratch import materialize


def build_change_feed(before: StagedStar, after: StagedStar) -> DataFrame:
    """Return one row per inserted, updated or deleted record across the eleven tables.

    Both star schemas must be built with ``keep_ids``. Records are matched by record key and
    dimension references are compared by natural key, so resent records and reassigned surrogate
    keys do not count as changes.
    """

    def diff_table(table: Table) -> DataFrame:
        dfs = [
            _select_comparable_records(before, table),
            _select_comparable_records(after, table),
        ]
        return _changes(
            table,
            *(_prune_unchanged_records(table, dfs) if isinstance(table, Fact) else dfs),
        )

    return union_all(for_each(after.census.sparkSession, TABLES, diff_table).values())


def _select_comparable_records(star: StagedStar, table: Table) -> DataFrame:
    """Select each stored row's ``record`` key, surrogate ``key`` and columns to compare."""
    if table is DIM_DATE:
        df = star.tables[table.name]
        record_id = "NULL"
        record_date = "full_date"
    else:
        df = apply_load_transforms(
            filter_valid_rows(star.staged[table.source]), table.source
        )
        record_id, record_date = (*table.source.record_key, "NULL")[:2]
    # The array distinguishes a dimension member with a null natural key from a failed lookup.
    natural_key_exprs = {
        dim.key: f"if({dim.key} IS NULL, NULL, array({dim.natural_key})) AS {dim.key}"
        for dim in (table.dimensions if isinstance(table, Fact) else ())
    }
    return df.selectExpr(
        f"struct(string({record_id}) AS record_id, date({record_date}) AS record_date) AS record",
        f"bigint({table.key}) AS key",
        *(natural_key_exprs.get(column, column) for column in table.columns[1:]),
        *([ORDER_COLUMN] if isinstance(table, Fact) else []),
    )


def _prune_unchanged_records(fact: Fact, dfs: list[DataFrame]) -> list[DataFrame]:
    """Drop records that block checksums show to be unchanged from the old and new DataFrames.

    Rows at positions present on both sides are compared block by block, using 120 bits of the
    SHA-256 of their values. Only changed blocks and rows at unshared positions remain to be joined.
    """
    positions_df = union_all(
        df.selectExpr(ORDER_COLUMN, f"{side} AS side") for side, df in enumerate(dfs)
    )
    bitmaps = PositionBitmaps(
        positions_df, ORDER_COLUMN, in_old="side = 0", in_new="side = 1"
    )
    flagged_dfs = [
        bitmaps.mark(df, ORDER_COLUMN).selectExpr("*", block_id_sql(ORDER_COLUMN))
        for df in dfs
    ]
    digest_expr = (
        f"sha2(to_json(struct(record, {', '.join(fact.columns[1:])})), 256) AS digest"
    )
    digests_df = (
        union_all(flagged_dfs)
        .filter("in_old AND in_new")
        .selectExpr("_block", digest_expr)
    )
    # A record appears at most once per side, so only matching old and new digests XOR to zero.
    checksum_exprs = {
        f"at_{pos}": f"bit_xor(bigint(conv(substr(digest, {pos}, 15), 16, 10)))"
        for pos in (1, 16)
    }
    mismatches_df = summarize(digests_df, ["_block"], **checksum_exprs).filter(
        "at_1 <> 0 OR at_16 <> 0"
    )
    changed_blocks_df = broadcast_if_small(
        materialize(mismatches_df.selectExpr("_block", "true AS differs"))
    )
    return [
        df.join(changed_blocks_df, "_block", "left").filter(
            "differs OR NOT (in_old AND in_new)"
        )
        for df in flagged_dfs
    ]


def _changes(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    changed_cols_sql = ", ".join(
        f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in table.columns[1:]
    )
    return (
        before.alias("old")
        .join(after.alias("new"), "record", "full")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "record.*",
            "CASE WHEN old.key IS NULL THEN 'insert' WHEN new.key IS NULL THEN 'delete' "
            "ELSE 'update' END AS change_type",
            f"if(change_type = 'update', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
            "old.key AS key_before",
            "new.key AS key_after",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
