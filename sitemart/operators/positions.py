"""Filter and number wide rows by integer position without shuffling them.

Rows are selected using a few narrow columns. The result is stored as a bitmap with one bit per row
and joined back to the scan of the wide rows, which then need no shuffle of their own.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from sitemart.operators.aggregate import summarize
from sitemart.operators.dedup import get_latest_per_key
from sitemart.operators.joins import HASH_ENTRY_BYTES, broadcast_if_small
from sitemart.operators.numbering import add_global_row_number
from sitemart.storage.scratch import materialize


class PositionBitmaps:
    """One bitmap per named SQL condition, holding the positions of the ``rows`` that match it.

    Each block of 64 consecutive positions is stored as one row. Blocks are broadcast if they are
    small enough, and shuffle-joined otherwise. Null positions are excluded from every bitmap.
    """

    def __init__(
        self, rows: DataFrame, position_column: str, /, **conditions: str
    ) -> None:
        with_block_df = rows.filter(f"{position_column} IS NOT NULL").selectExpr(
            "*", block_id_sql(position_column)
        )
        bitmap_exprs = {
            f"_{n}": f"bit_or(if({c}, {_bit_mask_sql(position_column)}, 0))"
            for n, c in conditions.items()
        }
        partitioned_df = summarize(
            with_block_df, ["_block"], **bitmap_exprs
        ).repartitionByRange("_block")
        self._names = list(conditions)
        self._blocks = materialize(
            partitioned_df.withColumn("_range", spark_partition_id())
        )
        count_exprs = {column: f"sum(bit_count({column}))" for column in bitmap_exprs}
        stats_df = summarize(self._blocks, ["_range"], blocks="count(*)", **count_exprs)
        self._ranges = {stats["_range"]: stats for stats in stats_df.collect()}

    def size(self, name: str) -> int:
        """Return the number of positions in the named bitmap."""
        return sum(stats[f"_{name}"] for stats in self._ranges.values())

    def mark(
        self, rows: DataFrame, position_column: str, /, **row_numbers: str
    ) -> DataFrame:
        """Add a boolean column per bitmap, indicating whether it contains the row's position.

        ``row_numbers`` maps additional output columns to bitmap names. Each column numbers its
        bitmap's positions in ascending order from 1, and is null for rows not in the bitmap.
        """
        blocks_df = self._blocks.selectExpr(
            "*",
            *(f"{self._start(name)} AS _{name}_start" for name in row_numbers.values()),
        )
        size_bytes = HASH_ENTRY_BYTES * sum(
            stats.blocks for stats in self._ranges.values()
        )
        predicates = {
            n: f"coalesce((_{n} & {_bit_mask_sql(position_column)}) <> 0, false)"
            for n in self._names
        }
        lower_bits_mask = f"~shiftleft(-1L, int({position_column} & 63))"
        with_block_df = rows.selectExpr("*", block_id_sql(position_column))
        return with_block_df.join(
            broadcast_if_small(blocks_df, size_bytes), "_block", "left"
        ).selectExpr(
            *(f"`{column}`" for column in rows.columns),
            *(f"{predicate} AS {name}" for name, predicate in predicates.items()),
            *(
                f"if({predicates[name]}, _{name}_start + bit_count(_{name} & {lower_bits_mask}), NULL) AS {column}"
                for column, name in row_numbers.items()
            ),
        )

    def _start(self, name: str) -> str:
        """Return SQL for a block's first row number: 1 plus the set bits in all preceding blocks."""
        partition_sizes = {
            index: stats[f"_{name}"] for index, stats in self._ranges.items()
        }
        preceding_sizes = (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        )
        offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=1)))
        running_total = (
            f"sum(bit_count(_{name})) OVER (PARTITION BY _range ORDER BY _block)"
        )
        return f"from_json('{offsets_json}', 'array<long>')[_range] + {running_total} - bit_count(_{name})"


def has_distinct_positions(rows: DataFrame, position_column: str) -> bool:
    """Return whether all positions are non-null and unique."""
    with_block_df = rows.selectExpr("*", block_id_sql(position_column))
    is_distinct = f"count(*) <=> bit_count(bit_or({_bit_mask_sql(position_column)}))"
    return (
        summarize(with_block_df, ["_block"], sound=is_distinct)
        .filter("NOT sound")
        .isEmpty()
    )


def number_by_position(
    rows: DataFrame, position_column: str, condition: str, name: str
) -> tuple[DataFrame, int]:
    """Number the rows matching ``condition`` 1..N by position, and return the DataFrame and N.

    Other rows get a null number. ``rows`` is read more than once, so it should be materialized.
    """
    matching_df = rows.filter(condition)
    bitmaps = PositionBitmaps(matching_df, position_column, _counted="true")
    row_count = matching_df.count()
    if bitmaps.size("_counted") < row_count:
        return _number_by_sorting(rows, position_column, condition, name), row_count
    numbered_df = bitmaps.mark(rows, position_column, **{name: "_counted"}).drop(
        "_counted"
    )
    return (
        numbered_df.withColumn(name, expr(f"if({condition}, {name}, NULL)")),
        row_count,
    )


def number_last_rows(
    rows: DataFrame, key: Sequence[str], position_column: str, condition: str, name: str
) -> DataFrame:
    """Keep the latest row per key, and number those matching ``condition`` 1..N by position.

    Other rows get a null number. ``rows`` is read more than once, so it should be materialized.
    Only keys and positions are shuffled, unless duplicate or null positions mean that a position
    cannot uniquely identify a row.
    """
    if not has_distinct_positions(rows, position_column):
        return _number_by_sorting(
            get_latest_per_key(rows, key, position_column),
            position_column,
            condition,
            name,
        )
    latest_df = get_latest_per_key(
        rows.selectExpr(*key, position_column, f"{condition} AS _counts"),
        key,
        position_column,
    )
    bitmaps = PositionBitmaps(
        latest_df, position_column, _last="true", _counted="_counts"
    )
    return (
        bitmaps.mark(rows, position_column, **{name: "_counted"})
        .filter("_last")
        .drop("_last", "_counted")
    )


def block_id_sql(position_column: str) -> str:
    """Return SQL for the ``_block`` column, which groups 64 consecutive positions."""
    return f"shiftright({position_column}, 6) AS _block"


def _bit_mask_sql(position_column: str) -> str:
    return f"shiftleft(1L, int({position_column} & 63))"


def _number_by_sorting(
    rows: DataFrame, position_column: str, condition: str, name: str
) -> DataFrame:
    order_by = [
        expr(f"({condition}) IS NOT TRUE"),
        expr(position_column).asc_nulls_last(),
    ]
    return add_global_row_number(rows, order_by, name).withColumn(
        name, expr(f"if({condition}, {name}, NULL)")
    )
