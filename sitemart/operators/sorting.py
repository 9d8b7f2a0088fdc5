"""Sort wide rows by position, shuffling them in a compressed columnar format.

A regular sort shuffles padded rows, which take several times the space of the table itself.
Instead, each task serializes the rows for the same range partition into small Parquet blocks.
"""

import math
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sitemart.storage.scratch import COMPACT_CODEC

ROWS_PER_PARTITION = 500_000

# Spark zero-pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_RANGE_PARTITIONS = 100_000
_BUFFER_BYTES = 32 * 2**20


def sort_by_position(
    rows: DataFrame, position_column: str, rows_per_partition: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Sort globally by the integer ``position_column``, nulls first.

    The input may be in any order. Output partitions hold about ``rows_per_partition`` rows, so a
    larger table gets more partitions rather than larger ones and each can be sorted in memory.
    ``rows`` is read more than once, so it should be materialized.
    """
    bounds = _estimate_range_bounds(rows, position_column, rows_per_partition)

    def encode_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        positions = (
            table[position_column]
            .cast(pa.float64(), safe=False)
            .fill_null(-math.inf)
            .to_numpy()
        )
        sorted_indices = np.argsort(positions)
        split_points = np.searchsorted(positions[sorted_indices], bounds, side="right")
        for partition_id, row_indices in enumerate(
            np.split(sorted_indices, split_points)
        ):
            if len(row_indices):
                block = BytesIO()
                pq.write_table(
                    table.take(row_indices),
                    block,
                    compression=COMPACT_CODEC,
                    use_dictionary=[
                        name for name in table.column_names if name != position_column
                    ],
                    column_encoding={position_column: "DELTA_BINARY_PACKED"},
                    write_statistics=False,
                )
                yield pa.record_batch(
                    [[partition_id], [block.getvalue()]], ["_range", "_rows"]
                )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield from encode_blocks(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from encode_blocks(buffer)

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["_rows"]:
                yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                    use_threads=False
                )

    serialized_df = rows.mapInArrow(serialize_batches, "_range long, _rows binary")
    partitioned_df = serialized_df.repartitionById(
        len(bounds) + 1, serialized_df["_range"].cast("int")
    )
    return partitioned_df.mapInArrow(
        deserialize_batches, rows.schema
    ).sortWithinPartitions(position_column)


def _estimate_range_bounds(
    rows: DataFrame, position_column: str, rows_per_partition: int
) -> list[float]:
    """Estimate the inclusive upper bound of every range partition except the last.

    Approximation error affects only partition sizes, not the sort order.
    """
    num_partitions = min(
        math.ceil(rows.count() / rows_per_partition), _MAX_RANGE_PARTITIONS
    )
    probabilities = [index / num_partitions for index in range(1, num_partitions)]
    return (
        sorted(
            set(
                rows.approxQuantile(
                    position_column, probabilities, 0.05 / num_partitions
                )
            )
        )
        if probabilities
        else []
    )
