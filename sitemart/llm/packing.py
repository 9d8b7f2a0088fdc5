"""Pack examples into training sequences under multiple limits using vector bin packing.

Each example consumes tokens, one segment and loss tokens. The dot-product heuristic of Panigrahy
et al., "Heuristics for Vector Bin Packing" (2011), fills one sequence at a time. Of the examples
that fit, it picks the one whose demand has the largest dot product with the remaining capacity.

Examples are hash-partitioned into pools of a few thousand, which are packed independently. The
number of pools grows with the data, and each adds at most one partially filled trailing sequence.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from sitemart.llm.frames import columns_except, stage
from sitemart.llm.tokens import TOKEN_ID_DTYPE

POOL_SIZE = 4096

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be positive")

    @property
    def piece_tokens(self) -> int:
        """The maximum piece length that fits even if every token contributes to the loss."""
        return min(self.tokens, self.loss_tokens)


def pack_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and contiguous ``offset``, replacing existing columns.

    ``pieces`` requires ``doc_id``, ``start``, ``length`` and ``loss_tokens``, as produced by
    ``tokenize_into_pieces``; all columns are passed through. Each row is placed exactly once,
    including duplicates and rows with null ids. A null length or loss count is treated as 0, and a
    piece that exceeds a limit gets its own sequence. Ties are broken by ascending ``doc_id`` and
    ``start``, so for distinct pieces the result does not depend on partitioning. Sequence ids are
    unique but not consecutive.
    """
    staged = stage(
        pieces.select(
            struct(*columns_except(pieces, _PLACEMENT_COLUMNS)).alias("piece"),
            xxhash64("doc_id", "start").alias("draw"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    n_pools = max(1, math.ceil(staged.count() / pool_size))
    # Rows with the same key would all land in one pool, so hash them by row id to avoid skew.
    duplicate_keys = stage(staged.groupBy("draw").count().filter("count > 1"))
    pool_hash = when(col("count").isNull(), col("draw")).otherwise(xxhash64("copy"))
    pooled = staged.join(duplicate_keys, "draw", "left").select(
        "piece",
        "piece.doc_id",
        "piece.start",
        *(
            zeroifnull(f"piece.{name}").alias(name)
            for name in ("length", "loss_tokens")
        ),
        pmod(pool_hash, lit(n_pools)).alias("pool"),
    )
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = pool["length"].to_numpy()
        loss_tokens = pool["loss_tokens"].to_numpy()
        demands = np.array([lengths, np.ones(len(pool)), loss_tokens])
        bins, offsets = place_by_dot_product(demands, capacity)
        sequence_ids = bins * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = StructType(
        [
            pooled.schema["piece"],
            *(StructField(n, LongType()) for n in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence. Requires the ``ids`` column.

    ``input_ids`` is padded to the token limit unless the token count is a power of two.
    ``segments`` lists each piece's position, for building attention and loss masks; a piece's
    loss tokens are its trailing tokens.
    """
    segment_fields = "offset, length, loss_tokens, doc_id, start"
    sequences = packed.groupBy("sequence_id").agg(
        expr(f"sort_array(collect_list(struct({segment_fields}))) AS segments"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.sum("length").alias("n_tokens"),
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad("ids", limits.tokens * TOKEN_ID_DTYPE.itemsize, padding)
    input_ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    return sequences.select(
        "sequence_id", "n_tokens", input_ids.alias("input_ids"), "segments"
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each item (a column of ``demands``) and its offset in the first resource."""
    n_items = demands.shape[1]
    normalized_demands = demands / capacity[:, None]
    bins, offsets = np.zeros((2, n_items), np.int64)
    unassigned = np.ones(n_items, bool)
    current_bin, remaining = -1, -capacity
    for _ in range(n_items):
        candidates = unassigned & (demands <= remaining[:, None]).all(axis=0)
        if not candidates.any():
            current_bin = current_bin + 1
            remaining = capacity
            candidates = unassigned
        best = np.where(
            candidates, (remaining / capacity) @ normalized_demands, -np.inf
        ).argmax()
        bins[best], offsets[best], unassigned[best] = (
            current_bin,
            capacity[0] - remaining[0],
            False,
        )
        remaining = remaining - demands[:, best]
    return bins, offsets
