"""Exact substring deduplication: remove long repeated strings from a corpus by suffix sorting.

A suffix array of the whole corpus would not fit on one machine, and most of it would be wasted on
unique text. Instead, suffixes are sampled and bucketed by content (see ``anchors``):

1. Shuffle only the bucket keys of the text pieces, to find the keys that occur more than once.
2. Shuffle the pieces in those buckets, and run a deep-shallow suffix sort in each task.
3. Salt skewed buckets into groups of bounded size. Each group finds its internal duplicates and
   passes its distinct pieces, split into narrower buckets, to the next iteration, until no bucket
   is skewed. Even a passage that occurs in a third of all documents is never concentrated in one
   task, and no match is missed.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitemart.llm.anchors import (
    MIN_BYTES_RANGE,
    deduplicate_pieces,
    split_piece_by_band,
    find_repeated_ranges,
)
from sitemart.llm.frames import add_columns, columns_except, stage, to_utf8_bytes
from sitemart.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    spans_from_arrow,
    without_spans,
)
from sitemart.operators.joins import union_all
from sitemart.storage.scratch import temporary_stages

MIN_REPEAT_BYTES = 400
GROUP_SIZE = 512

_FAN_OUT = 7
_PIECE_SCHEMA = "bucket long, start int, lead int, piece binary"
_RESULT_SCHEMA = f"n_bytes long, removed_spans {SPANS_SCHEMA}, kept_bytes binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove from ``text`` every byte in a ``min_bytes``-long substring that occurs more than once.

    Texts are processed as UTF-8 bytes of any length, and null is treated as empty. Substrings never
    cross documents, may overlap, and are matched against the original input. All occurrences are
    removed, including the first. Adds ``n_bytes``, ``removed_spans`` (the maximal removed ranges)
    and ``kept_bytes``, overwriting existing columns of those names. Removing a span may split a
    multi-byte character.

    Each row is a separate document even if its ``doc_id`` is null or duplicated, so duplicate rows
    are treated like any other copy. Empty input gives no rows. ``group_size`` is the approximate
    number of pieces from one bucket that a task sorts together, and does not affect the result.
    """
    if min_bytes not in MIN_BYTES_RANGE or group_size < 4:
        raise ValueError(
            f"min_bytes must be in {MIN_BYTES_RANGE}, and group_size at least 4"
        )
    passthrough_cols = columns_except(
        docs, ["text", *StructType.fromDDL(_RESULT_SCHEMA).names]
    )
    document_key = struct(
        "doc_id", xxhash64(to_utf8_bytes("text")).alias("version")
    ).alias("document")
    texts_df = docs.select(
        document_key, "text", struct(*passthrough_cols).alias("others")
    )
    with temporary_stages() as stage_result:
        repeats_df = union_all(
            _find_repeated_spans(texts_df.drop("others"), min_bytes, group_size)
        )
        spans_df = stage_result(
            repeats_df.groupBy("document").agg(
                expr("collect_set((start, stop)) AS spans")
            )
        )

    def remove_spans(texts: list[bytes], span_lists: pa.Array) -> dict[str, list]:
        merged_spans = [merge_spans(spans) for spans in spans_from_arrow(span_lists)]
        kept_bytes = list(map(without_spans, texts, merged_spans))
        return {
            "n_bytes": list(map(len, texts)),
            "removed_spans": merged_spans,
            "kept_bytes": kept_bytes,
        }

    result_df = add_columns(
        texts_df.join(spans_df, "document", "left"),
        remove_spans,
        _RESULT_SCHEMA,
        "text",
        "spans",
    )
    return result_df.select(
        "others.*", "text", "n_bytes", "removed_spans", "kept_bytes"
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, group_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of (document, start, stop) whose union covers exactly the repeated bytes."""
    scanned_df = stage(_scan_documents(texts_df, min_bytes))
    yield scanned_df.select("document", inline("twice"))
    buckets_df = scanned_df.select("document", explode("buckets").alias("bucket"))
    pieces = _extract_shared_pieces(
        texts_df,
        buckets_df.join(_count_shared_buckets(buckets_df), "bucket"),
        min_bytes,
    )
    width = 2 * min_bytes // 3
    for iteration in count():
        width = math.ceil(width / _FAN_OUT)
        result_df = stage(_settle(pieces, min_bytes, group_size, width, iteration))
        yield result_df.where("bucket IS NULL").select("document", "start", "stop")
        unresolved_df = result_df.where("bucket IS NOT NULL")
        if unresolved_df.isEmpty():
            return
        pieces = unresolved_df.join(_count_shared_buckets(unresolved_df), "bucket")


def _count_shared_buckets(pieces: DataFrame) -> DataFrame:
    return stage(
        pieces.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )


def _scan_documents(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the bucket keys of each document's distinct pieces and its intra-document repeats."""

    def scan_batch(texts: list[bytes]) -> dict[str, list]:
        deduplicated = [deduplicate_pieces(text, min_bytes) for text in texts]
        buckets = [[piece[0] for piece in pieces] for pieces, _ in deduplicated]
        return {
            "buckets": buckets,
            "twice": [repeated_spans for _, repeated_spans in deduplicated],
        }

    return add_columns(
        texts_df, scan_batch, f"buckets array<long>, twice {SPANS_SCHEMA}", "text"
    ).drop("text")


def _extract_shared_pieces(
    texts_df: DataFrame, shared_buckets_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the pieces in the shared buckets (document, bucket, crowd) with their bucket sizes."""

    def extract_batch(
        texts: list[bytes], bucket_size_maps: pa.Array
    ) -> dict[str, list]:
        shared_pieces = []
        for text, bucket_sizes in zip(texts, map(dict, bucket_size_maps.to_pylist())):
            pieces, _ = deduplicate_pieces(text, min_bytes)
            shared_pieces.append(
                [
                    (*piece, bucket_sizes[piece[0]])
                    for piece in pieces
                    if piece[0] in bucket_sizes
                ]
            )
        return {"pieces": shared_pieces}

    bucket_sizes_expr = expr("map_from_entries(collect_set((bucket, crowd))) AS crowds")
    candidates_df = texts_df.join(
        shared_buckets_df.groupBy("document").agg(bucket_sizes_expr), "document"
    )
    schema = f"pieces array<struct<{_PIECE_SCHEMA}, crowd long>>"
    pieces = add_columns(candidates_df, extract_batch, schema, "text", "crowds")
    return pieces.select("document", inline("pieces"))


def _settle(
    pieces: DataFrame, min_bytes: int, group_size: int, width: int, turn: int
) -> DataFrame:
    """Suffix-sort each group, returning repeated spans (null ``bucket``) and unresolved pieces."""
    fields = StructType.fromDDL(f"stop int, {_PIECE_SCHEMA}")
    schema = StructType([pieces.schema["document"], *fields])
    arrow_schema = to_arrow_schema(schema)

    def build_batch(
        table: pa.Table, row_indices: np.ndarray, **values: list | np.ndarray
    ) -> pa.RecordBatch:
        values["document"] = table["document"].take(row_indices).combine_chunks()
        columns = [
            values.get(name, [None] * len(row_indices)) for name in arrow_schema.names
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            piece_bytes, leads = (
                table["piece"].to_pylist(),
                table["lead"].to_numpy().tolist(),
            )
            offsets = table["start"].to_numpy()
            match_indices, starts, stops = find_repeated_ranges(
                piece_bytes, leads, min_bytes
            )
            yield build_batch(
                table,
                match_indices,
                start=offsets[match_indices] + starts,
                stop=offsets[match_indices] + stops,
            )
            distinct_pieces = {
                subpiece: (row_idx, bucket, offsets[row_idx] + start, lead)
                for row_idx in np.flatnonzero(table["crowded"].to_numpy()).tolist()
                for bucket, start, lead, subpiece in split_piece_by_band(
                    piece_bytes[row_idx], leads[row_idx], min_bytes, width, turn
                )
            }
            if distinct_pieces:
                row_indices, buckets, starts, leads = np.array(
                    list(distinct_pieces.values())
                ).T
                subpieces = list(distinct_pieces)
                yield build_batch(
                    table,
                    row_indices,
                    bucket=buckets,
                    start=starts,
                    lead=leads,
                    piece=subpieces,
                )

    salt = pmod(
        xxhash64("document", "start", lit(turn)), ceil(col("crowd") / group_size)
    )
    salted_df = pieces.select(
        xxhash64("bucket", salt).alias("group"),
        (col("crowd") > group_size).alias("crowded"),
        *("document", "start", "lead", "piece"),
    )
    return (
        salted_df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``group`` so that no group is split across output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        groups = table["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        buffered = table[last_group_start:].to_batches()
        if last_group_start:
            yield table[:last_group_start]
    if buffered:
        yield pa.Table.from_batches(buffered)
