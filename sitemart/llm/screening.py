"""Prefilter for the similarity join: rule out documents that cannot have a near-duplicate.

Probing a segment whose signature appears in no other document yields no matches. A document with
more such unique segments than its maximum allowed differences can therefore be pruned, and most
documents are. This step shuffles signatures as arrays, at a few bytes each, and only the remaining
candidates are indexed row by row.
"""

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, zeroifnull

from sitemart.llm.frames import CHUNK_BYTES, add_columns, iter_text_chunks
from sitemart.llm.segments import Segments, SimilarityConfig, sketch
from sitemart.llm.words import mix64, duplicate_mask, run_start_mask
from sitemart.operators.dedup import get_latest_per_key

NUM_SEEDS = 16

_BYTES_PER_BUCKET = 4 << 20
_BUCKETS_PER_PARTITION = 8
_KNOWN_SHARED = 0
_SCREENING_SCHEMA = (
    "n_shingles long, digest binary, own_segments int, spare_probes int, sketch array<long>, "
    "seeds array<long>"
)


def screen_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``. The input ``text`` must be binary.

    The remaining columns are null unless the document is a candidate: ``text``, the ``digest`` and
    ``sketch`` of its shingle set, ``own_segments`` (the number of segments unique to it),
    ``spare_probes``, and ``seeds`` (the smallest signatures in its home band).
    """

    def screen_batch(
        texts: list[bytes], shared_home: pa.Array, shared_guest: pa.Array
    ) -> dict:
        shingle_sets = similarity.hashed_sets(texts)
        home_segments, guest_segments = (
            Segments(similarity, shingle_sets, guest) for guest in (False, True)
        )
        unique_home = home_segments.filled_counts() - shared_home.to_numpy()
        unique_guest = guest_segments.filled_counts() - shared_guest.to_numpy()
        is_candidate = (home_segments.counts > 0) & (
            unique_home <= home_segments.allowances
        )
        is_candidate |= (guest_segments.counts > 0) & (
            unique_guest <= guest_segments.allowances
        )
        digests, sketches, seeds = ([None] * len(texts) for _ in range(3))
        for row in np.flatnonzero(is_candidate).tolist():
            doc_slice = slice(*home_segments.owners.searchsorted([row, row + 1]))
            digests[row] = blake2b(shingle_sets[row], digest_size=16).digest()
            sketches[row] = sketch(shingle_sets[row])
            seeds[row] = np.sort(
                home_segments.signatures[doc_slice][home_segments.fills[doc_slice] > 1]
            )[:NUM_SEEDS]
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": digests,
            "own_segments": pa.array(unique_home, pa.int32(), mask=~is_candidate),
            "spare_probes": pa.array(
                home_segments.spare_probes(), pa.int32(), mask=~is_candidate
            ),
            "sketch": sketches,
            "seeds": seeds,
        }

    deduped_df = get_latest_per_key(docs, ["doc_id"], "text")
    with_counts_df = deduped_df.join(
        _count_shared_segments(docs, similarity), "doc_id", "left"
    )
    screened_df = add_columns(
        with_counts_df,
        screen_batch,
        _SCREENING_SCHEMA,
        "text",
        *map(zeroifnull, ("home", "away"))
    )
    return screened_df.drop("home", "away").withColumn(
        "text", expr("if(isnull(digest), NULL, text)")
    )


def _count_shared_segments(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count each document's shared non-empty segments in its ``home`` and guest (``away``) bands."""
    total_bytes = docs.select(F.sum(length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(total_bytes / _BYTES_PER_BUCKET),
        _BUCKETS_PER_PARTITION * num_partitions,
    )

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_rows, texts in iter_text_chunks(batch["text"], 4 * CHUNK_BYTES):
                doc_ids = batch["doc_id"][chunk_rows].to_numpy()
                yield _batch_entries_by_bucket(
                    *_build_segment_entries(similarity, texts, doc_ids), num_buckets
                )

    def find_shared_segments(bucket_table: pa.Table) -> pa.Table:
        keys, doc_ids = (
            bucket_table[name].combine_chunks().flatten().to_numpy()
            for name in ("keys", "ids")
        )
        is_shared = duplicate_mask(keys >> 1) | (keys >> 1 == _KNOWN_SHARED)
        return pa.table(
            {"doc_id": doc_ids[is_shared], "guest": keys[is_shared] & 1 == 1}
        )

    return (
        docs.mapInArrow(
            bucket_signatures, "bucket long, keys array<long>, ids array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(find_shared_segments, "doc_id long, guest boolean")
        .groupBy("doc_id")
        .agg(expr("count_if(NOT guest) AS home"), expr("count_if(guest) AS away"))
    )


def _build_segment_entries(
    similarity: SimilarityConfig, texts: list[bytes], doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key (signature, then a guest bit) and document ID of each non-empty segment.

    Two entries are enough to detect a shared signature downstream. Any further occurrences are
    marked as shared on the map side, so that a hot signature cannot skew its bucket.
    """
    shingle_sets = similarity.hashed_sets(texts)
    keys = []
    doc_indices = []
    for guest in (False, True):
        segments = Segments(similarity, shingle_sets, guest)
        keys.append(segments.signatures[segments.fills > 0] << 1 | guest)
        doc_indices.append(segments.owners[segments.fills > 0])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    signatures = keys[order] >> 1
    excess_indices = order[2:][signatures[2:] == signatures[:-2]]
    keys[excess_indices] = _KNOWN_SHARED << 1 | keys[excess_indices] & 1
    return keys, doc_ids[np.concatenate(doc_indices)]


def _batch_entries_by_bucket(
    keys: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the entries and return one row per non-empty bucket."""
    signatures = keys >> 1
    bucket_ids = (
        mix64(np.where(signatures == _KNOWN_SHARED, doc_ids, signatures)) % num_buckets
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = pa.array(np.append(bucket_starts, len(keys)), pa.int32())
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]].view(np.int64),
            "keys": pa.ListArray.from_arrays(offsets, keys[order]),
            "ids": pa.ListArray.from_arrays(offsets, doc_ids[order]),
        }
    )
