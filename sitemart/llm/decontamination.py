"""Find and remove passages of evaluation benchmarks in training text.

The benchmark's word windows (n-grams) are hashed into a sorted index, which is broadcast. Each task
hashes the windows of its documents, looks them up, and verifies every hit against the actual words.
The corpus is never shuffled, so heavily duplicated text cannot cause skew.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
is ``window_words`` consecutive words of an item; a shorter item is one window.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, pmod, struct, when, xxhash64

from sitemart.llm.frames import add_columns, column, stage, to_utf8_bytes
from sitemart.llm.spans import SPANS_SCHEMA, spans_from_arrow, without_spans
from sitemart.llm.words import ALPHANUMERIC, Words, coverage_mask, hash_windows

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 16 << 20

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
)
_SEPARATORS_TO_SPACE = bytes(
    value if ALPHANUMERIC[value] else 32 for value in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` with its ``text`` overlap with ``benchmark`` (item_id, text).

    Adds these columns, replacing any with the same names:

    - ``n_words`` and ``n_hit``, the total word count and the count covered by matching windows;
    - ``hit_spans``, the byte range of each maximal run of matched words;
    - ``item_ids``, the distinct ids of the matched items, as sorted strings;
    - ``contaminated``, whether hits exist and cover at least ``min_hit_percent`` of the words.

    A null text on either side has no words and never matches, nor does an empty benchmark. An item
    with a null id can match but is not listed. Duplicate rows get identical results, and texts are
    never truncated. A benchmark larger than ``max_broadcast_bytes`` is broadcast in parts, which
    gives the same result but costs one pass over the corpus per part.
    """
    annotated_df = docs.withColumns(
        {
            "hit_spans": lit(None).cast(SPANS_SCHEMA),
            "item_ids": lit(None).cast("array<string>"),
        }
    )
    for part_index, items in enumerate(
        _split_benchmark(benchmark, max_broadcast_bytes)
    ):
        annotated_df = _scan(
            stage(annotated_df) if part_index else annotated_df, items, window_words
        )
    meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    return annotated_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    annotated_df = find_contamination(_wrap_rows_in_struct(docs), benchmark, **options)
    return annotated_df.filter(~col("contaminated")).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove hit spans from each row's ``text``. Null texts and texts without hits are unchanged."""

    def remove_spans(texts: list[bytes], spans: pa.Array) -> dict[str, list]:
        cleaned_texts = map(without_spans, texts, spans_from_arrow(spans))
        return {"text": [text.decode(errors="replace") for text in cleaned_texts]}

    annotated_df = find_contamination(_wrap_rows_in_struct(docs), benchmark, **options)
    cleaned_df = add_columns(
        annotated_df, remove_spans, "text string", "text", "hit_spans"
    )
    text = when(col("n_hit") > 0, col("text")).otherwise(col("row.text"))
    return cleaned_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select("text", struct(*map(column, docs.columns)).alias("row"))


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in parts that each hold at most ``max_bytes`` or a single item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = F.sum(length("text") + length(to_utf8_bytes("item_id")))
    num_parts = max(
        1, math.ceil((items_df.select(total_bytes).first()[0] or 0) / max_bytes)
    )
    item_hash = xxhash64("item_id", "text")
    too_large = ((total_bytes > max_bytes) & (count("*") > 1)).alias("too_large")
    while num_parts > 1:
        if (
            items_df.groupBy(pmod(item_hash, num_parts))
            .agg(too_large)
            .filter("too_large")
            .isEmpty()
        ):
            break
        num_parts += 1 + num_parts // 4
    for part_index in range(num_parts):
        yield items_df.filter(pmod(item_hash, num_parts) == part_index).toArrow()


def _normalize_text(text: bytes) -> bytes:
    return b" ".join(text.translate(_SEPARATORS_TO_SPACE).lower().split())


def _build_window_index(
    texts: Sequence[bytes], window_words: int
) -> tuple[bytes, dict[int, tuple]]:
    """Return the normalized texts and, per width, sorted window hashes with (start, stop, item)."""
    words = Words([_normalize_text(text) for text in texts], ALPHANUMERIC)
    word_hashes = words.hashes()
    widths = np.minimum(words.counts, window_words)
    index = {}
    for width in set(widths.tolist()) - {0}:
        window_starts = words.window_starts(width)
        window_starts = window_starts[widths[words.owners[window_starts]] == width]
        hashes = hash_windows(word_hashes, width)
        window_starts = window_starts[np.argsort(hashes[window_starts])]
        locations = [
            words.starts[window_starts],
            words.stops[window_starts + width - 1],
            words.owners[window_starts],
        ]
        index[width] = hashes[window_starts], np.column_stack(locations).astype(
            np.int32
        )
    return words.data, index


def _iter_verified_hits(
    words: Words, item_text: bytes, index: dict[int, tuple]
) -> Iterator[tuple[int, int, set[int]]]:
    """Yield (first word index, width, item indices) for each benchmark window in ``words``."""
    word_hashes = words.hashes()
    for width, (benchmark_hashes, locations) in index.items():
        window_starts = words.window_starts(width)
        hashes = hash_windows(word_hashes, width)[window_starts]
        lower_bounds = np.searchsorted(benchmark_hashes, hashes)
        is_candidate = (
            benchmark_hashes[np.minimum(lower_bounds, len(benchmark_hashes) - 1)]
            == hashes
        )
        window_starts = window_starts[is_candidate]
        lower_bounds = lower_bounds[is_candidate]
        upper_bounds = np.searchsorted(benchmark_hashes, hashes[is_candidate], "right")
        items_by_window: dict[bytes, set[int]] = {}
        for first_word, window, low, high in zip(
            window_starts,
            words.windows(window_starts, width),
            lower_bounds,
            upper_bounds,
        ):
            if window not in items_by_window:
                normalized, candidates = (
                    _normalize_text(window),
                    locations[low:high].tolist(),
                )
                items_by_window[window] = {
                    item
                    for start, stop, item in candidates
                    if item_text[start:stop] == normalized
                }
            if items_by_window[window]:
                yield first_word, width, items_by_window[window]


def _compute_hit_spans(
    words: Words, hit_mask: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Return the byte ranges of the runs of matched words in each text."""
    continues_run = np.concatenate(
        [[False], hit_mask[1:] & hit_mask[:-1] & (np.diff(words.owners) == 0), [False]]
    )
    first_words = np.flatnonzero(hit_mask & ~continues_run[:-1])
    last_words = np.flatnonzero(hit_mask & ~continues_run[1:])
    spans: list[list[tuple[int, int]]] = [[] for _ in words.counts]
    for text_index, start, stop in zip(
        words.owners[first_words], words.starts[first_words], words.stops[last_words]
    ):
        spans[text_index].append(
            (
                start - words.text_starts[text_index],
                stop - words.text_starts[text_index],
            )
        )
    return spans


def _scan(docs: DataFrame, items: pa.Table, window_words: int) -> DataFrame:
    """Match ``docs`` against ``items`` and merge the hits with those from previous passes."""
    index = _build_window_index(items["text"].to_pylist(), window_words)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (items["item_id"].to_pylist(), index)
    )

    def scan_chunk(
        texts: list[bytes], previous_spans: pa.Array, previous_ids: pa.Array
    ) -> dict:
        item_ids, window_index = broadcast_index.value
        words = Words([text.lower() for text in texts], ALPHANUMERIC)
        text_offsets = words.text_starts[
            previous_spans.value_parent_indices().to_numpy()
        ]
        span_bounds = (
            text_offsets + bound.to_numpy()
            for bound in previous_spans.flatten().flatten()
        )
        hit_mask = coverage_mask(
            *map(words.starts.searchsorted, span_bounds), len(words.starts)
        )
        ids_by_text = [set(ids or ()) for ids in previous_ids.to_pylist()]
        for first_word, width, item_indices in _iter_verified_hits(
            words, *window_index
        ):
            hit_mask[first_word : first_word + width] = True
            ids_by_text[words.owners[first_word]].update(
                item_ids[i] for i in item_indices
            )
        return {
            "n_words": words.counts,
            "n_hit": words.count_by_text(hit_mask),
            "hit_spans": _compute_hit_spans(words, hit_mask),
            "item_ids": [sorted(ids - {None}) for ids in ids_by_text],
        }

    return add_columns(
        docs, scan_chunk, _CONTAMINATION_SCHEMA, "text", "hit_spans", "item_ids"
    )
