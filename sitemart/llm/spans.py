"""Utilities for merging half-open byte ranges and removing them from text."""

from collections.abc import Iterable

import pyarrow as pa

Span = tuple[int, int]

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def spans_from_arrow(span_array: pa.Array) -> list[list[Span]]:
    """Convert a ``SPANS_SCHEMA`` column to lists of spans. Nulls become empty lists."""
    return [
        [(span["start"], span["stop"]) for span in row or ()]
        for row in span_array.to_pylist()
    ]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def without_spans(text: bytes, spans: Iterable[Span]) -> bytes:
    """Return ``text`` with the spans removed. The spans must be sorted and non-overlapping."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[0::2], boundaries[1::2])
    )
