"""Split texts into overlapping pieces so that identical windows always hash to the same bucket.

Every window of ``min_bytes`` has an anchor, or minimizer: its short substring with the smallest
hash (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004).
Identical windows have the same anchor at the same offset. Consecutive windows that share an anchor
form a piece, bucketed by the anchor's hash. Hashes only select candidates; duplicates are confirmed
by comparing bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from sitemart.llm.spans import Span, merge_spans
from sitemart.llm.suffix_sort import sort_suffixes
from sitemart.llm.words import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    duplicate_mask,
    run_start_mask,
)

Piece = tuple[int, int, int, bytes]
"""A tuple of (bucket, start offset in the text, anchor offset within the piece, content)."""

_POSITION_BITS = 20
_WINDOWS_PER_STEP = 1 << 15
MIN_BYTES_RANGE = range(8, 1 << 19)


def deduplicate_pieces(text: bytes, min_bytes: int) -> tuple[list[Piece], list[Span]]:
    """Return the first occurrence of each piece in ``text`` and the spans of repeated pieces."""
    first_by_content: dict[bytes, Piece] = {}
    duplicate_spans = []
    for base in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_STEP):
        chunk = text[base : base + _WINDOWS_PER_STEP + min_bytes - 1]
        for bucket, start, stop, anchor in _iter_anchor_runs(chunk, min_bytes):
            piece = (bucket, base + start, anchor - start, chunk[start:stop])
            first = first_by_content.setdefault(piece[3], piece)
            if first is not piece:
                duplicate_spans += [
                    (base + start, base + stop),
                    (first[1], first[1] + stop - start),
                ]
    return list(first_by_content.values()), merge_spans(set(duplicate_spans))


def find_repeated_ranges(
    pieces: Sequence[bytes], anchor_offsets: Sequence[int], min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of pieces sharing a window with another, and each match's start and stop.

    Builds two suffix arrays: a forward one over the bytes from each anchor onwards, and a backward
    one over the reversed bytes before it. Two windows that start ``offset`` bytes before their
    anchors are equal if and only if they share a longest common prefix (LCP) interval of the
    backward array at depth ``offset``, and of the forward array at the remaining depth. Every
    window of a piece contains its anchor, so the matching windows form one contiguous span.
    """
    forward = sort_suffixes(
        [piece[anchor:] for piece, anchor in zip(pieces, anchor_offsets)]
    )
    backward = sort_suffixes(
        [piece[:anchor][::-1] for piece, anchor in zip(pieces, anchor_offsets)]
    )
    max_forward_lcp = _max_lcp_per_suffix(*forward)
    max_backward_lcp = _max_lcp_per_suffix(*backward)
    min_offsets, max_offsets = np.full((2, len(pieces)), -1)
    # In either direction, a match can only end at the LCP of two adjacent suffixes in that array.
    for offset in np.union1d(backward[1], min_bytes - forward[1]).tolist():
        candidates = np.flatnonzero(
            (max_backward_lcp >= offset) & (max_forward_lcp >= min_bytes - offset)
        )
        if len(candidates):
            backward_ids = _lcp_interval_ids(*backward, offset)
            forward_ids = _lcp_interval_ids(*forward, min_bytes - offset)
            matched = candidates[
                duplicate_mask(
                    backward_ids[candidates] * (len(pieces) + 1)
                    + forward_ids[candidates]
                )
            ]
            min_offsets[matched[max_offsets[matched] < 0]] = offset
            max_offsets[matched] = offset
    repeated = np.flatnonzero(max_offsets >= 0)
    anchors = np.array(anchor_offsets, np.int64)[repeated]
    return (
        repeated,
        anchors - max_offsets[repeated],
        anchors - min_offsets[repeated] + min_bytes,
    )


def split_piece_by_band(
    piece: bytes, anchor_offset: int, min_bytes: int, width: int, seed: int
) -> Iterator[Piece]:
    """Split a piece into bands of ``width`` anchor offsets, with starts relative to the piece.

    All windows in a band contain a common core, much longer than the anchor, whose hash becomes
    their new bucket. This separates pieces that share only the text around their anchor.
    """
    min_offset = anchor_offset - (len(piece) - min_bytes)
    for low in range(min_offset - min_offset % width, anchor_offset + 1, width):
        high = low + width - 1
        core = piece[anchor_offset - low : anchor_offset - high + min_bytes]
        start = anchor_offset - min(high, anchor_offset)
        stop = anchor_offset - max(low, min_offset) + min_bytes
        yield xxh3_64_intdigest(
            core, seed << 32 | low
        ) >> 1, start, anchor_offset - start, piece[start:stop]


def _iter_anchor_runs(
    text: bytes, min_bytes: int
) -> Iterator[tuple[int, int, int, int]]:
    """Iterate over the (bucket, start, stop, anchor position) of each piece."""
    hashes = sliding_uint64_view(text) * GOLDEN_RATIO_64
    anchor_bytes = 8
    while 6 * anchor_bytes <= min_bytes:
        hashes ^= hashes >> 29
        hashes = hashes[:-anchor_bytes] * GOLDEN_RATIO_64 + hashes[anchor_bytes:]
        anchor_bytes *= 2
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_compared = 1
    num_candidates = min_bytes - anchor_bytes + 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        minimizers, num_compared = (
            np.minimum(minimizers[:-step], minimizers[step:]),
            num_compared + step,
        )
    starts = np.flatnonzero(run_start_mask(minimizers)).tolist()
    anchors = minimizers[starts] & (1 << _POSITION_BITS) - 1
    stops = [
        next_start + min_bytes - 1 for next_start in [*starts[1:], len(minimizers)]
    ]
    return zip(hashes[anchors].view(np.int64).tolist(), starts, stops, anchors.tolist())


def _max_lcp_per_suffix(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with any other."""
    max_lcp = np.empty_like(lcp)
    max_lcp[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return max_lcp


def _lcp_interval_ids(
    suffix_array: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    """Assign the same interval id to suffixes that share their first ``depth`` bytes."""
    interval_ids = np.empty_like(lcp)
    interval_ids[suffix_array] = np.cumsum(lcp < depth)
    return interval_ids
