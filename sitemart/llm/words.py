"""Vectorized NumPy utilities for splitting texts into words and hashing words and word windows."""

import re
from collections.abc import Sequence

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
"""ASCII letters and digits, plus all non-ASCII bytes."""

NON_SPACE = byte_class(rb"[^\x20\x09-\x0d]")


class Words:
    """The words in a batch of texts, where a word is a maximal run of ``word_bytes``.

    Word ``i`` is ``data[starts[i]:stops[i]]`` and belongs to text ``owners[i]``. Text ``t`` begins
    at ``data[text_starts[t]]`` and has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes) -> None:
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.text_starts = 1 + offsets_from_sizes([len(text) + 1 for text in texts])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.stops)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        last_word_owners = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(last_word_owners)] == last_word_owners)

    def windows(self, start_indices: np.ndarray, width: int) -> list[bytes]:
        """Return the ``width``-word window at each start index, including the separators."""
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.stops[start_indices + width - 1].tolist(),
        )
        return [self.data[start:stop] for start, stop in bounds]

    def count_by_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of these sizes, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(~run_start_mask(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices - 1]] = True
    return mask


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` read as an integer in ``byte_order``."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full slice. ``data`` needs 8 bytes of padding after the last."""
    blocks = sliding_uint64_view(data)
    sizes = stops - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    long_indices = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_indices] - 1) // 8
    tail_starts = offsets_from_sizes(tail_counts)[:-1]
    slice_indices = np.repeat(long_indices, tail_counts)
    byte_offsets = 8 * (
        1 + np.arange(len(slice_indices)) - np.repeat(tail_starts, tail_counts)
    )
    tail_blocks = (
        blocks[starts[slice_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[slice_indices] - byte_offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64), tail_starts
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)
