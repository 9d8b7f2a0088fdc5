"""Tokenization and word-shape features for the PII tagger."""

from collections.abc import Sequence

import numpy as np

from sitemart.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_class,
    hash_slices,
    mix64,
    run_start_mask,
)

# Punctuation that can appear inside addresses, numbers and keys without splitting the token.
_JOINER_CHARS = b"@._%+-/:()"
_TOKEN_BYTES = bytes(
    ALPHANUMERIC[value] or value in _JOINER_CHARS for value in range(256)
)
_IS_OPENING_BYTE = np.frombuffer(byte_class(rb"[+(]"), bool)
_LENGTH_BUCKETS = np.array([2, 3, 4, 5, 7, 9, 11, 13, 16, 20, 24, 32, 48])


def _byte_shape(byte: bytes) -> bytes:
    if byte.isdigit():
        return b"0"
    if byte.isupper():
        return b"A"
    return b"a" if byte.islower() or not byte.isascii() else byte


_SHAPE_TABLE = b"".join(_byte_shape(bytes([value])) for value in range(256))
_CHAR_CLASS_BITS = np.array(
    [1 << (b"0Aa" + _JOINER_CHARS).find(value) + 1 for value in range(256)]
)
_LETTER_BITS = _CHAR_CLASS_BITS[ord("A")] | _CHAR_CLASS_BITS[ord("a")]


class Tokens:
    """Runs of letters, digits and joiner punctuation, with surrounding punctuation stripped.

    Token ``i`` spans bytes ``starts[i]`` to ``stops[i]`` of text ``owners[i]``, and text ``t`` has
    ``counts[t]`` tokens. For ``Ab-12``, the ``attributes`` row holds hashes of the lowercased word
    ``ab-12``, the full shape ``Aa-00``, the short shape ``Aa-0``, the set of character classes, and
    that set combined with a length bucket. Purely alphabetic tokens have no full-shape or length
    feature, since those would only encourage the model to overfit its training text.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        runs = Words(texts, _TOKEN_BYTES)
        alnum_runs = Words(texts, ALPHANUMERIC)
        alnum_offsets = np.searchsorted(
            alnum_runs.starts, np.append(runs.starts, len(runs.data))
        )
        valid_indices = np.flatnonzero(np.diff(alnum_offsets))
        starts = alnum_runs.starts[alnum_offsets[valid_indices]]
        stops = alnum_runs.stops[alnum_offsets[valid_indices + 1] - 1]
        starts -= _IS_OPENING_BYTE[np.frombuffer(runs.data, np.uint8)[starts - 1]]
        self.attributes = _hash_token_attributes(runs.data, starts, stops)
        self.owners = runs.owners[valid_indices]
        self.counts = runs.count_by_text(valid_indices)
        self.starts, self.stops = (
            np.array([starts, stops]) - runs.text_starts[self.owners]
        )


def _hash_token_attributes(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    shapes = np.frombuffer(data.translate(_SHAPE_TABLE), np.uint8)
    is_run_start = run_start_mask(shapes)
    is_run_start[starts] = True
    run_starts = np.flatnonzero(is_run_start)
    short_shapes = shapes[run_starts]
    bounds = np.searchsorted(run_starts, np.column_stack([starts, stops]).ravel())
    class_bits = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[short_shapes], bounds)[0::2]
    length_buckets = 1 + np.searchsorted(_LENGTH_BUCKETS, stops - starts, "right")
    has_non_letter = class_bits & ~_LETTER_BITS > 0
    return np.column_stack(
        [
            hash_slices(data.lower(), starts, stops),
            hash_slices(
                shapes.tobytes(), starts, np.where(has_non_letter, stops, starts)
            )
            + 1,
            hash_slices(short_shapes.tobytes() + bytes(8), bounds[0::2], bounds[1::2])
            + 2,
            mix64(class_bits),
            mix64((class_bits | length_buckets << 32) * has_non_letter),
        ]
    )
