"""Text quality signals that measure how closely a document resembles natural prose."""

import numpy as np
from pyspark.sql import DataFrame

from sitemart.llm.frames import add_columns
from sitemart.llm.words import (
    NON_SPACE,
    Words,
    byte_class,
    coverage_mask,
    hash_windows,
    mix64,
    duplicate_mask,
    run_start_mask,
)

REPEAT_WINDOW_WORDS = 5

_CHARACTER_SIGNALS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0d\x80-\xbf]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"!"),
    "n_stops": byte_class(rb"[.,;:?]"),
}
_WORD_SIGNALS = (
    "n_words",
    "n_letter_words",
    "n_distinct_words",
    "n_top_word",
    "n_echo_words",
    "n_repeat_words",
)
_LINE_SIGNALS = (
    "n_lines",
    "n_dup_lines",
    "n_dup_line_words",
    "n_ended_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
SIGNALS = (*_WORD_SIGNALS, *_CHARACTER_SIGNALS, *_LINE_SIGNALS)

_LETTERS = byte_class(rb"[A-Za-z\x80-\xff]")
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”。')
_BULLETS = tuple(mark.encode() for mark in "-*•")
_ELLIPSES = (b"...", "…".encode())
_TEXT_INDEX_SHIFT = 48


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns in ``SIGNALS``, computed over each row's full ``text`` in one pass.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. Besides
    simple character, word and line counts, the signals include:

    - ``word_chars``: number of code points in words;
    - ``n_top_word``: frequency of the most common word;
    - ``n_echo_words``: number of words identical to the previous word;
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once in the text;
    - ``n_dup_lines``, ``n_dup_line_words``: lines duplicating an earlier one, and their word count.

    All signals are 0 for null or blank text. Existing columns with the same names are replaced.
    """
    return add_columns(
        docs, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS), "text"
    )


def _compute_signals(texts: list[bytes]) -> dict[str, np.ndarray]:
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    char_signals = {
        name: histograms[:, np.frombuffer(table, bool)].sum(axis=1)
        for name, table in _CHARACTER_SIGNALS.items()
    }
    line_signals = dict(
        zip(_LINE_SIGNALS, np.array([_compute_line_signals(text) for text in texts]).T)
    )
    return _compute_word_signals(Words(texts, NON_SPACE)) | char_signals | line_signals


def _compute_word_signals(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    keys = np.sort(
        words.owners.astype(np.uint64) << _TEXT_INDEX_SHIFT
        | hashes >> 64 - _TEXT_INDEX_SHIFT
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        top_word_counts, words.owners[run_starts], np.diff(run_starts, append=len(keys))
    )
    is_letter = np.frombuffer(words.data.translate(_LETTERS), bool)
    return {
        "n_words": words.counts,
        "n_letter_words": words.count_by_text(
            np.logical_or.reduceat(is_letter, words.starts)
        ),
        "n_distinct_words": words.count_by_text(run_starts),
        "n_top_word": top_word_counts,
        "n_echo_words": words.count_by_text(
            ~run_start_mask(hashes) & ~run_start_mask(words.owners)
        ),
        "n_repeat_words": words.count_by_text(_repeated_window_mask(words, hashes)),
    }


def _repeated_window_mask(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of words in repeated windows, found by hash and verified by exact comparison."""
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    keys = hash_windows(hashes, REPEAT_WINDOW_WORDS)[starts] + mix64(
        words.owners[starts]
    )
    starts = starts[duplicate_mask(keys)]
    windows = zip(
        words.owners[starts].tolist(), words.windows(starts, REPEAT_WINDOW_WORDS)
    )
    id_by_window: dict[tuple, int] = {}
    window_ids = [
        id_by_window.setdefault((text_idx, *text.split()), len(id_by_window))
        for text_idx, text in windows
    ]
    starts = starts[duplicate_mask(np.array(window_ids))]
    return coverage_mask(starts, starts + REPEAT_WINDOW_WORDS, len(hashes))


def _compute_line_signals(text: bytes) -> tuple[int, ...]:
    seen: set[bytes] = set()
    n_lines = n_dup_lines = n_dup_words = n_ended = n_bullets = n_ellipses = 0
    for line in text.split(b"\n"):
        if stripped := line.strip():
            n_lines += 1
            if line in seen:
                n_dup_lines += 1
                n_dup_words += len(stripped.split())
            seen.add(line)
            n_ended += stripped.endswith(_SENTENCE_ENDS)
            n_bullets += stripped.startswith(_BULLETS)
            n_ellipses += stripped.endswith(_ELLIPSES)
    return n_lines, n_dup_lines, n_dup_words, n_ended, n_bullets, n_ellipses
