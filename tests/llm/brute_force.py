"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, groupby

Text = str | None


def lower(text: Text) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text: Text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def split_on_whitespace(text: Text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: Sequence, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(words: list[str], width: int) -> set[tuple]:
    return set(windows(words, min(width, len(words)))) if words else set()


def contamination(
    texts: Iterable[Text], benchmark_items: Iterable[tuple], width: int = 13
) -> list[tuple]:
    """Return each text's word count, contaminated word count and sorted matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark_items:
        for ngram in shingles(alphanumeric_words(item_text), width):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(alphanumeric_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def base_measurements(text: Text) -> tuple[int, ...]:
    """Count words, their code points, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 5))
    repeat_starts = [
        start
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def remove_repeated_spans(
    texts: Iterable[Text], min_bytes: int
) -> list[tuple[bytes, int]]:
    """Remove repeated spans, returning each text's remaining bytes and removed span count."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = b"\x01" * min_bytes
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (deduplicated, sum(is_removed for is_removed, _ in groupby(removal_mask)))
        )
    return results


def find_similarity_clusters(
    texts: Mapping[int, Text], width: int, threshold_pct: int
) -> list[tuple]:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Return each document's ID, its shingle count and the minimum ID in its connected component.
    """
    shingle_sets = {
        doc_id: shingles(split_on_whitespace(lower(text)), width)
        for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted(map(len, (left, right)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and component_ids[left_id] != component_ids[right_id]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                min_id, merged_id = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                component_ids = {
                    doc_id: min_id if old_id == merged_id else old_id
                    for doc_id, old_id in component_ids.items()
                }
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    ]


def pattern_spans(text: Text) -> list[tuple[str, int, int]]:
    """Find email, IP address, card number and phone number spans using unoptimized regexes."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(v - 9 * (v > 9) for v in luhn_terms) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
