"""Pigeonhole signatures for shingle sets, based on Deng et al., "An Efficient Partition Based
Method for Exact Set Similarity Joins" (2015).

Two similar sets differ in only a few shingles. If the shingle universe is hash-partitioned into
more segments than that, the sets must match exactly on at least one segment. The segment count
depends on the size band of the smaller set, so each set is partitioned for its own (home) band
and, if it could have matches there, for the next lower (guest) band.

A signature is the sum of a segment's shingle hashes plus a tag for its band and segment number.
Subtracting one shingle's hash therefore gives a signature in the one-deletion neighbourhood.
"""

from collections.abc import Sequence

import numpy as np

from sitemart.llm.words import (
    NON_SPACE,
    Words,
    hash_windows,
    mix64,
    offsets_from_sizes,
    run_start_mask,
)

SKETCH_WORDS = 16
DEEP_SEGMENT_INTERVAL = 8
"""Only every Nth ("deep") segment gets a deletion neighbourhood, as it costs an entry per shingle."""

_SPARE_SEGMENT_INTERVAL = 7
_MAX_SET_SIZE = 1 << 31


class SimilarityConfig:
    """Shingle width (``shingle_words``) and minimum Jaccard similarity (``percent``) for a match."""

    def __init__(self, shingle_words: int, percent: int) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        lower_bounds = [0, 1]
        while lower_bounds[-1] <= _MAX_SET_SIZE:
            lower_bounds.append(
                max(lower_bounds[-1] * 100 // percent, lower_bounds[-1] * 3 // 2) + 1
            )
        self._floors = np.array(lower_bounds)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. Text shorter than a shingle yields one, or none if blank."""
        words = text.lower().split()
        width = min(len(words), self.shingle_words)
        return set(zip(*(words[shift:] for shift in range(width))))

    def hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words([text.lower() for text in texts], NON_SPACE)
        hashes, width = words.hashes(), self.shingle_words
        window_hashes = hash_windows(hashes, width)
        shingle_sets = []
        for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
            if count >= width:
                sorted_hashes = np.sort(
                    window_hashes[start : start + count - width + 1]
                )
                shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
            else:
                shingle_sets.append(
                    hash_windows(hashes[start : start + count], max(count, 1))
                )
        return shingle_sets

    def max_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles by which a set of each size can differ from a match."""
        return (100 - self.percent) * sizes // self.percent

    def placement(self, sizes: np.ndarray, guest: bool) -> tuple[np.ndarray, ...]:
        """Return each set's band, segment count, and maximum allowed differences in that band.

        A set that cannot have a match in the band gets zero segments.
        """
        home_bands = np.searchsorted(self._floors, sizes, "right") - 1
        bands = np.maximum(home_bands - guest, 0)
        max_sizes = self._floors[bands + 1] - 1
        min_segments = self.max_differences(max_sizes) + 1
        is_eligible = (sizes > 0) & (100 * max_sizes >= self.percent * sizes)
        segment_counts = (
            min_segments + min_segments // _SPARE_SEGMENT_INTERVAL + 1
        ) * is_eligible
        if guest:
            return (
                bands,
                segment_counts,
                (100 - self.percent) * (sizes + max_sizes) // (100 + self.percent),
            )
        return bands, segment_counts, self.max_differences(sizes)


class Segments:
    """Segments of a batch of hashed shingle sets, for either their home or guest bands.

    Segment ``i`` has index ``numbers[i]`` within set ``owners[i]``, contains ``fills[i]`` shingles
    and has signature ``signatures[i]``. Set ``s`` has ``counts[s]`` segments, and differs from any
    match in that band by at most ``allowances[s]`` shingles.
    """

    def __init__(
        self, similarity: SimilarityConfig, shingle_sets: list[np.ndarray], guest: bool
    ) -> None:
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        bands, self.counts, self.allowances = similarity.placement(sizes, guest)
        offsets, sizes = offsets_from_sizes(self.counts), sizes * (self.counts > 0)
        self.owners = np.repeat(np.arange(len(shingle_sets)), self.counts)
        self.numbers = np.arange(offsets[-1]) - offsets[self.owners]
        eligible_sets = (shingles[:size] for shingles, size in zip(shingle_sets, sizes))
        self._shingles = np.concatenate([np.zeros(0, np.uint64), *eligible_sets])
        # The sets are sorted, so scaling the top bits keeps each segment's shingles contiguous.
        segment_numbers = (self._shingles >> 34).view(np.int64) * np.repeat(
            self.counts, sizes
        ) >> 30
        self._places = np.repeat(offsets[:-1], sizes) + segment_numbers
        self.fills = np.bincount(self._places, minlength=offsets[-1])
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self._shingles)]
        )
        tags = mix64(bands[self.owners] << 40 | self.numbers)
        self.signatures = (
            np.diff(prefix_sums[offsets_from_sizes(self.fills)]) + tags
        ).view(np.int64)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and one-deletion signature for each shingle in a deep segment."""
        is_deep = self.numbers[self._places] % DEEP_SEGMENT_INTERVAL == 0
        segment_indices = self._places[is_deep]
        return segment_indices, self.signatures[segment_indices] - self._shingles[
            is_deep
        ].view(np.int64)

    def filled_counts(self) -> np.ndarray:
        """Return the number of non-empty segments in each set."""
        return np.bincount(self.owners[self.fills > 0], minlength=len(self.counts))

    def spare_probes(self) -> np.ndarray:
        """Return the number of probes each set can skip without missing a match.

        Every segment provides one probe for identical subsets, and a deep segment provides a second
        for subsets that differ by one shingle. Each failed probe implies one more difference, so
        any ``allowance + 1`` probes find every match.
        """
        return (
            self.counts + -(-self.counts // DEEP_SEGMENT_INTERVAL) - self.allowances - 1
        )


def sketch(shingle_hashes: np.ndarray) -> np.ndarray:
    """Return a set's parity bitmap. Hamming distance is a lower bound on the differing shingles."""
    num_bits = 64 * SKETCH_WORDS
    counts = np.bincount((shingle_hashes % num_bits).view(np.int64), minlength=num_bits)
    return np.packbits(counts & 1).view(np.int64)
