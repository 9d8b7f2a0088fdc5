"""Deep-shallow suffix sorting within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders most suffixes by their first few bytes. Suffixes still tied at
the shallow depth limit share long prefixes that quicksort would scan repeatedly, so they are
sorted with a blind trie, which needs only one comparison per suffix.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from sitemart.llm.words import sliding_uint64_view, offsets_from_sizes, run_start_mask

SHALLOW_DEPTH = 70

# A sort key is up to seven text bytes plus their length, so that end-of-string sorts before NUL.
_KEY_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array (each entry's common prefix length with the previous)."""
    order, group_starts = _multikey_quicksort(suffixes, shallow_depth)
    for start, stop in pairwise([*group_starts, len(order)]):
        if stop - start > 1:
            order[start:stop] = _blind_trie_sort(suffixes, order[start:stop])
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = [
        common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
    ]
    return np.array(order, np.int64), lcp


def common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    left, right = left[:size], right[:size]
    if left == right:
        return size
    return size - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8


def _multikey_quicksort(
    suffixes: Sequence[bytes], max_depth: int
) -> tuple[list[int], list[int]]:
    """Sort by the first ``max_depth`` bytes and return the order and the start of each tie group.

    Each iteration three-way partitions all unsorted ranges at once, each around its own pivot. The
    middle partitions, whose keys equal the pivot, advance to the next key.
    """
    sizes = np.array([len(suffix) for suffix in suffixes], np.int64)
    starts = offsets_from_sizes(sizes)
    text = sliding_uint64_view(b"".join([*suffixes, bytes(8)]), ">")
    order = np.arange(len(sizes))
    depths = np.zeros(len(sizes), np.int64)
    is_range_start = order == 0
    unsorted = order.copy()
    rng = np.random.default_rng(0)
    while len(unsorted):
        suffix_ids = order[unsorted]
        bytes_read = np.minimum(depths[unsorted], sizes[suffix_ids])
        key_lengths = np.minimum(sizes[suffix_ids] - bytes_read, _KEY_BYTES)
        keys = text[starts[suffix_ids] + bytes_read] & _HIGH_BYTE_MASKS[
            key_lengths
        ] | key_lengths.astype(np.uint64)
        range_ids = np.cumsum(is_range_start[unsorted]) - 1
        range_offsets = offsets_from_sizes(np.bincount(range_ids))
        pivots = keys[rng.integers(range_offsets[:-1], range_offsets[1:])][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[unsorted], partition_ids = (
            suffix_ids[permutation],
            partition_ids[permutation],
        )
        is_range_start[unsorted] = run_start_mask(partition_ids)
        depths[unsorted] += _KEY_BYTES * (partition_ids % 3 == 1)
        unsorted = unsorted[
            (np.bincount(partition_ids)[partition_ids] > 1)
            & (depths[unsorted] < max_depth)
        ]
    return order.tolist(), np.flatnonzero(is_range_start).tolist()


def _blind_trie_sort(suffixes: Sequence[bytes], suffix_ids: list[int]) -> list[int]:
    """Sort ``suffix_ids`` using a trie that stores only the bytes at which the suffixes branch.

    An internal node is ``(depth, children by byte)`` and a leaf lists the IDs of equal suffixes.
    Following only the branching bytes leads to a suffix that has the longest common prefix with
    the one being inserted.
    """
    root: dict = {b"": suffix_ids[:1]}
    for suffix_id in suffix_ids[1:]:
        suffix, node = suffixes[suffix_id], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = suffixes[node[0]]
        if closest == suffix:
            node.append(suffix_id)
            continue
        branch_depth = common_prefix_length(suffix, closest)
        children, byte = root, b""
        while isinstance(node := children[byte], tuple) and node[0] < branch_depth:
            children, byte = node[1], suffix[node[0] : node[0] + 1]
        if isinstance(node, list) or node[0] > branch_depth:
            node = children[byte] = (
                branch_depth,
                {closest[branch_depth : branch_depth + 1]: node},
            )
        node[1][suffix[branch_depth : branch_depth + 1]] = [suffix_id]

    sorted_ids, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            sorted_ids += node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return sorted_ids
