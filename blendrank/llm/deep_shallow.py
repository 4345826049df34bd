"""Deep-shallow suffix sorting for the buckets within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Multikey
quicksort separates most suffixes within a few bytes. Those still tied share long prefixes, which quicksort would scan
repeatedly, so they are sorted with a blind trie instead. The trie inspects only the bits where suffixes branch, and
reads each suffix in full just once.

All groups advance in lockstep: Python loops over the steps, and each step is vectorized over suffixes with NumPy.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blendrank.llm.arrays import start_offsets

KEY_BYTES = 8
SHALLOW_BYTES = 32

# Quicksort keeps partitioning groups larger than this, because a trie inserts its suffixes sequentially.
MAX_TRIE_SUFFIXES = 64

_BYTES_PER_COMPARISON = 1 << 19


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, ordered by bucket and then by its first ``depth`` bytes.

    ``starts`` holds the suffix offsets into ``data``, grouped by bucket, and ``sizes`` holds the bucket sizes. Each
    suffix must have at least ``max(depth, KEY_BYTES)`` bytes. Tied suffixes share their minimum rank.
    """
    ranks, is_deep = _multikey_quicksort(data, starts, sizes, depth)
    deep_indices = np.flatnonzero(is_deep)
    deep_indices = deep_indices[np.argsort(ranks[deep_indices])]
    group_sizes = np.unique(ranks[deep_indices], return_counts=True)[1]
    ranks[deep_indices] += _BlindTries(
        data, starts[deep_indices], group_sizes, depth
    ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per suffix, the starting rank of its final group and whether that group still needs a trie sort."""
    key_view = np.ndarray(len(data) - KEY_BYTES + 1, ">u8", data, strides=(1,))
    rng = np.random.default_rng(0)
    ranks = np.empty(len(starts), np.int64)
    is_deep = np.zeros(len(starts), bool)
    active = np.arange(len(starts))
    base_ranks = start_offsets(sizes)
    matched = np.zeros(len(sizes), np.int64)
    while len(active):
        # Three-way partition each group on its next key. Only the partition equal to the pivot advances in depth.
        keys = key_view[
            starts[active] + np.repeat(np.minimum(matched, depth - KEY_BYTES), sizes)
        ].astype(np.uint64)
        pivots = np.repeat(
            keys[start_offsets(sizes) + (rng.random() * sizes).astype(np.int64)], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        active = active[np.argsort(partition_ids, kind="stable")]
        counts = np.bincount(partition_ids)
        nonempty_ids = np.flatnonzero(counts)
        group, side = np.divmod(nonempty_ids, 3)
        base_ranks = (base_ranks - start_offsets(sizes))[group] + start_offsets(
            counts[nonempty_ids]
        )
        sizes = counts[nonempty_ids]
        matched = matched[group] + KEY_BYTES * (side == 1)

        is_sorted = (sizes == 1) | (matched >= depth)
        done = is_sorted | ((matched >= SHALLOW_BYTES) & (sizes <= MAX_TRIE_SUFFIXES))
        suffix_done = np.repeat(done, sizes)
        ranks[active[suffix_done]] = np.repeat(base_ranks[done], sizes[done])
        is_deep[active[suffix_done]] = np.repeat(~is_sorted[done], sizes[done])
        active = active[~suffix_done]
        base_ranks = base_ranks[~done]
        sizes = sizes[~done]
        matched = matched[~done]
    return ranks, is_deep


class _BlindTries:
    """One binary trie per group, whose nodes store only the index of the bit they branch on.

    Inserting suffix i adds node i, whose children are stored in links 2i and 2i + 1. A link to the leaf for suffix i
    holds ``~i``. A group's first suffix adds no node, so its first link serves as the root.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        group_offsets = start_offsets(sizes)
        self._roots = np.repeat(2 * group_offsets, sizes)
        self._bits = np.zeros(len(starts), np.int64)
        self._links = np.repeat(~np.arange(len(starts)), 2)
        for i in range(1, sizes.max(initial=0)):
            group_offsets = group_offsets[sizes > i]
            sizes = sizes[sizes > i]
            self._insert(group_offsets + i)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the count of suffixes branching left where it branches right."""
        suffixes = np.arange(len(self._starts))
        ranks = np.zeros(len(suffixes), np.int64)
        for active, links in self._walk(
            suffixes, np.full(len(suffixes), 8 * self._depth)
        ):
            link_counts = np.bincount(links, minlength=links.max(initial=0) + 2)
            ranks[active] += (links & 1) * link_counts[links ^ 1]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix into each of several tries. A suffix identical to an existing leaf shares that leaf."""
        max_bits = np.full(len(suffixes), 8 * self._depth)
        # A blind descent reaches the leaf that has the longest common prefix with the suffix.
        leaves = ~self._links[self._descend(suffixes, max_bits)]
        bits = first_differing_bits(
            self._data, self._starts[suffixes], self._starts[leaves], self._depth
        )
        suffixes = suffixes[bits < max_bits]
        bits = bits[bits < max_bits]
        parent_links = self._descend(suffixes, bits)
        self._bits[suffixes] = bits
        self._links[2 * suffixes + 1 - self._bit(suffixes, bits)] = self._links[
            parent_links
        ]
        self._links[parent_links] = suffixes

    def _descend(self, suffixes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the last link each suffix follows in :meth:`_walk`."""
        last_links = self._roots[suffixes]
        for active, links in self._walk(suffixes, limits):
            last_links[active] = links
        return last_links

    def _walk(
        self, suffixes: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tries level by level, yielding the indices of the active suffixes and the links they follow.

        A suffix stops at a leaf, or at a node that branches at or beyond its bit limit.
        """
        active = np.arange(len(suffixes))
        links = self._roots[suffixes]
        while len(active):
            nodes = self._links[links]
            can_descend = (nodes >= 0) & (self._bits[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links = 2 * nodes + self._bit(suffixes[active], self._bits[nodes])
            yield active, links

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1


def first_differing_bits(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the index of the first differing bit for each pair of suffixes, or ``8 * depth`` if there is none."""
    prefixes = sliding_window_view(data, depth)
    bits = np.empty(len(left_starts), np.int64)
    batch_size = max(1, _BYTES_PER_COMPARISON // depth)
    for offset in range(0, len(left_starts), batch_size):
        batch = slice(offset, offset + batch_size)
        diffs = prefixes[left_starts[batch]] ^ prefixes[right_starts[batch]]
        byte_idx = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(byte_idx)), byte_idx]
        bits[batch] = np.where(
            first_diff, 8 * byte_idx + 8 - np.frexp(first_diff)[1], 8 * depth
        )
    return bits
