"""A hierarchical index for Hamming search over fingerprints in Gray code order (based on Tang et al., 2015).

Adjacent fingerprints in Gray code order share many bits. The tree is built bottom-up by grouping adjacent nodes and
factoring their common bits into a parent, so each bit of a fingerprint is stored once on its root-to-leaf path. A
search accumulates the Hamming distance along the path and prunes a subtree as soon as it exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from upswell.llm.batches import concat_ranges, slice_by_size

_FANOUT = 4
_VISIT_BATCH_SIZE = 1 << 19


class _Level(NamedTuple):
    """One tree level: each parent's child range, and each node's bit pattern, mask and last leaf index."""

    first_child: np.ndarray
    children: np.ndarray
    pattern: np.ndarray
    mask: np.ndarray
    last_leaf: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index with one tree per cell. ``codes`` concatenates the cells' unsigned codes, with counts in ``sizes``."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._cell = cell = np.repeat(np.arange(len(sizes)), sizes)
        self.codes = pattern = codes[np.lexsort((gray_rank(codes), cell))]
        self._levels: list[_Level] = []
        shared_mask = ~np.zeros_like(codes)
        last_leaf = np.arange(len(codes))
        while len(cell) > len(sizes):
            first_child = np.flatnonzero(
                (np.arange(len(cell)) - np.searchsorted(cell, cell)) % _FANOUT == 0
            )
            fanout = np.diff(first_child, append=len(cell))
            match_mask = shared_mask & ~(pattern ^ pattern[first_child].repeat(fanout))
            parent_mask = np.bitwise_and.reduceat(match_mask, first_child)
            self._levels.insert(
                0,
                _Level(
                    first_child,
                    fanout,
                    pattern,
                    shared_mask & ~parent_mask.repeat(fanout),
                    last_leaf,
                ),
            )
            cell = cell[first_child]
            pattern = pattern[first_child]
            shared_mask = parent_mask
            last_leaf = last_leaf[first_child + fanout - 1]

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-cell pair within ``max_distance`` once, as indexes into ``codes``, in bounded batches."""
        for batch in slice_by_size(self._sizes[self._cell], _VISIT_BATCH_SIZE):
            query = np.arange(batch.start, batch.stop)
            node = self._cell[batch]
            distance = np.zeros(len(query), np.uint8)
            for level in self._levels:
                fanout = level.children[node]
                query = query.repeat(fanout)
                distance = distance.repeat(fanout)
                node = concat_ranges(level.first_child[node], fanout)
                distance += np.bitwise_count(
                    (self.codes[query] ^ level.pattern[node]) & level.mask[node]
                )
                is_candidate = (distance <= max_distance) & (
                    level.last_leaf[node] > query
                )
                query = query[is_candidate]
                distance = distance[is_candidate]
                node = node[is_candidate]
            if self._levels:
                yield query, node

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair each non-root code with its union-find root, giving a forest with the same components as ``links``."""
        root = np.arange(len(self.codes))
        for left, right in self.links(max_distance):
            while (is_disjoint := root[left] != root[right]).any():
                left = root[left[is_disjoint]]
                right = root[right[is_disjoint]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while ((next_root := root[root]) != root).any():
                    root = next_root
        non_roots = np.flatnonzero(root != np.arange(len(root)))
        return self.codes[non_roots], self.codes[root[non_roots]]
