"""The lower levels of the Gray-order index, which a task builds over bounded pages of fingerprints.

Neighbours in Gray order share many bits. A node stores the bits common to all fingerprints in its
subtree as a pattern and a mask. Two nodes are compared only on the bits their ancestors did not
compare, so the Hamming distance accumulates during traversal, and a node pair that exceeds the maximum
is pruned with its subtrees (Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", 2015). Pairs already within one connected component are pruned too.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from threadtrail.llm.arrays import offsets, row_indices, concat_ranges

FAN_OUT = 4
PAIRS_PER_STEP = 1 << 13
# Number of following fingerprints that each one is compared with before the tree traversal.
N_NEIGHBOURS = 16
_MIXED = -1


class Level(NamedTuple):
    pattern: np.ndarray
    mask: np.ndarray
    # Start offset of each node's children in the level below, followed by the final end offset.
    children: np.ndarray | None


class Pairs(NamedTuple):
    """Node pairs, with a mask of the bits compared so far and the Hamming distance over those bits."""

    left: np.ndarray
    right: np.ndarray
    compared: np.ndarray
    differences: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Pairs":
        return Pairs(*(column[indices] for column in self))


class GrayForest:
    """An index with one tree per page. `fingerprints` holds the concatenated pages, each in Gray order."""

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray):
        self._levels = [Level(fingerprints, ~np.zeros_like(fingerprints), None)]
        and_bits = or_bits = fingerprints
        sizes = page_sizes
        while sizes.max() > 1:
            n_parents = -(-sizes // FAN_OUT)
            starts = offsets(sizes)[row_indices(n_parents)] + FAN_OUT * concat_ranges(
                0, n_parents
            )
            children = np.append(starts, len(and_bits))
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            self._levels.append(Level(and_bits, ~(and_bits ^ or_bits), children))
            sizes = n_parents
        self._groups: list[np.ndarray] = []

    def skip_within(self, groups: np.ndarray) -> None:
        """Label nodes with the ids in `groups`, so traversal skips pairs that lie entirely in one group."""
        self._groups, min_group, max_group = [groups], groups, groups
        for level in self._levels[1:]:
            min_group = np.minimum.reduceat(min_group, level.children[:-1])
            max_group = np.maximum.reduceat(max_group, level.children[:-1])
            self._groups.append(np.where(min_group == max_group, min_group, _MIXED))

    def close_pairs(
        self, left_pages: np.ndarray, right_pages: np.ndarray, max_distance: int
    ) -> Iterator[Pairs]:
        """Yield bounded batches of index pairs for fingerprints within `max_distance` in the paired pages.

        A page may be paired with itself or with a later one.
        """
        zeros = np.zeros(len(left_pages), np.uint64)
        roots = Pairs(left_pages, right_pages, zeros, zeros.astype(np.uint8))
        stack = [
            (len(self._levels) - 1, self._within(self._levels[-1], roots, max_distance))
        ]
        while stack:
            height, pairs = stack.pop()
            if height == 0:
                yield pairs
            elif len(pairs.left) > PAIRS_PER_STEP:
                stack.append((height, pairs.take(slice(PAIRS_PER_STEP, None))))
                stack.append((height, pairs.take(slice(PAIRS_PER_STEP))))
            elif len(pairs.left):
                child_pairs = self._children(
                    self._levels[height], self._unlinked(height, pairs)
                )
                stack.append(
                    (
                        height - 1,
                        self._within(
                            self._levels[height - 1], child_pairs, max_distance
                        ),
                    )
                )

    def _unlinked(self, height: int, pairs: Pairs) -> Pairs:
        if not self._groups:
            return pairs
        left = self._groups[height][pairs.left]
        right = self._groups[height][pairs.right]
        return pairs.take(np.flatnonzero((left != right) | (left == _MIXED)))

    @staticmethod
    def _within(level: Level, pairs: Pairs, max_distance: int) -> Pairs:
        shared_mask = level.mask[pairs.left] & level.mask[pairs.right]
        diff_bits = level.pattern[pairs.left] ^ level.pattern[pairs.right]
        distances = pairs.differences + np.bitwise_count(
            diff_bits & shared_mask & ~pairs.compared
        )
        match_idx = np.flatnonzero(distances <= max_distance)
        return Pairs(pairs.left, pairs.right, shared_mask, distances).take(match_idx)

    @staticmethod
    def _children(level: Level, pairs: Pairs) -> Pairs:
        left_offset, right_offset = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = level.children[pairs.left, None] + left_offset
        right = level.children[pairs.right, None] + right_offset
        is_valid = (left < level.children[pairs.left + 1, None]) & (left <= right)
        is_valid &= right < level.children[pairs.right + 1, None]
        parents = np.nonzero(is_valid)[0]
        return Pairs(
            left[is_valid],
            right[is_valid],
            pairs.compared[parents],
            pairs.differences[parents],
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). `roots` maps each element to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_spanning_edges(
    fingerprints: np.ndarray,
    page_sizes: np.ndarray,
    left_pages: np.ndarray,
    right_pages: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, connecting all pairs within `max_distance` in the paired pages.

    Neighbours in Gray order are connected first, which lets the traversal skip most nodes of a dense cluster.
    """
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    codes = fingerprints.view(np.uint64)
    roots = np.arange(len(distinct))
    for gap in range(1, N_NEIGHBOURS + 1):
        match_idx = np.flatnonzero(
            np.bitwise_count(codes[gap:] ^ codes[:-gap]) <= max_distance
        )
        roots = _union_sets(roots, inverse[match_idx], inverse[match_idx + gap])

    forest, n_found = GrayForest(codes, page_sizes), 0
    forest.skip_within(roots[inverse])
    for pairs in forest.close_pairs(left_pages, right_pages, max_distance):
        roots = _union_sets(roots, inverse[pairs.left], inverse[pairs.right])
        n_found += len(pairs.left)
        # Relabelling requires a full pass over the nodes, so only do it periodically.
        if n_found * FAN_OUT > len(codes):
            forest.skip_within(roots[inverse])
            n_found = 0
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return distinct[roots[non_roots]], distinct[non_roots]
