"""Multi-index hashing over one bounded shard of binary codes.

Each 16-bit segment has a lookup table mapping its values to the codes that contain them. A search probes
the tables round-robin, increasing the Hamming radius by one each round. After s steps, an unvisited code
differs from the query by more than the searched radius in every segment, and so by at least s bits
overall. A query terminates once its k-th best verified distance is less than s (Norouzi, Punjani and
Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014).
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from threadtrail.llm.arrays import bounded_slices, offsets, concat_ranges

SEGMENT_BITS = 16
PROBES_PER_STEP = 1 << 20
CANDIDATES_PER_STEP = 1 << 20
_UNFILLED = np.iinfo(np.int64).max


class MultiIndex:
    """An index of `codes`, a matrix of 16-bit segments. `n_verified` counts the distances computed."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._sizes = [
            np.bincount(segment, minlength=1 << SEGMENT_BITS) for segment in codes.T
        ]
        self._starts = [offsets(sizes) for sizes in self._sizes]
        values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
        self._flips = [
            values[np.bitwise_count(values) == radius]
            for radius in range(SEGMENT_BITS + 1)
        ]
        self.n_verified = 0

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's `k` nearest codes, breaking ties by row order."""
        # Pack distance and row index into one integer so that results sort by distance, then by row.
        top_k = np.full((len(queries), min(k, len(self._codes))), _UNFILLED)
        for step in count():
            pending_ids = np.flatnonzero(top_k[:, -1] >> 32 >= step)
            if not len(pending_ids):
                return top_k & 0xFFFFFFFF, top_k >> 32
            radius, segment = divmod(step, self._codes.shape[1])
            for query_ids, rows in self._candidates(
                queries, pending_ids, segment, radius
            ):
                distances = np.bitwise_count(queries[query_ids] ^ self._codes[rows])
                self.n_verified += len(rows)
                # To avoid duplicates, accept a code only in the first step that finds it.
                is_new = distances.argmin(axis=1) == segment
                results = distances.sum(axis=1, dtype=np.int64) << 32 | rows
                is_better = is_new & (results < top_k[query_ids, -1])
                _merge(top_k, query_ids[is_better], results[is_better])

    def _candidates(
        self, queries: np.ndarray, query_ids: np.ndarray, segment: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) index pairs at Hamming distance `radius` in `segment`."""
        flip_masks = self._flips[radius]
        for query_batch in bounded_slices(
            np.full(len(query_ids), len(flip_masks)), PROBES_PER_STEP
        ):
            probes = (
                queries[query_ids[query_batch], segment, None] ^ flip_masks
            ).ravel()
            hits = np.flatnonzero(self._sizes[segment][probes])
            hit_query_ids = query_ids[query_batch][hits // len(flip_masks)]
            buckets = probes[hits]
            starts = self._starts[segment][buckets]
            sizes = self._sizes[segment][buckets]
            for hit_batch in bounded_slices(sizes, CANDIDATES_PER_STEP):
                rows = self._rows[segment][
                    concat_ranges(starts[hit_batch], sizes[hit_batch])
                ]
                yield np.repeat(hit_query_ids[hit_batch], sizes[hit_batch]), rows


def _merge(top_k: np.ndarray, query_ids: np.ndarray, results: np.ndarray) -> None:
    """Merge new results into each query's sorted row of `top_k`, in place."""
    updated_ids = np.unique(query_ids)
    k = top_k.shape[1]
    query_ids = np.concatenate([np.repeat(updated_ids, k), query_ids])
    results = np.concatenate([top_k[updated_ids].ravel(), results])
    order = np.lexsort((results, query_ids))
    top_k[updated_ids] = results[order][
        np.searchsorted(query_ids[order], updated_ids)[:, None] + np.arange(k)
    ]
