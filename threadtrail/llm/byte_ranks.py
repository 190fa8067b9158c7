"""A byte-level BPE vocabulary and the merge algorithms that encode individual pieces (pre-tokens)."""

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtrail.llm.arrays import (
    as_lists,
    concat_bytes,
    apply_conditionally,
    lengths_of,
    row_indices,
)
from threadtrail.llm.piece_cache import PieceCache

# The vectorized merge is quadratic in piece length, so longer pieces use a heap.
SHORT_PIECE_BYTES = 64
_NO_RANK = (1 << 31) - 1


def _build_merge_table(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted mergeable id pairs, each packed into an int64, and the merged tokens' ranks."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    merges[np.iinfo(np.int64).max] = _NO_RANK
    pairs = sorted(merges)
    return np.array(pairs), np.array([merges[pair] for pair in pairs])


class ByteRanks:
    """A vocabulary of ranked tokens. A token's rank is its id, and the lowest rank is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._merges = _build_merge_table(ranks)

    @classmethod
    def from_file(cls, path: str) -> "ByteRanks":
        """Read a ``.tiktoken`` file, in which each line has a base64 token, a space and its rank."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encoder(self) -> PieceCache:
        """Return a callable that encodes pieces to ids. Pieces already in the vocabulary skip merging."""
        ids = as_lists(
            np.fromiter(self._ranks.values(), np.int32),
            np.ones(len(self._ranks), np.int32),
        )
        return PieceCache(self._merge, pa.array(list(self._ranks), pa.binary()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to its concatenated token bytes. An unknown id raises `IndexError`."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError(
                f"no token has the id {ids.flatten().filter(tokens.is_null())[0]}"
            )
        return pc.binary_join(as_lists(tokens, lengths_of(ids)), b"")

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        def merge_long(long_pieces: pa.Array) -> pa.ListArray:
            return pa.array(
                map(self._merge_by_heap, long_pieces.to_pylist()), pa.list_(pa.int32())
            )

        return apply_conditionally(
            pieces,
            lengths_of(pieces) <= SHORT_PIECE_BYTES,
            self._merge_side_by_side,
            merge_long,
        )

    def _pair_ranks(
        self, ids: np.ndarray, piece_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each token at `positions` with the next token in the same piece."""
        pairs, ranks = self._merges
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        keys = pa.array(ids[positions] << 32 | ids[next_pos]).dictionary_encode()
        unique_keys = keys.dictionary.to_numpy()
        table_idx = np.searchsorted(pairs, unique_keys)
        pair_ranks = np.where(
            pairs[table_idx] == unique_keys, ranks[table_idx], _NO_RANK
        )[keys.indices.to_numpy()]
        return np.where(
            (piece_idx[positions] == piece_idx[next_pos]) & (next_pos > positions),
            pair_ranks,
            _NO_RANK,
        )

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        """Run vectorized BPE, applying one merge per piece per iteration until each piece is finished."""
        byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        ids = byte_ids[concat_bytes(pieces)]
        piece_idx = row_indices(lengths_of(pieces))
        ranks = self._pair_ranks(ids, piece_idx, np.arange(len(ids)))
        finished = [(ids[:0], piece_idx[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(piece_idx, prepend=-1))
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_merges >> 32 < _NO_RANK
            positions = best_merges[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append((ids[~is_active], piece_idx[~is_active]))

            ids[positions], is_active[positions + 1] = ranks[positions], False
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            piece_idx = piece_idx[active_idx]
            ranks = ranks[active_idx]
            positions = np.searchsorted(active_idx, positions)
            changed = np.concatenate([np.maximum(positions - 1, 0), positions])
            ranks[changed] = self._pair_ranks(ids, piece_idx, changed)

        ids, piece_idx = map(np.concatenate, zip(*finished))
        ordered_ids = ids[np.argsort(piece_idx, kind="stable")].astype(np.int32)
        return as_lists(ordered_ids, np.bincount(piece_idx, minlength=len(pieces)))

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        candidates = []

        def push_candidate(boundary: int) -> None:
            if boundary in starts and boundary in ends:
                rank = self._ranks.get(piece[starts[boundary] : ends[boundary]])
                if rank is not None:
                    heapq.heappush(
                        candidates, (rank, starts[boundary], boundary, ends[boundary])
                    )

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while candidates:
            _, start, boundary, end = heapq.heappop(candidates)
            if ends.get(start) == boundary and ends.get(boundary) == end:
                del starts[boundary], ends[boundary]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in ends.items()]
