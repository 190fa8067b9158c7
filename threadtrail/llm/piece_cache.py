"""Cache token ids so that each distinct piece of text is encoded only once per task."""

from collections.abc import Callable

import pyarrow as pa

MAX_PIECES = 1 << 19


class PieceCache:
    """A cache of `encode` results for byte strings, optionally seeded with `pieces` and their `ids`.

    Once full, it keeps its existing entries and adds no more, since frequent pieces tend to appear early.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        pieces: pa.Array | None = None,
        ids: pa.ListArray | None = None,
    ):
        self._encode = encode
        self._pieces = pa.array([], pa.binary()) if pieces is None else pieces
        self._ids = pa.array([], pa.list_(pa.int32())) if ids is None else ids
        self._capacity = len(self._pieces) + MAX_PIECES

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, encoding only cache misses."""
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        ids = self._ids
        if len(dict_array.dictionary) > n_cached:
            ids = pa.concat_arrays(
                [ids, self._encode(dict_array.dictionary[n_cached:])]
            )
        self._pieces, self._ids = (
            dict_array.dictionary[: self._capacity],
            ids[: self._capacity],
        )
        return ids.take(dict_array.indices[n_cached:])
