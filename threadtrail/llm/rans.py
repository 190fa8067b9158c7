"""Static range asymmetric numeral system (rANS) coding of blocks of token ids.

All blocks share one frequency table and are otherwise independent. Within a block, ids are assigned
round-robin to `LANES` coders that interleave their output in one stream (Giesen, "Interleaved entropy
coders", 2014). Coding is vectorized across blocks, advancing all their lanes one step at a time.

Block layout (little-endian):

- the id count and the CRC-32 of the ids as 32-bit integers (32 bits each);
- a checkpoint holding each lane's initial decoder state (64 bits each);
- 32-bit words, in the order the lanes consume them.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from threadtrail.llm.arrays import offsets, concat_ranges

LANES = 4
HEADER = np.dtype([("n_ids", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)])
MAX_BLOCK_IDS = 4096
# Between steps, each lane's state is in [STATE_LOWER_BOUND, STATE_LOWER_BOUND * 2 ** 32).
STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies that sum to a power of two. Nonzero counts stay nonzero."""
    counts = counts if counts.any() else np.ones_like(counts)
    is_present = counts > 0
    total = 1 << max(16, len(counts).bit_length() + 4)
    frequencies = is_present + (
        counts / counts.sum() * (total - is_present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def _checksums(ids: np.ndarray, lengths: np.ndarray) -> list[int]:
    return [
        zlib.crc32(block)
        for block in np.split(ids.astype("<u4"), offsets(lengths)[1:-1])
    ]


class _Schedule:
    """Pads blocks to whole steps and orders them longest first, so active blocks always form a prefix."""

    def __init__(self, lengths: np.ndarray):
        n_steps = -(-lengths // LANES)
        self.bounds = offsets(n_steps)
        self.shape = (self.bounds[-1], LANES)
        self.is_id = np.ones(self.bounds[-1] * LANES, bool)
        self.is_id[
            concat_ranges(self.bounds[:-1] * LANES + lengths, n_steps * LANES - lengths)
        ] = False
        self.order = np.argsort(-n_steps, kind="stable")
        self._n_running = np.searchsorted(
            -n_steps[self.order], -np.arange(n_steps.max())
        )

    def steps(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """For each step, yield the active blocks' row indices into the padded id array."""
        first_rows = self.bounds[self.order]
        step_indices = range(len(self._n_running))
        for step in reversed(step_indices) if backwards else step_indices:
            yield first_rows[: self._n_running[step]] + step


class FrequencyTable:
    """Token id frequencies for rANS encoding and decoding. They must sum to a power of two."""

    def __init__(self, frequencies: Sequence[int]):
        total = int(np.sum(frequencies))
        if total.bit_count() != 1 or total > STATE_LOWER_BOUND:
            raise ValueError(
                "the frequencies must add up to a power of two, at most 2 ** 31"
            )
        self._bits = total.bit_length() - 1
        # An extra id pads the last step of a block. It has probability 1, so it leaves the state unchanged.
        self._padding = len(frequencies)
        self._frequency = np.append(frequencies, total).astype(np.uint64)
        self._start = np.append(offsets(frequencies)[:-1], 0).astype(np.uint64)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(self._padding, dtype=np.min_scalar_type(self._padding))
        return np.repeat(ids, self._frequency[:-1].astype(np.int64))

    def encode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Split `ids` into one or more consecutive runs of the given lengths and encode each as a block."""
        if (
            lengths.max() > MAX_BLOCK_IDS
            or not (self._frequency[:-1] > 0).take(ids).all()
        ):
            raise ValueError(
                f"a block holds up to {MAX_BLOCK_IDS} ids, which need a frequency"
            )
        schedule = _Schedule(lengths)
        padded = np.full(schedule.shape, self._padding, np.int32)
        padded.ravel()[schedule.is_id] = ids
        words = np.zeros(schedule.shape, "<u4")
        is_emitted = np.zeros(schedule.shape, bool)
        states = np.full((len(lengths), LANES), STATE_LOWER_BOUND, np.uint64)
        for rows in schedule.steps(backwards=True):
            state = states[: len(rows)]
            symbols = padded.take(rows, axis=0).astype(np.intp)
            frequency = self._frequency.take(symbols)
            needs_renorm = state >= frequency << (63 - self._bits)
            words[rows], is_emitted[rows] = state, needs_renorm
            quotient, remainder = np.divmod(
                state >> needs_renorm * np.uint64(32), frequency
            )
            state[:] = (quotient << self._bits) + remainder + self._start.take(symbols)

        headers = np.zeros(len(lengths), HEADER)
        headers["n_ids"], headers["crc32"] = lengths, _checksums(ids, lengths)
        headers["states"][schedule.order] = states
        emitted = np.flatnonzero(is_emitted)
        streams = np.split(
            words.take(emitted), np.searchsorted(emitted, schedule.bounds[1:-1] * LANES)
        )
        return [
            header.tobytes() + stream.tobytes()
            for header, stream in zip(headers, streams)
        ]

    def decode(self, blocks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Decode one or more blocks, verify their checksums, and return the ids and per-block lengths."""
        sizes = np.array([len(block) for block in blocks])
        if (sizes < HEADER.itemsize).any() or (sizes % 4).any():
            raise CorruptBlockError("a block is cut short")
        headers = np.frombuffer(
            b"".join(block[: HEADER.itemsize] for block in blocks), HEADER
        )
        lengths = headers["n_ids"].astype(np.int64)
        if lengths.max() > MAX_BLOCK_IDS:
            raise CorruptBlockError("a block claims more ids than it can hold")

        schedule = _Schedule(lengths)
        words = np.frombuffer(b"".join(blocks), "<u4")
        cursors = ((offsets(sizes)[:-1] + HEADER.itemsize) // 4)[schedule.order]
        states = headers["states"][schedule.order]
        padded = np.zeros(schedule.shape, np.int32)
        for rows in schedule.steps():
            state = states[: len(rows)].ravel()
            slots = state & ((1 << self._bits) - 1)
            symbols = self._id_of_slot.take(slots.view(np.int64)).astype(np.intp)
            padded[rows] = symbols.reshape(-1, LANES)
            state >>= self._bits
            state *= self._frequency.take(symbols)
            state += slots - self._start.take(symbols)

            # Renormalize: lanes below the lower bound read their block's next words in lane order.
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            block = renorm_lanes // LANES
            n_read = np.bincount(block, minlength=len(rows))
            cursors[: len(rows)] += n_read
            positions = (cursors[: len(rows)] - n_read.cumsum()).take(
                block
            ) + np.arange(len(renorm_lanes))
            state[renorm_lanes] = state.take(renorm_lanes) << 32 | words.take(
                positions, mode="clip"
            )

        ids = padded.ravel()[schedule.is_id]
        if _checksums(ids, lengths) != headers["crc32"].tolist():
            raise CorruptBlockError("a block fails its checksum")
        return ids, lengths
