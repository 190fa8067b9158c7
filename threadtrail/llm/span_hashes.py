"""Vectorized XXH64 hashing of spans in a buffer, avoiding a Python object per span."""

import numpy as np
import xxhash

# Short spans are batched by length and vectorized. Longer spans justify one xxhash call each.
MAX_SHORT_BYTES = 96
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _round(lane: np.ndarray, state: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(lane * _P2 + state, 31) * _P1


def _hash_fixed_length(
    padded: bytes, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    n_lanes, n_striped = length // 8, length // 32 * 4
    width = 8 * (n_lanes + 1)
    windows = np.ndarray(len(padded) - width + 1, f"V{width}", padded, strides=1)
    lanes = windows[starts].view("<u8").reshape(len(starts), -1).T
    if n_striped:
        states = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
        for i in range(n_striped):
            states[i % 4] = _round(lanes[i], states[i % 4])
        hashes = sum(map(_rotate_left, states, (1, 7, 12, 18)))
        for state in states:
            hashes = (hashes ^ _round(state)) * _P1 + _P4
        hashes += length
    else:
        hashes = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)

    for lane in lanes[n_striped:n_lanes]:
        hashes = _rotate_left(hashes ^ _round(lane), 27) * _P1 + _P4
    tail = lanes[n_lanes]
    if length & 4:
        hashes = _rotate_left(hashes ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail = tail >> 32
    for _ in range(length & 3):
        hashes = _rotate_left(hashes ^ (tail & 0xFF) * _P5, 11) * _P1
        tail = tail >> 8
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def span_hashes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each span of `data`."""
    hashes = np.empty(len(starts), "<u8")
    padded = data + bytes(8)
    length_buckets = np.minimum(lengths, MAX_SHORT_BYTES + 1).astype(np.uint8)
    bounds = np.cumsum(np.bincount(length_buckets, minlength=MAX_SHORT_BYTES + 2))
    *short_spans_by_length, long_spans = np.split(
        np.argsort(length_buckets, kind="stable"), bounds[:-1]
    )
    for length, spans in enumerate(short_spans_by_length):
        if len(spans):
            hashes[spans] = _hash_fixed_length(padded, starts[spans], length, seed)
    extents = zip(starts[long_spans].tolist(), lengths[long_spans].tolist())
    hashes[long_spans] = np.fromiter(
        (xxhash.xxh64_intdigest(data[pos : pos + n], seed) for pos, n in extents), "<u8"
    )
    return hashes
