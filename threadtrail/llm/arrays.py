"""Helpers for Arrow text batches in Spark tasks and for ragged arrays (flat values plus row lengths)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Transforms use many times their input size in memory, so batches are split into slices of about this size.
SLICE_BYTES = 4 << 20
BATCH_BYTES = 7 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrowTransform = Callable[[pa.Array], pa.Array]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    row_offsets = offsets(lengths)
    return np.arange(row_offsets[-1]) + np.repeat(starts - row_offsets[:-1], lengths)


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_of(rows: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    )
    return length_fn(rows).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of `strings`, which must not contain nulls."""
    strings = strings.cast(pa.binary())
    _, row_offsets, data = strings.buffers()
    row_offsets = np.frombuffer(
        row_offsets, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data or b"", np.uint8)[row_offsets[0] : row_offsets[-1]]


def as_binary(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """View the buffer of `values` as a binary array split at `row_offsets` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer((row_offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return as_lists(
        lists.flatten(), np.diff(offsets(lengths_of(lists))[offsets(counts)])
    )


def apply_conditionally(
    rows: pa.Array, mask: np.ndarray, if_true: ArrowTransform, if_false: ArrowTransform
) -> pa.Array:
    """Apply `if_true` to the rows selected by `mask` and `if_false` to the rest, preserving row order."""
    results = [if_true(rows.filter(mask)), if_false(rows.filter(~mask))]
    indices = np.where(mask, np.cumsum(mask), len(results[0]) + np.cumsum(~mask)) - 1
    return pa.concat_arrays(results).take(indices)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized row gets its own slice."""
    row_offsets, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(row_offsets, row_offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size unless the user has already configured it.

    Several copies of each batch are held outside the executor heap, where memory is most constrained.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _with_memory_release(results: Iterator) -> Iterator:
    """Yield `results`, then release unused Arrow memory so a reused worker doesn't retain its peak allocation."""
    yield from results
    pa.default_memory_pool().release_unused()


def _transform_batches(
    batches: Iterator, transform_factory: Callable[[], Callable], size_fn: Callable
) -> Iterator:
    transform = None
    for batch in batches:
        transform = transform or transform_factory()
        for row_slice in bounded_slices(size_fn(batch), SLICE_BYTES):
            yield transform(batch[row_slice])


def map_column_slices(
    column: Column,
    result_type: str,
    transform_factory: Callable[[], ArrowTransform],
    size_fn: Callable[[pa.Array], np.ndarray] = lengths_of,
) -> Column:
    """Apply an Arrow transform, created once per task, to size-limited slices of a string or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_release(
            _transform_batches(batches, transform_factory, size_fn)
        )

    _limit_arrow_batch_size()
    return F.arrow_udf(apply, result_type)(column)


def map_slices(
    rows: DataFrame,
    schema: str,
    transform_factory: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
) -> DataFrame:
    """Like `map_column_slices`, but map rows with a ``text`` column to any number of output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_memory_release(
            _transform_batches(
                batches, transform_factory, lambda batch: lengths_of(batch["text"])
            )
        )

    _limit_arrow_batch_size()
    return rows.mapInArrow(apply, schema)
