"""Executor-side steps of `threadtrail.operators.forest` that operate on blocks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 128 * 1024 * 1024
OUTPUT_ROWS = 100_000


def cut(batches: Iterable[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Split a partition into consecutive blocks of about `block_rows` rows, fewer if rows are wide."""
    pending, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            pending.append(batch.slice(start, block_rows))
            n_rows = n_rows + pending[-1].num_rows
            n_bytes = n_bytes + pending[-1].nbytes
            if n_rows >= block_rows or n_bytes >= BLOCK_BYTES:
                yield pa.Table.from_batches(pending)
                pending, n_rows, n_bytes = [], 0, 0
    if pending:
        yield pa.Table.from_batches(pending)


def _build_scoped_key(
    block: pa.Table, scope: Sequence[str], column: str
) -> pa.ChunkedArray:
    key = block[column]
    for name in scope:
        code = pc.index_in(block[name], pc.unique(block[name])).cast(key.type)
        key = pc.binary_join_element_wise(code, key, pa.scalar(":", key.type))
    return key


def _to_int_array(column: pa.ChunkedArray) -> np.ndarray:
    """Copy non-negative integers into a writable NumPy array, replacing nulls with -1."""
    return column.fill_null(-1).to_numpy().copy()


def _compute_subtree_max(parent: np.ndarray, values: np.ndarray) -> pa.Array:
    """Return the largest non-negative value in each node's subtree, or null if there is none."""
    ancestor = np.where(parent < 0, np.arange(len(parent)), parent)
    while (exceeds_ancestor := values > values[ancestor]).any():
        np.maximum.at(values, ancestor[exceeds_ancestor], values[exceeds_ancestor])
        ancestor = ancestor[ancestor]
    return pa.array(values, mask=values < 0)


def resolve_local_ancestry(
    block: pa.Table, scope: Sequence[str]
) -> dict[str, pa.Array]:
    """Resolve each node's ancestry up to the block boundary using pointer doubling."""
    parent = _to_int_array(
        pc.index_in(
            _build_scoped_key(block, scope, "_exit"),
            _build_scoped_key(block, scope, "id"),
        )
    )
    step = _to_int_array(block["_span"])
    mark = _to_int_array(block["_mark"])
    rows = np.arange(len(parent), dtype=np.int32)

    is_local_root = parent < 0
    ancestor = np.where(is_local_root, rows, parent)
    span = np.where(is_local_root, 0, step)
    min_row = rows.copy()
    active = rows[~is_local_root[ancestor]]
    for _ in range(len(parent).bit_length()):
        jump = ancestor[active]
        span[active] += span[jump]
        min_row[active] = np.minimum(min_row[active], min_row[jump])
        ancestor[active] = ancestor[jump]
        active = active[~is_local_root[ancestor[active]]]

    # A node still active after more hops than there are nodes has entered a cycle. Use the cycle's
    # lowest row index as its representative, so its nodes and their descendants share the same top.
    ancestor[active] = min_row[ancestor[active]]
    reaches_cycle = ~is_local_root[ancestor] | (step[ancestor] < 0)
    span += step[ancestor]
    return {
        "_top": block["_top"].take(ancestor),
        "_exit": block["_exit"].take(pa.array(ancestor, mask=reaches_cycle)),
        "_span": pa.array(span, mask=reaches_cycle),
        "_row": pa.array(rows),
        "_parent_row": pa.array(parent),
        "_tree": pa.array(ancestor),
        "_start": pa.array((mark >= 0) & ~reaches_cycle),
        "_far": _compute_subtree_max(
            parent, np.where(reaches_cycle | (mark < 0), -1, mark + span)
        ),
    }


def _index_nodes_and_portals(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Index a subset of a block's nodes, mixed with portal annotations (null ``_parent_row``).

    Returns the nodes, each node's parent index, and the node index for each of `rows`.
    """
    nodes = rows.filter(rows["_parent_row"].is_valid()).sort_by("_row").combine_chunks()
    row_ids = nodes["_row"].to_numpy()
    parent = nodes["_parent_row"].to_numpy()
    parent = np.where(parent < 0, -1, np.searchsorted(row_ids, parent))
    return nodes, parent, np.searchsorted(row_ids, rows["_row"].to_numpy())


def carry_marks(rows: pa.Table) -> Iterator[pa.Table]:
    """Yield the nodes whose subtree contains a mark, including marks propagated through portals."""
    nodes, parent, node_indices = _index_nodes_and_portals(rows)
    mark_span = np.full(len(parent), -1)
    np.maximum.at(mark_span, node_indices, _to_int_array(rows["_far"]))
    mark_span = _compute_subtree_max(parent, mark_span)
    yield nodes.drop_columns("_far").append_column("_far", mark_span).filter(
        mark_span.is_valid()
    )


def segments(rows: pa.Table) -> Iterator[pa.Table]:
    """Yield the path from each start node (``_entry``) to the block boundary, in bounded chunks."""
    nodes, parent, node_indices = _index_nodes_and_portals(rows)
    entry = frontier = np.unique(
        node_indices[rows["_start"].fill_null(False).to_numpy()]
    )
    entries, visited, n_rows = [], [], 0
    while len(frontier):
        entries.append(entry)
        visited.append(frontier)
        n_rows += len(frontier)
        has_parent = parent[frontier] >= 0
        entry = entry[has_parent]
        frontier = parent[frontier][has_parent]
        if n_rows >= OUTPUT_ROWS or not len(frontier):
            chunk = nodes.take(np.concatenate(visited))
            yield chunk.append_column(
                "_entry", nodes["_row"].take(np.concatenate(entries))
            )
            entries, visited, n_rows = [], [], 0
