"""Test forest contraction against a naive traversal, on graphs that need many contraction levels."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from threadtrail.operators import forest, forest_blocks
from threadtrail.operators.forest import Forest


def trace_ancestors(parents, node):
    """Return the path from `node` up through its ancestors, and whether it is acyclic."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node not in parents


def generate_edge_case_parents(rng):
    """Build a parent map over shuffled IDs: long chain, cycle with a tail, star, orphans and random edges."""
    names = [f"n{i}" for i in range(400)]
    rng.shuffle(names)
    chain = names[:90]
    cycle = names[90:150]
    star = names[150:220]
    rest = names[220:]
    parents = dict(zip(chain, [None, *chain]))
    parents |= dict(zip(cycle, [cycle[40], *cycle]))
    parents |= dict.fromkeys(star, chain[5])
    return parents | {
        name: rng.choice([*names, name, *[None, "gone", ""] * 20]) for name in rest
    }


@pytest.fixture(
    scope="module", params=[forest.BLOCK_ROWS, 70], ids=["one block", "many blocks"]
)
def tangle(request, spark):
    rng = random.Random(7)
    forests = {
        "a": generate_edge_case_parents(rng),
        "a:n": generate_edge_case_parents(rng),
    }
    nodes = [
        (scope, node, parent, rng.random() < 0.15, rng.randint(1, 3))
        for scope, parents in forests.items()
        for node, parent in parents.items()
    ]
    nodes_df = make_df(
        spark, nodes, "scope string, id string, up string, mark boolean, length int"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "BLOCK_ROWS", request.param)
        contracted_forest = Forest(
            nodes_df, "up", scope=["scope"], marked=F.col("mark"), step="length"
        )

    lengths = {(scope, node): length for scope, node, _, _, length in nodes}
    traversals = {}
    for scope, node, _, is_marked, _ in nodes:
        path, is_acyclic = trace_ancestors(forests[scope], node)
        distances = [
            sum(lengths[scope, descendant] for descendant in path[:i])
            for i in range(len(path))
        ]
        traversals[scope, node] = (
            path,
            distances,
            is_acyclic,
            forests[scope][path[-1]],
            is_marked,
        )
    return contracted_forest, traversals


def test_ancestry(tangle):
    contracted_forest, traversals = tangle
    result = contracted_forest.ancestry().collect()

    assert len(result) == len(traversals)
    cycle_roots = {}
    for scope, node, *ancestry in result:
        path, distances, is_acyclic, exit_id, _ = traversals[scope, node]
        if is_acyclic:
            assert ancestry == [
                "rooted" if exit_id is None else "broken",
                path[-1],
                distances[-1],
                exit_id,
            ]
        else:
            cycle = frozenset(path[path.index(exit_id) :])
            assert ancestry == [
                "loop",
                cycle_roots.setdefault((scope, cycle), ancestry[1]),
                None,
                None,
            ]
            assert ancestry[1] in cycle


def test_ancestors_of_marked_nodes(tangle):
    contracted_forest, traversals = tangle
    max_depths = {}
    for (scope, _), (path, distances, is_acyclic, _, is_marked) in traversals.items():
        for node in path if is_marked and is_acyclic else []:
            key = (scope, node, path[-1])
            max_depths[key] = max(max_depths.get(key, 0), distances[-1])

    result = contracted_forest.above_marks().select(
        "scope", "id", "top_id", "mark_depth"
    )
    assert_same_rows(
        result.collect(), [(*key, depth) for key, depth in max_depths.items()]
    )


def test_paths(tangle):
    contracted_forest, traversals = tangle
    expected = [
        (seed, path[-1], scope, node, distance)
        for (scope, seed), (
            path,
            distances,
            is_acyclic,
            _,
            is_marked,
        ) in traversals.items()
        if is_marked and is_acyclic and distances[-1] > 2
        for node, distance in zip(path, distances)
    ]
    assert_same_rows(
        contracted_forest.paths(F.col("depth") > 2, top="top_id").collect(), expected
    )


def test_large_post_is_split_into_bounded_blocks():
    batches = pa.table({"id": range(1000)}).to_batches(max_chunksize=170)
    blocks = list(forest_blocks.cut(batches, 100))

    assert max(map(len, blocks)) < 200
    assert pa.concat_tables(blocks)["id"].to_pylist() == list(range(1000))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.integers(0, 20), st.booleans()),
        min_size=1,
        max_size=20,
    )
)
def test_local_ancestry_matches_naive_traversal(nodes):
    parents = {
        str(row): None if parent is None else str(parent)
        for row, (parent, _) in enumerate(nodes)
    }
    block = pa.table(
        {
            "id": list(parents),
            "_top": list(parents),
            "_exit": pa.array(parents.values(), pa.string()),
            "_span": [1] * len(nodes),
            "_mark": pa.array(
                [0 if marked else None for _, marked in nodes], pa.int32()
            ),
        }
    )
    traversals = [trace_ancestors(parents, node) for node in parents]
    marked_paths = [
        path
        for (path, is_acyclic), (_, marked) in zip(traversals, nodes)
        if is_acyclic and marked
    ]

    for row, (path, is_acyclic) in zip(
        pa.table(forest_blocks.resolve_local_ancestry(block, [])).to_pylist(),
        traversals,
    ):
        expected = (parents[path[-1]], len(path)) if is_acyclic else (None, None)
        assert (row["_exit"], row["_span"]) == expected
        assert row["_far"] == max(
            (len(p) for p in marked_paths if path[0] in p), default=None
        )
