"""Test the graph algorithms against dense linear algebra and on edge-case topologies."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, make_df, collect_sorted
from threadtrail.network import reachability
from threadtrail.network.components import connected_components
from threadtrail.network.neighbourhoods import detect_neighbourhoods
from threadtrail.network.pagerank import pagerank
from threadtrail.plans import network
from threadtrail.plans import shared_sql as sql
from threadtrail.scratch import materialize_measured

EDGES_SQL = f"""{sql.WITH_COMMENTS}
SELECT subreddit, target, count(*) FROM latest WHERE subreddit <> target GROUP BY ALL"""


def make_edges_df(spark, edges):
    return make_df(spark, edges, "source string, target string, weight long")


def make_path_edges(*paths):
    """Return unit-weight edges along each path, given as a string of one-letter vertex names."""
    return [
        (source, target, 1) for path in paths for source, target in zip(path, path[1:])
    ]


def assert_is_pagerank(result_df, edges):
    names = sorted({name for edge in edges for name in edge[:2]})
    adjacency = np.zeros((len(names), len(names)))
    for source, target, weight in edges:
        adjacency[names.index(source), names.index(target)] = weight
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transitions.T, np.full(len(names), 0.15)
    )

    actual = collect_sorted(result_df)
    assert [row[:3] for row in actual] == list(
        zip(names, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(ranks / len(names), rel=1e-7)


def test_pagerank_solves_the_linear_system(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    edges = connect_duckdb(data_dir).sql(EDGES_SQL).fetchall()
    assert_is_pagerank(network.community_pagerank(spark, data_dir), edges)


def test_pagerank_does_not_broadcast_ranks_or_edges(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df, **metrics):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(
        "threadtrail.network.pagerank.materialize_measured", record_plan_and_materialize
    )
    edges = make_path_edges("abca", "ba")
    assert_is_pagerank(pagerank(make_edges_df(spark, edges)), edges)
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_pagerank_handles_hub_and_dangling_nodes(spark, as_if_large):
    edges = [
        ("hub", name, weight) for weight, name in enumerate("abcdefg", 1)
    ] + make_path_edges("abca", "xy")
    assert_is_pagerank(
        pagerank(make_edges_df(spark, edges + make_path_edges("cd"))),
        edges + make_path_edges("cd"),
    )


def test_chained_cycles_are_separate_strongly_connected_components(spark):
    edges = make_path_edges("abcdefgha", "hi", "ijk", "kjl", "lmnl", "no", "pa")
    components = ["abcdefgh", "i", "jk", "lmn", "o", "p"]
    expected = [
        (name, component[0], len(component))
        for component in components
        for name in component
    ]
    assert_same_rows(
        reachability.find_strongly_connected_components(
            make_edges_df(spark, edges)
        ).collect(),
        expected,
    )


def test_hop_distances_use_shortest_path_and_break_ties_by_name(spark):
    edges_df = make_edges_df(
        spark, make_path_edges("mlkjihgfedcba", "zyb", "zxb", "aq")
    )
    actual = collect_sorted(
        reachability.compute_hop_distances(edges_df, "a"),
        "community",
        "hops",
        "next_community",
    )

    main_path_rows = list(zip("abcdefghijklm", range(13), [None, *"abcdefghijkl"]))
    assert actual == [*main_path_rows, ("x", 2, "b"), ("y", 2, "b"), ("z", 3, "x")]


def test_neighbourhoods_have_high_modularity(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = network.community_neighbourhoods(spark, data_dir).collect()
    labels = {row.community: row.neighbourhood for row in result}
    internal_weight = 0
    degree = Counter()
    volume = Counter()
    for source, target, weight in connect_duckdb(data_dir).sql(EDGES_SQL).fetchall():
        internal_weight += 2 * weight * (labels[source] == labels[target])
        for endpoint in (source, target):
            degree[endpoint] += weight
            volume[labels[endpoint]] += weight

    assert {row.community: row.n_links for row in result} == degree
    assert all(labels[label] == label <= name for name, label in labels.items())
    total = degree.total()
    assert (
        internal_weight / total
        - sum((n_links / total) ** 2 for n_links in volume.values())
        >= 0.5
    )


def test_neighbourhoods_separate_cliques_and_disconnected_components(
    spark, as_if_large
):
    edges_df = make_edges_df(
        spark, make_path_edges("abcdac", "bd", "efgheg", "fh", "de", "xy")
    ).repartition(3)
    actual = collect_sorted(
        detect_neighbourhoods(edges_df), "community", "neighbourhood"
    )
    assert actual == list(zip("abcdefghxy", "aaaaeeeexx"))


def test_connected_components_supports_custom_schemas(spark):
    path = [(n + 1, n) for n in range(199)]
    cycle = [(300, 301), (301, 302), (302, 300), (302, 300)]
    ignored_edges = [(400, 400), (400, 999), (999, 0), (None, 300)]
    keys = [*range(200), 300, 301, 302, 400, None]
    vertices_df = make_df(
        spark, [(key, f"v{key}") for key in keys], "key int, group string"
    )
    edges_df = make_df(spark, path + cycle + ignored_edges, "tail int, head int")
    labelled_df = connected_components(
        vertices_df, edges_df, "key", "tail", "head", "island"
    )
    assert labelled_df.columns == ["key", "group", "island"]
    expected_labels = [*[0] * 200, 300, 300, 300, 400, None]
    assert collect_sorted(labelled_df) == [
        (key, f"v{key}", label) for key, label in zip(keys, expected_labels)
    ]
