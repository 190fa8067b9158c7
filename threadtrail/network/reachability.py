"""Directed reachability between communities: shortest paths and strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.network.graph import compute_degrees, propagate_minimum
from threadtrail.operators.skew import salted_join, with_group_totals
from threadtrail.scratch import release_materialized, materialize, materialize_measured


def find_most_recommended_community(edges: DataFrame) -> str | None:
    """Return the community with the most incoming edges, breaking ties by name."""
    top_row = edges.groupBy("target").count().orderBy(F.desc("count"), "target").first()
    return top_row.target if top_row else None


def compute_hop_distances(edges: DataFrame, goal: str | None = None) -> DataFrame:
    """Return the shortest path length (``hops``) and next hop for each community that can reach `goal`.

    `goal` defaults to the community with the most incoming edges. Ties between next hops are broken
    by name.
    """
    goal = F.lit(goal or find_most_recommended_community(edges)).cast("string")
    zero_distance = F.struct(
        F.lit(0).alias("hops"), F.lit(None).cast("string").alias("next_community")
    )
    goal_node = compute_degrees(edges).filter(F.col("community") == goal)
    reversed_edges = edges.select(
        F.col("target").alias("community"), F.col("source").alias("receiver")
    )
    message = F.struct(
        (F.col("value.hops") + 1).alias("hops"),
        F.col("community").alias("next_community"),
    )
    distances = propagate_minimum(
        reversed_edges,
        goal_node.select("community", zero_distance.alias("value")),
        message,
    )
    return distances.select("community", goal.alias("goal"), "value.*")


def _filter_intra_partition_edges(edges: DataFrame, partitions: DataFrame) -> DataFrame:
    """Keep edges whose endpoints map to the same graph partition in `partitions` (``community``, ``part``)."""
    joined = edges
    for endpoint in ("source", "target"):
        joined = salted_join(
            joined, partitions.toDF(endpoint, f"{endpoint}_part"), [endpoint]
        )
    return joined.filter(F.col("source_part") == F.col("target_part")).select(
        *edges.columns
    )


def _find_reachability_pivots(edges: DataFrame) -> DataFrame:
    """Find the highest-priority upstream and downstream pivot for each community with in- and out-edges."""
    nodes = materialize(
        compute_degrees(edges).filter((F.col("n_in") > 0) & (F.col("n_out") > 0))
    )
    trimmed_edges = _filter_intra_partition_edges(
        edges, nodes.select("community", F.lit(0))
    )
    endpoints = F.array("source", "target")
    bidirectional = trimmed_edges.select(
        "*", F.posexplode(endpoints).alias("way", "community")
    ).select("way", "community", endpoints[1 - F.col("way")].alias("receiver"))
    # Prefer high-degree pivots, which are most likely to be in the largest component. Breaking ties by
    # hash keeps a long chain of equal-degree nodes from being resolved one node per iteration.
    priority = F.struct(
        (-F.floor(F.log2(F.least("n_in", "n_out")))).alias("quietness"),
        F.xxhash64("community").alias("lot"),
        "community",
    )
    initial_values = nodes.select(
        F.explode(F.lit([0, 1])).alias("way"), "community", priority.alias("value")
    )
    pivot = F.col("value.community")
    propagated = propagate_minimum(
        bidirectional, initial_values, F.col("value"), layer=["way"], origin=pivot
    )
    release_materialized(nodes)
    return materialize(
        propagated.groupBy("community").agg(
            F.min_by(pivot, "way").alias("upstream"),
            F.max_by(pivot, "way").alias("downstream"),
        )
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find each community's strongly connected component (``circle``), labelled by its first member by name.

    A community with the same upstream and downstream pivot belongs to that pivot's component. All
    members of a component share both pivots, so the remaining graph is partitioned by pivot pair,
    and the next iteration searches all partitions in parallel.
    """
    nodes = compute_degrees(edges).select(
        "community", F.col("community").alias("leader")
    )
    is_resolved = F.col("upstream") == F.col("downstream")
    stale = []
    while True:
        pivots = _find_reachability_pivots(edges)
        joined = nodes.join(pivots.filter(is_resolved), "community", "left")
        nodes = materialize(
            joined.select("community", F.coalesce("upstream", "leader").alias("leader"))
        )
        partitions = pivots.filter(~is_resolved).select(
            "community", F.struct("upstream", "downstream")
        )
        edges, metrics = materialize_measured(
            _filter_intra_partition_edges(edges, partitions), n_edges=F.count("*")
        )
        release_materialized(pivots, *stale)
        stale = [nodes, edges]
        if not metrics["n_edges"]:
            break
    agg_exprs = {"circle": F.min("community"), "n_members": F.count("*")}
    return with_group_totals(nodes, ["leader"], **agg_exprs).drop("leader")
