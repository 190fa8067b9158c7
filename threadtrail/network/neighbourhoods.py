"""Clustering of the graph into densely connected groups, using the Louvain method.

Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks", 2008.
All weights are integers and all random choices come from hashes of node names, so the result is
deterministic for a given graph.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.operators.skew import SkewedTable, salted_join, with_group_totals
from threadtrail.scratch import release_materialized, materialize, materialize_measured

# Only some nodes may move in each sweep, so a level ends after this many consecutive low-gain sweeps.
MAX_STALLED_SWEEPS = 2


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )


def _init_singleton_groups(edges: DataFrame) -> tuple[DataFrame, int, float]:
    """Assign each node to its own ``group`` and return the nodes, total weight and modularity."""
    self_loop_weight = F.when(
        F.col("node") == F.col("other"), F.col("weight")
    ).otherwise(0)
    nodes = edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), F.sum(self_loop_weight).alias("inside")
    )
    total_weight = F.sum("degree")
    nodes, metrics = materialize_measured(
        nodes.withColumn("group", F.col("node")),
        total=total_weight,
        modularity=F.sum("inside") / total_weight
        - F.sum(F.pow("degree", 2)) / F.pow(total_weight, 2),
    )
    return nodes.drop("inside"), metrics["total"] or 0, metrics["modularity"] or 0.0


def _run_local_move_sweep(
    edges: SkewedTable, nodes: DataFrame, total_weight: int, seed: int
) -> tuple[DataFrame, int, float]:
    """Move nodes to the adjacent group with the highest modularity gain.

    Also returns the number of nodes with an improving move, and the modularity before the sweep,
    excluding the constant contribution of self-loops.
    """
    groups = nodes.groupBy("group").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    node_group_weights = (
        edges.join(nodes.select(F.col("node").alias("other"), "group"))
        .groupBy("node", "degree", "group")
        .agg(
            F.sum("weight").alias("pull"),
            F.max(F.col("node") == F.col("other")).alias("is_own"),
        )
    )
    is_own = F.col("is_own")
    others_volume = F.col("volume") - F.when(is_own, F.col("degree")).otherwise(0)
    gain = F.col("pull") - F.col("degree") * (others_volume / total_weight)
    modularity_term = (
        (F.col("pull") - F.col("degree") * (F.col("volume") / total_weight))
        / total_weight
    ).alias("share")
    # A group has at most as many adjacent nodes as its volume, which bounds the row count of a hot key.
    candidates = salted_join(
        node_group_weights,
        groups,
        ["group"],
        load=groups.withColumnRenamed("volume", "load"),
    )
    best_moves = candidates.groupBy("node", "degree").agg(
        F.max(F.struct(gain.alias("gain"), "is_own", "group", "size")).alias("best"),
        F.max(F.when(is_own, F.struct("group", "size", modularity_term))).alias("own"),
    )
    # Neighbours that move simultaneously may just swap groups. To avoid this, two singletons merge in
    # one direction only, and a different random half of the nodes in larger groups may move each sweep.
    both_singletons = (F.col("own.size") == 1) & (F.col("best.size") == 1)
    hashes = {
        name: F.xxhash64(name, F.lit(seed))
        for name in ("node", "own.group", "best.group")
    }
    may_move = F.when(
        both_singletons, hashes["best.group"] < hashes["own.group"]
    ).otherwise((F.col("own.size") == 1) | (hashes["node"] > 0))
    updated = best_moves.select(
        "node",
        "degree",
        F.when(may_move, F.col("best.group"))
        .otherwise(F.col("own.group"))
        .alias("group"),
        (~F.col("best.is_own")).alias("restless"),
        F.col("own.share").cast("decimal(20, 15)").alias("share"),
    )
    updated, metrics = materialize_measured(
        updated, n_restless=F.count_if("restless"), quality=F.sum("share")
    )
    return updated, metrics["n_restless"], float(metrics["quality"])


def _optimize_modularity(
    edges: SkewedTable,
    nodes: DataFrame,
    total_weight: int,
    seeds: Iterator[int],
    min_gain: float,
) -> DataFrame:
    """Sweep until no improving move remains or the gains stall, and return the best group assignment."""
    assignments, modularities = [nodes], []
    while (
        len(modularities) <= MAX_STALLED_SWEEPS
        or max(modularities) >= max(modularities[:-MAX_STALLED_SWEEPS]) + min_gain
    ):
        updated, n_improvable, modularity = _run_local_move_sweep(
            edges, assignments[-1], total_weight, next(seeds)
        )
        assignments.append(updated)
        modularities.append(modularity)
        if not n_improvable:
            break
    best = assignments[modularities.index(max(modularities))]
    release_materialized(
        *(assignment for assignment in assignments[1:] if assignment is not best)
    )
    return best


def _map_nodes_to_groups(df: DataFrame, node_col: str, nodes: DataFrame) -> DataFrame:
    """Replace the node in `node_col` with its group."""
    joined = salted_join(
        df, nodes.select(F.col("node").alias(node_col), "group"), [node_col]
    )
    return joined.withColumn(node_col, F.col("group")).drop("group")


def detect_neighbourhoods(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Assign each community a ``neighbourhood``, labelled by its alphabetically first member.

    Edges are treated as undirected. Nodes move between adjacent groups until the modularity gain drops
    below `min_gain`, then each group is contracted into one node of the next level. This repeats until
    a whole level gains less than `min_gain`.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    directed_edges = edges.toDF("node", "other", "weight")
    level_edges = _sum_edge_weights(
        directed_edges.unionByName(edges.toDF("other", "node", "weight"))
    )
    nodes, total_weight, modularity = _init_singleton_groups(level_edges)
    members = nodes.select(
        F.col("node").alias("community"), F.col("degree").alias("n_links"), "node"
    )
    seeds = itertools.count()

    while total_weight:
        # A zero-weight self-loop makes each node's current group one of its candidates.
        self_loops = nodes.select(
            "node", F.col("node").alias("other"), F.lit(0).alias("weight")
        )
        adjacency = level_edges.filter(F.col("node") != F.col("other")).unionByName(
            self_loops
        )
        adjacency = materialize(
            salted_join(adjacency, nodes.select("node", "degree"), ["node"])
        )
        nodes = _optimize_modularity(
            SkewedTable(adjacency, ["other"]), nodes, total_weight, seeds, min_gain
        )

        stale = level_edges
        level_edges = _sum_edge_weights(
            _map_nodes_to_groups(
                _map_nodes_to_groups(level_edges, "node", nodes), "other", nodes
            )
        )
        release_materialized(adjacency, stale)
        supernodes, _, new_modularity = _init_singleton_groups(level_edges)
        if new_modularity > modularity:
            members = _map_nodes_to_groups(members, "node", nodes)
        if new_modularity < modularity + min_gain:
            break
        nodes, modularity = supernodes, new_modularity

    labelled = with_group_totals(
        materialize(members), ["node"], neighbourhood=F.min("community")
    )
    return labelled.select("community", "n_links", "neighbourhood")
