"""PageRank of communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.network.graph import compute_degrees
from threadtrail.operators.skew import SkewedTable, salted_join
from threadtrail.scratch import release_materialized, materialize, materialize_measured

ITERATIONS_PER_QUERY = 8


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its rank that a community contributes to each ``target``.

    A zero-weight self-loop keeps communities with no incoming links from being dropped.
    """
    outgoing = salted_join(
        edges.withColumnRenamed("source", "community"), nodes, ["community"]
    )
    share = (damping * F.col("weight") / F.col("n_out")).alias("share")
    self_loops = nodes.filter(F.col("n_in") == 0).select(
        "community", "community", F.lit(0.0)
    )
    return outgoing.select("community", "target", share).union(self_loops)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each community's PageRank, its stationary probability in a random walk along links.

    The walk follows a link with probability `damping`. Otherwise, and at dangling nodes, it teleports
    to a random community. The ranks have converged when no relative change over `ITERATIONS_PER_QUERY`
    iterations exceeds `tolerance`.

    Ranks are scaled so that the teleport term is 1, and are renormalized only between queries.
    Each iteration is therefore one join and one aggregation, with no global sum.
    Broadcast joins are avoided, as they would collect all ranks or edges on the driver every iteration.
    """
    rank = F.col("rank")
    metric_exprs = {
        "total": F.sum(rank),
        "jump": F.avg(rank * F.when(F.col("n_out") > 0, 1 - damping).otherwise(1)),
        "change": F.coalesce(F.max(F.abs(1 - F.col("before") / rank)), F.lit(0.0)),
    }
    initial_ranks = compute_degrees(edges).withColumns(
        {"before": F.lit(0.0), "rank": F.lit(1.0)}
    )
    nodes, metrics = materialize_measured(initial_ranks, **metric_exprs)
    transitions = SkewedTable(
        materialize(_compute_transition_weights(edges, nodes, damping)), ["community"]
    )

    receiver = F.col("target").alias("community")
    new_rank = (1 + F.sum(rank * F.col("share"))).alias("rank")
    while metrics["change"] > tolerance:
        stale = nodes
        ranks = nodes = nodes.withColumn("rank", rank / metrics["jump"])
        for _ in range(ITERATIONS_PER_QUERY):
            ranks = (
                transitions.join(ranks, may_broadcast=False)
                .groupBy(receiver)
                .agg(new_rank)
            )
        updated = (
            nodes.withColumn("before", rank)
            .drop("rank")
            .join(ranks.hint("merge"), "community")
        )
        nodes, metrics = materialize_measured(updated, **metric_exprs)
        release_materialized(stale)
    return nodes.select(
        "community", "n_in", "n_out", (rank / metrics["total"]).alias("pagerank")
    )
