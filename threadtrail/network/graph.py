"""Edge and node tables, and the message passing shared by the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.operators.skew import SkewedTable, salted_join
from threadtrail.scratch import release_materialized, materialize, materialize_measured

# Supersteps that run as one query, sharing one shuffle of the edges, before the lineage is truncated.
STEPS_PER_QUERY = 5


def build_link_edges(links: DataFrame) -> DataFrame:
    """Aggregate links into ``source``, ``target`` and ``weight`` (link count), excluding self-loops."""
    cross_links = links.filter(F.col("source") != F.col("target"))
    return materialize(
        cross_links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the weighted in-degree and out-degree of every ``community`` in `edges`."""
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("end", "community"), "weight"
    )
    return endpoints.groupBy("community").agg(
        F.sum(F.col("weight") * (1 - F.col("end"))).alias("n_in"),
        F.sum(F.col("weight") * F.col("end")).alias("n_out"),
    )


def _apply_pointer_jumping(
    values: DataFrame, origin: Column, layer: Sequence[str]
) -> DataFrame:
    """Replace each community's value with the current value of the community it originated from."""
    origin_values = values.select(*layer, "community", "value").toDF(
        *layer, "origin", "onward"
    )
    joined = salted_join(
        values.withColumn("origin", origin), origin_values, [*layer, "origin"]
    )
    is_new = F.col("is_new") | (F.col("onward") != F.col("value"))
    return joined.select(
        *layer, "community", F.col("onward").alias("value"), is_new.alias("is_new")
    )


def propagate_minimum(
    edges: DataFrame,
    values: DataFrame,
    message: Column,
    layer: Sequence[str] = (),
    origin: Column | None = None,
) -> DataFrame:
    """Propagate values along edges until every community holds the minimum that can reach it.

    A community sends messages only if its value changed in the previous superstep.

    Args:
        edges: The sending ``community`` and its ``receiver``, without self-loops.
        values: The initial ``value`` of each ``community`` that has one.
        message: The value to send, as an expression over the sender's ``community`` and ``value``.
        layer: Key columns in both tables that identify independent subproblems.
        origin: For values that propagate unchanged, the community where a ``value`` originated.
            Enables pointer jumping, so long paths converge in few supersteps.
    """
    keys = [*layer, "community"]
    # Self-loops carry each community's value forward, so a superstep reads the values only once.
    receivers = edges.select(*layer, "receiver").union(values.select(*keys)).distinct()
    with_loops = edges.unionByName(receivers.withColumn("community", F.col("receiver")))
    with_loops = materialize(
        with_loops.withColumn("is_own", F.col("community") == F.col("receiver"))
    )
    senders = SkewedTable(with_loops, [*keys, "is_own"])

    self_loop_flags = F.explode(
        F.when(F.col("is_new"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    receiver = F.col("receiver").alias("community")
    min_value = F.min(F.when(F.col("is_own"), F.col("value")).otherwise(message))
    is_new = ~min_value.eqNullSafe(F.min(F.when(F.col("is_own"), F.col("value"))))
    values = materialize(values.withColumn("is_new", F.lit(True)))
    while True:
        stale = values
        for _ in range(STEPS_PER_QUERY):
            messages = senders.join(
                values.withColumn("is_own", self_loop_flags)
            ).groupBy(*layer, receiver)
            values = messages.agg(min_value.alias("value"), is_new.alias("is_new"))
        values, metrics = materialize_measured(values, n_new=F.count_if("is_new"))
        release_materialized(stale)
        if not metrics["n_new"]:
            release_materialized(with_loops)
            return values.drop("is_new")
        if origin is not None:
            stale = values
            values = materialize(_apply_pointer_jumping(values, origin, layer))
            release_materialized(stale)
