"""Subtree aggregations that avoid building the full ancestor-descendant closure.

All operations use binary lifting, with jump tables of the ancestor 1, 2, 4, ... levels up. Each table
has at most one row per node, and the number of tables is logarithmic in the maximum tree depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.operators.forest import Forest
from threadtrail.operators.ordering import with_previous_row
from threadtrail.operators.skew import salted_join
from threadtrail.scratch import release_materialized, materialize


def _compute_dfs_order(nodes: DataFrame) -> DataFrame:
    """Return each node's ``top_id`` and its entry ``time`` in a depth-first traversal of its tree.

    Each enter or exit event points to its predecessor, so the traversal (an Euler tour) forms a linked
    list, and an event's time is its depth in that list.
    """

    def make_event_id(prefix: str, node: Column | str) -> Column:
        return F.concat(F.lit(prefix), node)

    children = nodes.filter(F.col("parent").isNotNull())
    previous_siblings = with_previous_row(children, ["parent"], ["id"], "id").select(
        "id", "previous"
    )
    last_children = children.groupBy(F.col("parent").alias("id")).agg(
        F.max("id").alias("youngest")
    )
    enter_event = make_event_id(">", "id"), F.coalesce(
        make_event_id("<", "previous.id"), make_event_id(">", "parent")
    )
    exit_event = make_event_id("<", "id"), F.coalesce(
        make_event_id("<", "youngest"), make_event_id(">", "id")
    )
    joined = nodes.join(previous_siblings, "id", "left").join(
        last_children, "id", "left"
    )
    events = joined.select(
        "top_id", F.stack(F.lit(2), *enter_event, *exit_event).alias("id", "before")
    )
    tour = Forest(materialize(events), "before", near=["top_id"]).ancestry()
    id_cols = [F.substr(name, F.lit(2)).alias(name) for name in ("id", "top_id")]
    return materialize(
        tour.filter(F.col("id").startswith(">")).select(
            *id_cols, F.col("depth").alias("time")
        )
    )


class Subtrees:
    """Subtree queries over a forest with no missing parents or cycles.

    `nodes` has a unique string ``id``, its ``parent`` (null for a root), the distance to that parent in
    ``hops``, and the root ``top_id``. It is read multiple times.
    """

    def __init__(self, nodes: DataFrame):
        self._order = _compute_dfs_order(nodes)
        entry_times = self._order.select("id", "time").toDF("up", "up_time")
        parent_edges = nodes.select("id", F.col("parent").alias("up"), "hops").dropna()
        self._jumps = [materialize(salted_join(parent_edges, entry_times, ["up"]))]
        while not (next_jumps := self._doubled(self._jumps[-1])).isEmpty():
            self._jumps.append(next_jumps)

    @staticmethod
    def _doubled(jumps: DataFrame) -> DataFrame:
        first_half = jumps.select("id", "up", "hops").toDF("id", "via", "so_far")
        joined = salted_join(first_half, jumps.withColumnRenamed("id", "via"), ["via"])
        hops = (F.col("so_far") + F.col("hops")).alias("hops")
        return materialize(joined.select("id", "up", "up_time", hops))

    def meeting_points(self, node_labels: DataFrame, label_col: str) -> DataFrame:
        """Return the lowest common ancestor (LCA) ``id`` of each consecutive same-label pair in DFS order.

        `node_labels` has distinct pairs of ``id`` and `label_col`. For each label present, a subtree has
        one fewer LCA row than label rows, so label rows minus LCA rows is its distinct label count.
        """
        with_times = materialize(salted_join(node_labels, self._order, ["id"]))
        pairs = with_previous_row(
            with_times, [label_col, "top_id"], ["time"], "time"
        ).dropna(subset="previous")
        frontier = materialize(
            pairs.select("id", label_col, F.col("previous.time").alias("since"))
        )
        # Lift to the highest ancestor entered after the previous same-label node. Its parent is the LCA.
        for jumps in reversed(self._jumps):
            next_id = F.when(F.col("up_time") > F.col("since"), F.col("up")).otherwise(
                F.col("id")
            )
            lifted = salted_join(frontier, jumps, ["id"], "left").select(
                next_id.alias("id"), label_col, "since"
            )
            previous, frontier = frontier, materialize(lifted)
            release_materialized(previous)
        return salted_join(frontier, self._jumps[0], ["id"]).select(
            F.col("up").alias("id")
        )

    def totals(
        self, values: DataFrame, sum_cols: Sequence[str], height_col: str
    ) -> DataFrame:
        """Sum `sum_cols` over each node and its descendants, and take the max `height_col` relative to it."""
        aggregates = [
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max(height_col).alias(height_col),
        ]
        totals = materialize(values.groupBy("id").agg(*aggregates))
        for jumps in self._jumps:
            ancestor_cols = {
                "id": F.col("up"),
                height_col: F.col(height_col) + F.col("hops"),
            }
            propagated = (
                totals.join(jumps, "id")
                .withColumns(ancestor_cols)
                .select(totals.columns)
            )
            previous = totals
            totals = materialize(
                totals.union(propagated).groupBy("id").agg(*aggregates)
            )
            release_materialized(previous)
        return totals
