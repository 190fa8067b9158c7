"""Resolve ancestry by block contraction, at any depth and with missing parents and cycles.

An iterative self-join, once per hop or once per pointer-doubling round, shuffles the whole table
many times. Instead, Spark range-partitions the nodes to co-locate those likely to be related, each
task splits its partition into blocks of bounded size, and a vectorized step follows the parent
pointers within each block. Only the *portals*, boundary nodes with a child in another block, remain
to be connected. They form a much smaller forest that is contracted recursively, and its results are
joined back to the level below.

Partitioning affects performance only. A very large post is split into many blocks, and a reply in a
different block from its parent just makes that parent a portal. Above the first level, nodes are
partitioned by random mating (Miller and Reif, "Parallel tree contraction and its application",
1985), which removes a constant fraction per level, so the total work is linear for any input shape.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtrail.operators import forest_blocks
from threadtrail.operators.sizing import will_broadcast, materialize_for_size_stats
from threadtrail.operators.skew import fan_out_join, salted_join
from threadtrail.scratch import materialize, materialize_measured

# Pickle the block functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(forest_blocks)

BLOCK_ROWS = 100_000

ROOTED, BROKEN, LOOP = "rooted", "broken", "loop"

_CLIMBED = (
    "_row int, _parent_row int, _tree int, _start boolean, _far long, _block long"
)
# Columns that carry a portal's original position and span up to the next level.
_HOME = {f"_home{name}": name for name in ("_block", "_tree", "_row", "_span")}


class Forest:
    """A forest of rows linked by parent pointers. The constructor runs the contraction eagerly.

    Args:
        df: The nodes. The string column ``id`` must be unique within a scope.
        parent_col: The column holding the parent's id, null for a root.
        keep: Columns of `df` to include in the results. Each one is shuffled.
        near: Columns that related nodes usually share, used to co-locate them.
        scope: Non-null columns that divide the rows into independent forests.
        marked: The predicate for the nodes that `above_marks` and `paths` start from.
        step: The column holding the distance to the parent. The distance defaults to 1.
    """

    def __init__(
        self,
        df: DataFrame,
        parent_col: str,
        keep: Sequence[str] = (),
        *,
        near: Sequence[str] = (),
        scope: Sequence[str] = (),
        marked: Column | None = None,
        step: str | None = None,
    ):
        self._columns = [*scope, "id", *keep]
        distance = F.col(step) if step else F.lit(1)
        nodes = df.withColumns(
            {
                "_top": F.struct("id", distance.alias("step")),
                "_exit": F.col(parent_col),
                "_span": distance.cast("long"),
                "_mark": F.when(F.lit(False) if marked is None else marked, 0),
            }
        )
        # Ids increase over time, so this sort order co-locates nearby replies within a large post.
        self._level = _Level(
            nodes, self._columns, list(scope), [*near, F.length("id"), "id"]
        )

    def _described(self, nodes: DataFrame) -> DataFrame:
        is_acyclic = F.col("_length").isNotNull()
        status = (
            F.when(~is_acyclic, LOOP)
            .when(F.col("_end").isNull(), ROOTED)
            .otherwise(BROKEN)
        )
        return nodes.withColumns(
            {
                "status": status,
                "top_id": F.col("_top.id"),
                "depth": (F.col("_length") - F.col("_top.step")).cast("int"),
                "missing_id": F.col("_end"),
            }
        )

    def ancestry(self) -> DataFrame:
        """Return every node with its ancestry status, topmost ancestor and depth.

        ``status`` is ``rooted`` if the parent chain reaches a root, ``broken`` if it reaches the
        missing parent ``missing_id``, and ``loop`` if it enters a cycle. ``top_id`` is the last node
        reached, ``depth`` hops away. For a cycle, ``depth`` is null and ``top_id`` is one of the
        cycle's nodes, so two nodes are connected if and only if they share a ``top_id``.
        """
        with_status = self._described(self._level.resolved)
        return with_status.select(
            *self._columns, "status", "top_id", "depth", "missing_id"
        )

    def above_marks(self) -> DataFrame:
        """Return the distinct marked nodes and their ancestors, excluding any that reach a cycle.

        Each node has ``status``, ``top_id`` and ``mark_depth``, the depth of the deepest marked node
        in its subtree. The cost doesn't depend on how many marked nodes share an ancestor.
        """
        level = self._level
        nodes = level.above_marks(
            level.resolved, [*self._columns, "_top", "_end", "_length"]
        )
        mark_depth = (F.col("depth") + F.col("_far") - F.col("_span")).alias(
            "mark_depth"
        )
        acyclic_nodes = self._described(nodes).filter(F.col("status") != LOOP)
        return acyclic_nodes.select(*self._columns, "status", "top_id", mark_depth)

    def paths(self, is_seed: Column, **seed_aliases: str) -> DataFrame:
        """Return one row per seed (``seed_id``) and node on its ancestor path, at distance ``hop``.

        Seeds are the marked nodes that don't reach a cycle and whose `ancestry` satisfies `is_seed`.
        `seed_aliases` maps output names to the seed's ancestry columns to repeat on every path row.
        """
        nodes = self._described(self._level.resolved).withColumn(
            "_start", F.col("_start") & is_seed
        )
        return self._level.paths(
            nodes, self._columns, {"seed_id": "id", **seed_aliases}
        )


class _Level:
    """One level of the contraction.

    Each input node has its parent (``_exit``), the distance to it (``_span``) and the distance down
    to a marked node (``_mark``). `blocks` holds its ancestry resolved up to the block boundary:

    - ``_block``, ``_row``, ``_parent_row``: its block, its row index, and its parent's index or -1;
    - ``_tree``, ``_top``: the row index of its block-local root, and that root's top (id, step);
    - ``_exit``, ``_span``: the local root's parent and the distance to it, both null for a cycle;
    - ``_start``, ``_far``: whether it is marked, and the span of the farthest mark in its subtree.

    `resolved` follows the exits across all blocks: ``_top`` becomes final, and ``_end`` and
    ``_length`` are the final exit and span.
    """

    def __init__(
        self,
        nodes: DataFrame,
        columns: list[str],
        scope: list[str],
        order: list[Column | str],
        height: int = 0,
    ):
        self.scope = scope
        partitioned = nodes.repartitionByRange(*scope, *order).sortWithinPartitions(
            *scope, *order
        )
        self.blocks, metrics = materialize_measured(
            _resolve_block_ancestry(partitioned, columns, scope),
            is_open=(F.min("_block") < F.max("_block")) & (F.count("_exit") > 0),
        )
        self.upper = self._contract(height + 1) if metrics["is_open"] else None
        self.resolved = self._resolve()

    def _contract(self, height: int) -> "_Level":
        outgoing = self.blocks.filter(F.col("_exit").isNotNull())
        exits = outgoing.groupBy(*self.scope, F.col("_exit").alias("id"))
        exits = materialize_for_size_stats(exits.agg(F.max("_far").alias("_mark")))
        home_columns = [
            F.col(name).alias(home_name) for home_name, name in _HOME.items()
        ]
        candidates = self.blocks.select(
            *self.scope, "id", "_top", "_exit", "_span", *home_columns
        )
        portals = candidates.join(exits, [*self.scope, "id"])
        if not will_broadcast(exits):
            # Materialize the join because range partitioning reads its input twice.
            portals = materialize(portals)
        # Random mating: sort by the smaller of a node's hash and its parent's, so a third of the
        # nodes in a chain share their parent's sort key.
        mating_key = F.least(
            F.xxhash64("id", F.lit(height)), F.xxhash64("_exit", F.lit(height))
        )
        return _Level(
            portals, [*self.scope, "id", *_HOME], self.scope, [mating_key, "id"], height
        )

    def _from_upper(self, df: DataFrame) -> DataFrame:
        """Materialize a result from the level above if computing it takes more than a scan."""
        return materialize(df) if self.upper.upper else df

    def _resolve(self) -> DataFrame:
        local = self.blocks.withColumns(
            {"_end": F.col("_exit"), "_length": F.col("_span")}
        )
        if not self.upper:
            return local
        upper_ancestry = self.upper.resolved.select(
            *self.scope,
            F.col("id").alias("_exit"),
            F.struct("_top", "_end", "_length").alias("up"),
        )
        has_exit = F.col("_exit").isNotNull()
        join_keys = [*self.scope, "_exit"]
        outgoing = salted_join(
            local.filter(has_exit), self._from_upper(upper_ancestry), join_keys, "left"
        )
        updates = {
            "_top": F.col("up._top"),
            "_end": F.col("up._end"),
            "_length": F.col("up._length") + F.col("_span"),
        }
        is_unmatched = F.col("up").isNull()
        outgoing = outgoing.withColumns(
            {
                name: F.when(is_unmatched, F.col(name)).otherwise(value)
                for name, value in updates.items()
            }
        )
        return local.filter(~has_exit).unionByName(outgoing.drop("up"))

    def above_marks(self, nodes: DataFrame, columns: list[str]) -> DataFrame:
        local_ancestors = nodes.filter(F.col("_far").isNotNull()).select(
            *columns, "_span", "_far"
        )
        if not self.upper:
            return local_ancestors
        upper_ancestors = self._from_upper(
            self.upper.above_marks(self.upper.blocks, list(_HOME))
        )
        mark_span = F.col("_far") - F.col("_span") + F.col("_home_span")
        portals = _route_portals_to_blocks(upper_ancestors, mark_span.alias("_far"))
        return _traverse_marked_ancestors(
            nodes, portals, forest_blocks.carry_marks, local_ancestors.schema
        )

    def paths(
        self, nodes: DataFrame, columns: list[str], seed_aliases: dict[str, str]
    ) -> DataFrame:
        seed_columns = [
            F.col(source).alias(name) for name, source in seed_aliases.items()
        ]
        seeds = nodes.filter("_start")
        # A path enters its first block at the seed and each later block at a portal. A node's hop
        # count is the seed's distance to that block's exit minus the node's own distance to it.
        entries = seeds.select(
            *seed_columns, "_block", "_row", F.col("_span").alias("_to_exit")
        )
        portals = None
        if self.upper:
            portal_paths = materialize(
                self.upper.paths(
                    self.upper.blocks, [*self.scope, *_HOME], {"_portal": "id"}
                )
            )
            portals = _route_portals_to_blocks(
                portal_paths, F.lit(True).alias("_start")
            ).distinct()
            seed_exits = seeds.select(*seed_columns, *self.scope, "_exit", "_span")
            paths_by_exit = portal_paths.withColumnRenamed("_portal", "_exit")
            portal_entries = fan_out_join(
                seed_exits, paths_by_exit, [*self.scope, "_exit"]
            )
            to_exit = F.col("_span") + F.col("hop") + F.col("_home_span")
            entries = entries.union(
                portal_entries.select(
                    *seed_aliases, "_home_block", "_home_row", to_exit
                )
            )

        schema = nodes.select(
            *columns, "_block", "_span", F.col("_row").alias("_entry")
        ).schema
        segments = materialize(
            _traverse_marked_ancestors(nodes, portals, forest_blocks.segments, schema)
        )
        entries = entries.withColumnRenamed("_row", "_entry")
        path_nodes = fan_out_join(entries, segments, ["_block", "_entry"])
        hop = (F.col("_to_exit") - F.col("_span")).cast("int").alias("hop")
        return path_nodes.select(*seed_aliases, *columns, hop)


def _route_portals_to_blocks(portals: DataFrame, annotation: Column) -> DataFrame:
    position_columns = [
        F.col(f"_home{name}").alias(name) for name in ("_block", "_tree", "_row")
    ]
    return portals.select(*position_columns, annotation)


def _resolve_block_ancestry(
    partitioned: DataFrame, columns: list[str], scope: list[str]
) -> DataFrame:
    nodes = partitioned.select(*columns, "_top", "_exit", "_span", "_mark")
    schema = StructType(
        [*nodes.drop("_mark").schema.toNullable(), *StructType.fromDDL(_CLIMBED)]
    )
    block_rows = BLOCK_ROWS

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            forest_blocks.cut(batches, block_rows), first_block_id
        ):
            result = {
                name: block[name] for name in columns
            } | forest_blocks.resolve_local_ancestry(block, scope)
            yield from pa.table(
                result | {"_block": np.full(len(block), block_id)}
            ).to_batches()

    return nodes.mapInArrow(resolve_partition, schema)


def _traverse_marked_ancestors(
    nodes: DataFrame,
    portals: DataFrame | None,
    traverse: Callable[[pa.Table], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Group marked nodes, the given portals and their ancestors by block, and apply `traverse`."""
    required_columns = dict.fromkeys(
        ["_block", "_row", "_parent_row", "_start", *schema.names]
    )
    required_columns = [name for name in required_columns if name in nodes.columns]
    subtree_has_mark = F.col("_far").isNotNull()
    if portals is None:
        df = nodes.filter(subtree_has_mark).select(required_columns)
    else:
        portal_trees = portals.select(
            "_block", "_tree", F.lit(True).alias("_entered")
        ).distinct()
        df = (
            nodes.join(portal_trees, ["_block", "_tree"], "left")
            .filter(subtree_has_mark | F.col("_entered"))
            .select(required_columns)
            .unionByName(portals.drop("_tree"), allowMissingColumns=True)
        )
    output_columns = schema.names

    def traverse_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in traverse(pa.Table.from_batches(list(batches))):
            yield from chunk.select(output_columns).to_batches()

    return df.groupBy("_block").applyInArrow(traverse_block, schema.toNullable())
