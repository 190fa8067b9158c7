"""Incremental refresh of conversations grouped by target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.functions.links import WHOLE_BODY, LinkRule
from threadtrail.operators.comments import annotate
from threadtrail.operators.conversations import (
    group_members_by_target,
    get_seeds_and_ancestors,
    build_reply_forest,
)
from threadtrail.operators.membership import KeyFilter
from threadtrail.operators.skew import salted_join
from threadtrail.schema import GROUP_COLUMNS
from threadtrail.scratch import materialize
from threadtrail.sources.stores import CommentTable, id_range
from threadtrail.sources.versioned import KeyedTable

# The comment columns required to identify conversations.
_THREAD_STRUCTURE_COLUMNS = ("id", "reply_to", "in_thread", "post_id", "match")


class IncrementalGroups:
    """Incrementally maintains a group table and its source comment table under one directory.

    Every stored comment has an ``anchor``: its top-level comment, its missing ancestor, or a comment
    in the cycle it descends from. Incoming records can only affect the threads they belong to, reply
    to or supply a missing parent for. An anchor-to-comment index finds those threads in three lookups
    regardless of depth, and only they are read and regrouped.

    Anchors are stored in a separate table, so threads can be found and re-anchored without reading
    comment bodies. A body is shuffled only into the comment table and the groups that include it.

    The comment table is committed last. If a run fails before then, the same records are still treated
    as new, and reapplying them produces the same groups and comments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LinkRule = WHOLE_BODY,
        min_hops: int = 1,
    ):
        # Bucket by id range: bucketing by target would force a full scan for any sizable batch.
        self.groups = KeyedTable(
            spark, f"{path}/groups", ["id", "match_group"], id_range("id")
        )
        self.comments = CommentTable(spark, f"{path}/comments")
        self._anchors = KeyedTable(spark, f"{path}/anchors", ["id"], id_range("id"))
        self._anchored = KeyedTable(
            spark, f"{path}/anchored", ["anchor"], id_range("anchor")
        )
        self._rule = rule
        self._min_hops = min_hops

    def apply(self, raw_comments: DataFrame) -> DataFrame:
        """Apply a batch of new or refetched raw comments, which may arrive in any order.

        Returns the modified group rows, with ``change`` set to ``added``, ``changed`` or ``removed``.
        """
        updates = self.comments.news_among(annotate(raw_comments, self._rule))
        affected_comments, full_rows = self._with_their_threads(updates)

        forest = build_reply_forest(affected_comments.filter("in_thread"), ["anchor"])
        new_groups = group_members_by_target(
            full_rows, get_seeds_and_ancestors(forest, self._min_hops).drop("anchor")
        )
        changes = materialize(self._changes(affected_comments, new_groups))
        upsert_rows = changes.filter(F.col("change") != "removed").drop("change")
        self.groups.upsert(
            upsert_rows, replacing=changes.filter(F.col("change") != "added")
        )

        thread_anchors = forest.ancestry().select(
            "id", "anchor", F.coalesce("missing_id", "top_id", "id")
        )
        unthreaded_anchors = affected_comments.filter(~F.col("in_thread")).select(
            "id", "anchor", "id"
        )
        anchors = thread_anchors.union(unthreaded_anchors).toDF(
            "id", "former", "anchor"
        )
        changed_anchors = materialize(
            anchors.filter(~F.col("anchor").eqNullSafe(F.col("former")))
        )
        self._anchored.append(changed_anchors.select("anchor", "id"))
        # Every later read joins the delete markers, so write them only for comments that had an anchor.
        self._anchors.upsert(
            changed_anchors.drop("former"),
            replacing=changed_anchors.dropna(subset="former"),
        )
        self.comments.take(updates)
        return changes

    def _with_their_threads(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the updates and the other comments in the affected threads as two DataFrames.

        The first has the thread structure columns and the currently stored ``anchor``. The second has
        the full rows and may include additional comments.
        """
        structure = updates.select(*_THREAD_STRUCTURE_COLUMNS)
        full_rows = updates.drop("action")
        if self.comments.exists and not self._anchors.exists:
            # Migrate from earlier releases, which stored anchors in the comment table.
            self._anchors.overwrite(self.comments.read().select("id", "anchor"))
        if not self._anchors.exists:
            return structure.withColumn("anchor", F.lit(None).cast("string")), full_rows

        lookup_ids = updates.select(
            F.explode(F.array("id", "reply_to")).alias("id")
        ).dropna()
        stored_anchors = materialize(
            self._anchors.read_near(lookup_ids).join(
                lookup_ids.distinct(), "id", "left_semi"
            )
        )
        structure = structure.join(stored_anchors, "id", "left")
        if not self.comments.exists:
            return materialize(structure), full_rows

        anchors = stored_anchors.select("anchor").distinct().union(updates.select("id"))
        index_rows = materialize(
            salted_join(
                self._anchored.read_near(anchors), anchors, ["anchor"], "left_semi"
            )
        )
        is_candidate = KeyFilter(index_rows, "id").passes("id")
        # The index is append-only, so filter out stale entries for comments whose anchor has changed.
        current_anchors = (
            self._anchors.read_near(index_rows)
            .filter(is_candidate)
            .join(index_rows, ["id", "anchor"], "left_semi")
        )
        updated_ids = updates.filter(F.col("action") == "updated").select("id")
        stored_comments = (
            self.comments.read_near(index_rows)
            .filter(is_candidate)
            .select(full_rows.columns)
        )
        stored_comments = stored_comments.join(updated_ids, "id", "left_anti")
        stored_structure = stored_comments.select(*_THREAD_STRUCTURE_COLUMNS).join(
            current_anchors, "id"
        )
        return materialize(
            structure.unionByName(stored_structure)
        ), full_rows.unionByName(stored_comments)

    def _changes(
        self, affected_comments: DataFrame, new_groups: DataFrame
    ) -> DataFrame:
        if not self.groups.exists:
            return new_groups.withColumn("change", F.lit("added"))
        keys = self.groups.keys
        row_struct = F.struct(*GROUP_COLUMNS)
        old_groups = salted_join(
            self.groups.read_near(affected_comments),
            affected_comments.select("id"),
            ["id"],
            "left_semi",
        )
        joined = old_groups.select(*keys, row_struct.alias("before")).join(
            new_groups.select(*keys, row_struct.alias("after")), keys, "full"
        )
        change_type = (
            F.when(F.col("before").isNull(), "added")
            .when(F.col("after").isNull(), "removed")
            .when(F.col("before") != F.col("after"), "changed")
        )
        diff = joined.select(
            F.coalesce("after", "before").alias("row"), change_type.alias("change")
        )
        return diff.filter(F.col("change").isNotNull()).select("row.*", "change")
