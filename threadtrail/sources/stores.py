"""Keyed tables maintained by the jobs.

Paths never depend on a target's name alone, so names that differ only in case or leading zeros, or
are hundreds of characters long, work on every file system.
"""

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.operators import payloads
from threadtrail.operators.comments import deduplicate_comments
from threadtrail.operators.membership import build_duplicate_key_filter
from threadtrail.scratch import materialize
from threadtrail.sources.versioned import KeyedTable

_READABLE_LENGTH = 32


def id_range(id_col: str) -> Column:
    """Drop the last four digits of a base-36 id, leaving a prefix shared by 1.7 million consecutive ids.

    Bucketing by this prefix confines a batch of recent comments to a few buckets.
    """
    return F.left(id_col, F.length(id_col) - 4)


class CommentTable(KeyedTable):
    """A table holding the most recently fetched record for each comment id."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        super().__init__(spark, path, ["id"], id_range("id"), n_buckets)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose id is in `keys_df`. Ids are unique here, so there is no key skew."""
        return self.read_near(keys_df).join(
            keys_df.select("id").distinct(), "id", "left_semi"
        )

    def news_among(self, source_df: DataFrame) -> DataFrame:
        """Return the source rows a merge would insert or update, one per id, with their ``action``.

        Only duplicate or existing ids need conflict resolution, so the other rows aren't shuffled.
        """
        source_df = materialize(source_df)
        # Wrapped in a struct, a null timestamp sorts lowest and is distinguishable from a missing row.
        recency = F.struct("retrieved_on")
        existing_recency = F.col("held")
        candidates_df = self.read_near(source_df) if self.exists else source_df.limit(0)
        existing_df = candidates_df.select("id", recency.alias("held"))
        has_conflict = build_duplicate_key_filter(
            source_df.select("id").union(existing_df.select("id")), "id"
        )
        latest_df = deduplicate_comments(
            source_df.filter(has_conflict), break_ties=True
        )
        action = F.when(existing_recency.isNull(), "inserted").when(
            recency > existing_recency, "updated"
        )
        joined_df = latest_df.join(
            existing_df.filter(has_conflict), "id", "left"
        ).withColumn("action", action)
        resolved_df = materialize(
            joined_df.filter(F.col("action").isNotNull()).drop("held")
        )
        return resolved_df.unionByName(
            source_df.filter(~has_conflict).withColumn("action", F.lit("inserted"))
        )

    def take(self, changes_df: DataFrame) -> None:
        """Commit the changes returned by `news_among`."""
        self.upsert(
            changes_df.drop("action"),
            replacing=changes_df.filter(F.col("action") == "updated"),
        )

    def merge(self, source_df: DataFrame) -> DataFrame:
        """Insert new ids and update existing ones from newer records. Return ``id`` and ``action``."""
        changes_df = self.news_among(source_df)
        self.take(changes_df)
        return changes_df.select("id", "action")

    def read_with_actions(
        self, actions_df: DataFrame, version_before: int
    ) -> DataFrame:
        """Read all rows with their ``action`` (default ``kept``) in a merge started at `version_before`."""
        unchanged_df, written_df = self.read_split(version_before)
        labelled_df = written_df.join(actions_df, "id", "left").unionByName(
            unchanged_df, allowMissingColumns=True
        )
        return labelled_df.fillna({"action": "kept"})


class _TargetKeyedStore(KeyedTable):
    KEYS = ("match_group",)

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        super().__init__(spark, path, self.KEYS, F.col("match_group"), n_buckets)

    def read_target(self, target: str) -> DataFrame:
        """Read one target's rows, scanning only its bucket."""
        keys_df = self.files.spark.range(1).select(F.lit(target).alias("match_group"))
        return self.read_near(keys_df).filter(F.col("match_group") == target)


class GroupTable(_TargetKeyedStore):
    """Conversations grouped by target, with one row per target and comment."""

    KEYS = ("match_group", "id")


class GroupStore(_TargetKeyedStore):
    """One payload per target, stored in chunks, with the ``edition`` (run or month) that wrote it."""

    def load(self, exported_df: DataFrame) -> None:
        """Upsert externally published payloads byte for byte, with a null edition."""
        null_edition = F.lit(None).cast("string").alias("edition")
        self.upsert(exported_df.select("match_group", "payload", null_edition))

    def payloads(self, targets_df: DataFrame) -> DataFrame:
        """Return the assembled payloads for the targets in `targets_df`."""
        return payloads.assemble_payloads(self.lookup(targets_df))


class GraphStore(_TargetKeyedStore):
    """One DOT document per target, stored as one row per statement."""

    def stream(self, target: str) -> Iterator[str]:
        """Yield a target's document in ordered chunks, fetching one partition at a time."""
        sorted_df = self.read_target(target).orderBy("position").select("text")
        for index, statement in enumerate(sorted_df.toLocalIterator()):
            yield f"\n{statement.text}" if index else statement.text

    def document(self, target: str) -> str | None:
        """Return a target's full document, which must fit in driver memory."""
        return "".join(self.stream(target)) or None

    def write_files(self, folder: str) -> None:
        """Write the documents as text under a new folder, each in its `document_folder`.

        A document is its part files concatenated in name order, so it need not fit in a single task.
        """
        target = F.col("match_group")
        prefix = F.left(F.regexp_replace(target, r"\W", ""), F.lit(_READABLE_LENGTH))
        graphs_df = self.read().withColumn(
            "graph", F.concat(prefix, F.lit("-"), F.sha2(target, 256))
        )
        sorted_df = graphs_df.repartitionByRange(
            "graph", "position"
        ).sortWithinPartitions("graph", "position")
        sorted_df.select("graph", "text").write.partitionBy("graph").text(
            folder, lineSep="\n"
        )

    @staticmethod
    def document_folder(target: str) -> str:
        """Return a target's `write_files` folder: a sanitized name prefix plus a hash of the full name."""
        prefix = re.sub(r"\W", "", target, flags=re.ASCII)[:_READABLE_LENGTH]
        return f"graph={prefix}-{hashlib.sha256(target.encode()).hexdigest()}"
