"""Jobs that group conversations by target and publish the groups to the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.functions.links import WHOLE_BODY, LinkRule
from threadtrail.operators import payloads
from threadtrail.operators.comments import annotate, deduplicate_comments
from threadtrail.operators.conversations import (
    get_conversation_members,
    get_conversation_targets,
    group_conversations_by_target,
    group_members_by_target,
)
from threadtrail.operators.requests import count_requests_by_name
from threadtrail.operators.skew import filter_by_keys
from threadtrail.scratch import release_materialized, materialize, scratch_scope
from threadtrail.sources import archives
from threadtrail.sources.key_value import KeyValueWriter, write_payloads
from threadtrail.sources.stores import GroupStore, GroupTable
from threadtrail.sources.versioned import VersionedTable

MONTHS_PER_COMMIT = 24


def materialize_dump_comments(
    raw_comments: DataFrame, rule: LinkRule = WHOLE_BODY, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated comments that belong to a thread, materialized so dumps are read only once."""
    latest_comments = deduplicate_comments(
        annotate(raw_comments, rule, scope), scope, break_ties=True
    )
    return materialize(latest_comments.filter("in_thread"))


def write_group_table(comments: DataFrame, path: str, min_hops: int = 1) -> GroupTable:
    """Overwrite the table at `path` with the conversations in `comments`, bucketed by target."""
    table = GroupTable(comments.sparkSession, path)
    with scratch_scope(comments.sparkSession):
        table.overwrite(group_conversations_by_target(comments, min_hops))
    return table


def publish_groups(
    groups: DataFrame, store: GroupStore | KeyValueWriter, edition: str | None = None
) -> None:
    """Upsert the payload of each target in `groups`, leaving other targets unchanged."""
    if isinstance(store, GroupStore):
        store.upsert(
            payloads.to_payload_chunks(
                groups, F.lit(edition).cast("string").alias("edition")
            )
        )
    else:
        write_payloads(materialize(payloads.to_payload_chunks(groups)), store)


def publish_dump(
    spark: SparkSession,
    input_path: str,
    store: str | KeyValueWriter,
    checkpoint_dir: str | None = None,
    edition: str | None = None,
    rule: LinkRule = WHOLE_BODY,
    min_hops: int = 1,
) -> None:
    """Group the conversations of one JSON Lines dump and publish them.

    `store` is either the path of a `GroupStore`, which is updated in a single commit, or a custom writer.
    Intermediate results go to `checkpoint_dir`, which defaults to the session's ``spark.checkpoint.dir``.
    Pass the dump's month as `edition` to stop a later `Backfill` from overwriting its groups with older ones.
    """
    with scratch_scope(spark, checkpoint_dir):
        raw_comments = archives.parse_comments_with_id(
            archives.read_lines(spark, input_path)
        )
        groups = group_conversations_by_target(
            materialize_dump_comments(raw_comments, rule), min_hops
        )
        publish_groups(
            groups,
            GroupStore(spark, store) if isinstance(store, str) else store,
            edition,
        )


def publish_dumps(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    writer: KeyValueWriter,
    rule: LinkRule = WHOLE_BODY,
    min_hops: int = 1,
) -> DataFrame:
    """Publish one or more dumps to an external store as if each were processed separately, in order.

    The dumps are grouped in parallel and only the last group per target is written. Each key is set
    once, so rerunning after an interruption is idempotent. Returns each published target
    (``match_group``) with the zero-based index of its ``dump``.
    """
    paths = [dump_paths] if isinstance(dump_paths, str) else dump_paths
    scope = ["dump"]
    lines = archives.read_lines(spark).withColumn("dump", F.lit(0))
    for dump_index, path in enumerate(paths):
        lines = lines.union(
            archives.read_lines(spark, path).withColumn("dump", F.lit(dump_index))
        )
    comments = materialize_dump_comments(
        archives.parse_comments_with_id(lines, "dump"), rule, scope
    )
    members = get_conversation_members(comments, min_hops, scope=scope)
    targets = get_conversation_targets(members, scope)
    last_dump_by_target = materialize(
        targets.groupBy("match_group").agg(F.max("dump").alias("dump"))
    )
    latest_targets = filter_by_keys(
        targets, last_dump_by_target, last_dump_by_target.columns
    )
    publish_groups(
        group_members_by_target(comments, members, scope, latest_targets), writer
    )
    release_materialized(comments, members)
    return last_dump_by_target


class Backfill:
    """Publishes every archive in a directory as if each month were processed separately, oldest first.

    Months are grouped in parallel in one Spark job, each as an independent reply forest, and only the
    latest group per target is written. A ledger tracks the targets produced by each month and which
    months are finished. It is committed after the store, so a failure between the two commits only
    causes reprocessing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store_path: str,
        ledger_path: str,
        rule: LinkRule = WHOLE_BODY,
        min_hops: int = 1,
    ):
        self._spark = spark
        self._source = source
        self._rule = rule
        self._min_hops = min_hops
        self.store = GroupStore(spark, store_path)
        self.ledger = VersionedTable(spark, ledger_path, partition_by="month")

    @property
    def finished_months(self) -> list[str]:
        return self.ledger.notes.get("finished", [])

    def run(self, months_per_commit: int = MONTHS_PER_COMMIT) -> list[str]:
        """Publish all pending months and return them."""
        available_months = archives.list_available_months(self._spark, self._source)
        pending_months = sorted(set(available_months) - set(self.finished_months))
        for start in range(0, len(pending_months), months_per_commit):
            self._publish(pending_months[start : start + months_per_commit])
        if not self.ledger.exists:
            self._publish([])
        return pending_months

    def _publish(self, months: list[str]) -> None:
        scope = ["month"]
        with scratch_scope(self._spark):
            lines = archives.read_month_lines(self._spark, self._source, months)
            comments = materialize_dump_comments(
                archives.parse_comments_with_id(lines, "month"), self._rule, scope
            )
            members = get_conversation_members(comments, self._min_hops, scope=scope)
            targets = get_conversation_targets(members, scope)
            target_months = materialize(
                targets.select("month", "match_group").distinct()
            )

            latest_targets = filter_by_keys(
                targets, self._newest(target_months), ["month", "match_group"]
            )
            groups = group_members_by_target(comments, members, scope, latest_targets)
            self.store.upsert(
                payloads.to_payload_chunks(groups, F.col("month").alias("edition"))
            )

            finished_months = sorted([*self.finished_months, *months])
            self.ledger.overwrite_partitions(
                target_months, months, finished=finished_months
            )

    def _newest(self, target_months: DataFrame) -> DataFrame:
        """Return the latest month per target, including later months already in the store."""
        if self.store.exists:
            stored_chunks = self.store.read_near(target_months).withColumnRenamed(
                "edition", "month"
            )
            stored_months = stored_chunks.filter(archives.is_month("month")).select(
                *target_months.columns
            )
            target_months = target_months.union(stored_months)
        return target_months.groupBy("match_group").agg(F.max("month").alias("month"))

    def summary(self) -> DataFrame:
        """Return each stored target's latest source month, number of source months and line count."""
        chunks_by_target = self.store.read().groupBy("match_group")
        line_counts = chunks_by_target.agg(
            F.sum(payloads.count_lines()).alias("n_lines")
        )
        ledger_by_target = self.ledger.read().groupBy("match_group")
        month_stats = ledger_by_target.agg(
            F.max("month").alias("month"), F.count("*").alias("n_months")
        )
        target_stats = line_counts.join(month_stats, "match_group", "left").fillna(0)
        return target_stats.select("match_group", "month", "n_months", "n_lines")


def fill_missing_groups(
    comments: DataFrame, requests: DataFrame, store_path: str, min_hops: int = 1
) -> DataFrame:
    """Build and insert groups for requested names that are missing from the store.

    Returns one row per missing name with the size of its group and whether it was ``inserted``.
    """
    store = GroupStore(comments.sparkSession, store_path)
    missing_names = materialize(store.absent(count_requests_by_name(requests)))
    members = get_conversation_members(comments, min_hops)
    targets = filter_by_keys(
        get_conversation_targets(members), missing_names, ["match_group"]
    )
    target_members = materialize(filter_by_keys(members, targets, ["component"]))
    groups = materialize(
        group_members_by_target(comments, target_members, targets=targets)
    )
    store.append(
        payloads.to_payload_chunks(groups, F.lit("on-demand").alias("edition"))
    )

    group_sizes = groups.groupBy("match_group").agg(
        F.count_if(F.col("id") == F.col("component")).alias("n_conversations"),
        F.count("*").alias("n_lines"),
    )
    report = missing_names.join(group_sizes, "match_group", "left").fillna(0)
    return report.withColumn("inserted", F.col("n_lines") > 0)
