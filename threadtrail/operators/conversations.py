"""Build conversations: reply trees pruned to the chains that lead to a link.

A *seed* is a linking comment with an unbroken, acyclic path of at least `min_hops` hops to a
top-level comment. A *conversation* consists of a top-level comment, its descendant seeds and all
comments between them. It is identified by ``component``, the top-level comment's id.

`comments` is always the result of `threadtrail.operators.comments.get_thread_comments`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import has_link
from threadtrail.functions.text import replace_newlines
from threadtrail.operators.forest import ROOTED, Forest
from threadtrail.operators.groups import get_component_targets
from threadtrail.operators.membership import KeyFilter
from threadtrail.operators.sizing import materialize_for_size_stats
from threadtrail.operators.skew import (
    fan_out_join,
    salted_join,
    top_n_per_group,
    with_group_totals,
)
from threadtrail.schema import CONVERSATION_COLUMNS, GROUP_COLUMNS, LINKED_COLUMNS
from threadtrail.scratch import materialize

UNKNOWN_MONTH = "unknown"


def build_reply_forest(
    comments: DataFrame, keep: Sequence[str] = (), scope: Sequence[str] = ()
) -> Forest:
    """Build a forest rooted at the top-level comments, with linking comments marked."""
    return Forest(
        comments,
        "reply_to",
        ["match", *keep],
        near=["post_id"],
        scope=scope,
        marked=has_link(),
    )


def is_seed(min_hops: int = 1) -> Column:
    """Return a predicate that selects seeds from the output of `Forest.ancestry`."""
    return has_link() & (F.col("status") == ROOTED) & (F.col("depth") >= min_hops)


def get_seeds_and_ancestors(forest: Forest, min_hops: int = 1) -> DataFrame:
    """Return the seeds of a `build_reply_forest` result and their ancestors, with their ``component``."""
    leads_to_seed = (F.col("status") == ROOTED) & (F.col("mark_depth") >= min_hops)
    members = forest.above_marks().filter(leads_to_seed).drop("status", "mark_depth")
    return materialize(members.withColumnRenamed("top_id", "component"))


def get_conversation_members(
    comments: DataFrame,
    min_hops: int = 1,
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``id``, ``component``, ``match`` and the `keep` columns for each conversation comment."""
    return get_seeds_and_ancestors(build_reply_forest(comments, keep, scope), min_hops)


def with_comment_columns(
    selected: DataFrame,
    comments: DataFrame,
    scope: Sequence[str] = (),
    ids: DataFrame | None = None,
) -> DataFrame:
    """Enrich a narrow DataFrame of distinct ids with the remaining columns from `comments`.

    The ids are read twice. If `selected` is expensive to compute, pass a cheaper source of them as `ids`.
    """
    join_keys = [*scope, "id"]
    key_filter = KeyFilter(selected if ids is None else ids, *join_keys)
    comment_details = comments.drop(
        *(name for name in selected.columns if name not in join_keys)
    )
    # The filter is pushed down below deduplication, so far less text is shuffled.
    return selected.join(
        comment_details.filter(key_filter.passes(*join_keys)), join_keys
    )


def trim_to_link_paths(comments: DataFrame, min_hops: int = 1) -> DataFrame:
    """Return the seeds and their ancestors, without duplicates."""
    members = get_conversation_members(comments, min_hops)
    return with_comment_columns(members, comments).select(*LINKED_COLUMNS)


def build_linked_conversations(comments: DataFrame, min_hops: int = 1) -> DataFrame:
    """Return one row per conversation comment, with the conversation's size in ``count``."""
    members = get_conversation_members(comments, min_hops)
    members_with_size = with_group_totals(members, ["component"], count=F.count("*"))
    return with_comment_columns(members_with_size, comments, ids=members).select(
        *CONVERSATION_COLUMNS
    )


def get_conversation_targets(
    members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each conversation's targets (``match_group``), size (``count``) and ``load``.

    ``load`` is the conversation's total row count across all groups. Each window partition has one row
    per target, and the number of targets is at most the square root of the load.
    """
    keys = [*scope, "component"]
    window = Window.partitionBy(*keys)
    count = F.sum("count").over(window)
    n_targets = F.count_if(has_link()).over(window)
    target_sizes = (
        members.groupBy(*keys, "match")
        .count()
        .withColumns({"count": count, "load": count * n_targets})
    )
    return materialize_for_size_stats(
        target_sizes.filter(has_link()).withColumnRenamed("match", "match_group")
    )


def group_members_by_target(
    comments: DataFrame,
    members: DataFrame,
    scope: Sequence[str] = (),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Build the output of `group_conversations_by_target` from a `get_conversation_members` result.

    To build only some groups, pass the matching subset of `get_conversation_targets` as `targets`.
    """
    join_keys = [*scope, "component"]
    targets = (
        get_conversation_targets(members, scope)
        if targets is None
        else materialize_for_size_stats(targets)
    )
    enriched = with_comment_columns(members, comments, scope)
    load = targets.select(*join_keys, "load").distinct()
    return fan_out_join(
        enriched, targets.drop("load"), join_keys, members, load
    ).select(*scope, *GROUP_COLUMNS)


def group_conversations_by_target(
    comments: DataFrame, min_hops: int = 1, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each conversation's comments once per target (``match_group``) that it links to."""
    return group_members_by_target(
        comments, get_conversation_members(comments, min_hops, scope=scope), scope
    )


def build_root_paths(comments: DataFrame, min_hops: int = 1) -> DataFrame:
    """Return one row per seed and comment on its path to the top-level comment, including both ends."""
    paths = build_reply_forest(comments).paths(
        is_seed(min_hops), target="match", depth="depth", root_id="top_id"
    )
    return paths.select("seed_id", "target", "id", "hop", "depth", "root_id")


def build_chain_transcripts(comments: DataFrame) -> DataFrame:
    """Format each seed's path as text, with one ``author: body`` line per comment from root to seed."""
    forest = build_reply_forest(comments, ["subreddit"])
    paths = materialize(
        forest.paths(is_seed(), target="match", source="subreddit").drop(
            "match", "subreddit"
        )
    )
    line = F.concat(
        replace_newlines("author"), F.lit(": "), replace_newlines("body")
    ).alias("line")
    lines = with_comment_columns(paths.select("id").distinct(), comments).select(
        "id", line
    )
    sorted_path = F.sort_array(F.collect_list(F.struct("hop", "id", "line")), asc=False)
    return (
        salted_join(paths, lines, ["id"])
        .groupBy("seed_id", "target", "source")
        .agg(
            F.count("*").alias("n_comments"),
            F.array_join(sorted_path["id"], ">").alias("path"),
            F.array_join(sorted_path["line"], "\n").alias("transcript"),
        )
    )


def month_boundary_losses(comments: DataFrame) -> DataFrame:
    """Count the seeds and targets that would be missed by processing each month in isolation.

    A seed is retained if and only if it is still a seed when the forest is partitioned by month, so
    paths don't need to be enumerated.
    """
    month = F.coalesce(fields.utc_month(F.col("time")), F.lit(UNKNOWN_MONTH))
    comments_with_month = comments.withColumn("month", month)
    members = get_conversation_members(comments_with_month, keep=["reply_to", "month"])
    monthly_forest = Forest(
        members, "reply_to", ["match", "reply_to"], near=["component"], scope=["month"]
    )
    seeds = monthly_forest.ancestry().filter(has_link() & F.col("reply_to").isNotNull())
    is_lost = (F.col("month") == UNKNOWN_MONTH) | (F.col("status") != ROOTED)
    return (
        seeds.groupBy("month", "match")
        .agg(F.count("*").alias("seeds"), F.count_if(is_lost).alias("lost"))
        .groupBy("month")
        .agg(
            F.sum("seeds").alias("n_seeds"),
            F.sum("lost").alias("n_lost"),
            F.count("*").alias("n_targets"),
            F.count_if(F.col("lost") == F.col("seeds")).alias("n_targets_lost"),
        )
    )


def get_top_conversations(comments: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` conversations per target, ranked by the total score of their links to it."""
    members = get_conversation_members(comments, keep=["score", "subreddit"])
    conversation_stats = members.groupBy("component").agg(
        F.max(F.when(F.col("id") == F.col("component"), F.col("subreddit"))).alias(
            "source"
        ),
        F.count("*").alias("n_comments"),
        fields.total("score").alias("total_score"),
    )
    link_stats = (
        members.filter(has_link())
        .groupBy("component", F.col("match").alias("match_group"))
        .agg(F.count("*").alias("n_links"), fields.total("score").alias("link_score"))
    )
    rank_order = [F.desc("link_score"), F.desc("total_score"), "component"]
    scored = salted_join(link_stats, conversation_stats, ["component"])
    return top_n_per_group(scored, ["match_group"], rank_order, n).select(
        "match_group",
        "rank",
        "component",
        "source",
        "n_comments",
        "n_links",
        "link_score",
        "total_score",
    )


def sample_conversations(
    comments: DataFrame, size: int = 3, seed: int = 0
) -> DataFrame:
    """Return the comments of `size` conversations per target, sampled uniformly without replacement.

    Sampling selects the smallest seeded hashes, so it doesn't depend on row order or partitioning.
    """
    members = get_conversation_members(comments)
    candidates = get_component_targets(members)
    sample_hash = F.xxhash64(F.lit(seed), "match_group", "component")
    sampled = top_n_per_group(
        candidates, ["match_group"], [sample_hash, "component"], size
    )
    totals = candidates.groupBy("match_group").agg(
        F.count("*").alias("n_conversations")
    )
    sampled_with_totals = materialize(sampled.join(totals, "match_group"))
    return fan_out_join(
        members.select("id", "component"), sampled_with_totals, ["component"]
    ).select("match_group", "id", "component", "n_conversations")
