"""Extract reply chains from stored groups.

A group contains whole conversations, including branches that lead to other targets. A *chain* starts
at a comment that links to the group's own target and follows its parents within the group until
one is missing. Cyclic and single-comment chains are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.text import null_to_empty
from threadtrail.operators import payloads
from threadtrail.operators.forest import BROKEN, LOOP, Forest
from threadtrail.operators.ordering import concat_text_by_group
from threadtrail.scratch import materialize

# Comment fields required to render a group's graph.
GRAPH_FIELDS = ("parent_id", "author", "body", "score", "subreddit", "match")


def _build_chain_forest(chunks: DataFrame, extra_columns: Sequence[str]) -> Forest:
    comments = payloads.parse_stored_comments(
        chunks, ["parent_id", "post_id", "match", *extra_columns]
    )
    links_to_target = F.col("match") == F.col("match_group")
    return Forest(
        comments,
        "parent_id",
        extra_columns,
        near=["post_id"],
        scope=["match_group"],
        marked=links_to_target,
    )


def build_target_chains(chunks: DataFrame) -> DataFrame:
    """Return one row per chain (``seed_id``) and comment, with its distance from the seed in ``hop``."""
    chains = _build_chain_forest(chunks, ["parent_id", "subreddit"]).paths(
        F.col("depth") > 0
    )
    return chains.select(
        "match_group", "seed_id", "hop", "id", "parent_id", "subreddit"
    )


def get_chain_comments(chunks: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Return ``match_group``, ``id`` and `extra_columns` for each distinct comment in a chain."""
    chain_comments = (
        _build_chain_forest(chunks, extra_columns)
        .above_marks()
        .filter(F.col("mark_depth") > 0)
    )
    return chain_comments.select("match_group", "id", *extra_columns)


def build_source_clusters(chunks: DataFrame) -> DataFrame:
    """Group each target's chain comment ids by the community they were posted in."""
    comments = get_chain_comments(chunks, ["subreddit"]).select(
        "match_group",
        null_to_empty("subreddit").alias("subreddit"),
        F.col("id").alias("comment_ids"),
    )
    keys = ["match_group", "subreddit"]
    return concat_text_by_group(
        materialize(comments), keys, "comment_ids", ",", n_comments=F.lit(1)
    )


def audit_groups(chunks: DataFrame) -> DataFrame:
    """Count the invalid lines and comments that prevent each target's group from being rendered."""
    is_incomplete = F.exists(F.array(*GRAPH_FIELDS), F.isnull)
    comments = payloads.parse_stored_comments(chunks, ["post_id", *GRAPH_FIELDS])
    comments = comments.withColumn("incomplete", is_incomplete)
    is_dangling = (
        (F.col("status") == BROKEN)
        & (F.col("depth") == 0)
        & ~fields.is_post_id("missing_id")
    )
    quality_metrics = (
        Forest(
            comments,
            "parent_id",
            ["n_copies", "incomplete"],
            near=["post_id"],
            scope=["match_group"],
        )
        .ancestry()
        .groupBy("match_group")
        .agg(
            F.count("*").alias("n_comments"),
            F.sum(F.col("n_copies") - 1).alias("n_replaced"),
            F.count_if("incomplete").alias("n_incomplete"),
            F.count_if(is_dangling).alias("n_dangling"),
            F.count_if(F.col("status") == LOOP).alias("n_looping"),
        )
    )
    line_counts = chunks.groupBy("match_group").agg(
        F.sum(payloads.count_lines()).alias("n_lines")
    )
    error_columns = [
        "n_unreadable",
        "n_replaced",
        "n_incomplete",
        "n_dangling",
        "n_looping",
    ]
    is_healthy = (F.col("n_comments") > 0) & (F.greatest(*error_columns) == 0)
    return (
        line_counts.join(quality_metrics, "match_group", "left")
        .fillna(0)
        .withColumn(
            "n_unreadable", F.col("n_lines") - F.col("n_comments") - F.col("n_replaced")
        )
        .select(
            "match_group", "n_comments", *error_columns, is_healthy.alias("healthy")
        )
    )
