"""Associations between a target and the other targets and terms in its conversations.

`comments` is the result of `threadtrail.operators.comments.get_thread_comments`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.text import terms
from threadtrail.operators.conversations import (
    get_conversation_members,
    with_comment_columns,
)
from threadtrail.operators.cooccurrence import count_cooccurrences
from threadtrail.operators.groups import get_component_targets
from threadtrail.operators.sizing import materialize_for_size_stats
from threadtrail.operators.skew import (
    fan_out_join,
    salted_join,
    top_n_per_group,
    with_group_totals,
)
from threadtrail.scratch import materialize


def find_co_recommended_targets(comments: DataFrame) -> DataFrame:
    """Return target pairs that co-occur in a conversation, with their ``lift`` (observed / expected)."""
    members = get_conversation_members(comments)
    n_conversations = members.filter(F.col("id") == F.col("component")).count()
    targets = materialize(get_component_targets(members))
    target_counts = targets.groupBy("match_group").count()

    pairs = materialize(count_cooccurrences(targets, ["component"], "match_group"))
    pairs = pairs.toDF("target_a", "target_b", "n_both")
    for side in ("a", "b"):
        pairs = salted_join(
            pairs, target_counts.toDF(f"target_{side}", f"n_{side}"), [f"target_{side}"]
        )
    lift = (
        F.col("n_both")
        * float(n_conversations)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select(
        "target_a", "target_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def count_conversation_terms(comments: DataFrame, members: DataFrame) -> DataFrame:
    """Count occurrences (``n_uses``) of each ``term`` per conversation, excluding linking comments."""
    non_link_comments = with_comment_columns(
        members.filter(F.col("match") == ""), comments
    )
    tokens = non_link_comments.select(
        "component", F.explode(terms("body")).alias("term")
    )
    return tokens.groupBy("component", "term").agg(F.count("*").alias("n_uses"))


def rank_lead_in_terms(comments: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` terms per target by TF-IDF, treating its conversations as one document.

    Terms are aggregated per conversation first, so only the counts are replicated for each target.
    """
    members = get_conversation_members(comments)
    conversation_terms = materialize(count_conversation_terms(comments, members))
    term_counts = materialize(
        fan_out_join(
            conversation_terms,
            materialize_for_size_stats(get_component_targets(members)),
            ["component"],
        )
        .groupBy("match_group", "term")
        .agg(F.sum("n_uses").alias("n_uses"))
    )
    n_groups = term_counts.select("match_group").distinct().count()
    weighted = with_group_totals(
        term_counts, ["term"], n_targets=F.count("*")
    ).withColumn("weight", F.col("n_uses") * F.log(n_groups / F.col("n_targets")))
    # Round so that weights differing only by floating-point error are treated as ties.
    rank_order = [F.round("weight", 6).desc(), "term"]
    top_terms = top_n_per_group(weighted, ["match_group"], rank_order, n)
    return top_terms.select(
        "match_group", "rank", "term", "n_uses", "n_targets", "weight"
    )
