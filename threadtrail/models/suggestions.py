"""Community recommendations for authors and link prediction for communities.

Both models use *transition counts*: how often an author's consecutive comments are in two different
communities. Unlike author co-occurrence, this needs one row per comment, however many communities an author
is active in. Unscored candidates rank last, by popularity. The results are the exact top N, computed
without cross joining subjects and candidates.

`comments` is the result of `threadtrail.operators.comments.get_current_comments`. Only comments written
before `cutoff` (epoch seconds) are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.links import has_link
from threadtrail.operators.audiences import get_community_visits
from threadtrail.operators.ordering import with_previous_row, with_row_number
from threadtrail.operators.sizing import estimate_task_count
from threadtrail.operators.skew import (
    filter_by_keys,
    salted_join,
    top_n_per_group,
    with_group_totals,
)
from threadtrail.scratch import release_materialized, materialize

# Added to a community's total transition count, so a neighbour seen once or twice gets a small share.
SHRINKAGE = 10


def _count_interactions(df: DataFrame, subject_col: str, item_col: str) -> DataFrame:
    return materialize(
        df.groupBy(subject_col, item_col).count().toDF("subject", "item", "n")
    )


def _compute_item_popularity(interactions: DataFrame) -> DataFrame:
    return materialize(
        interactions.groupBy("item").agg(F.count("*").alias("popularity"))
    )


def _count_transitions(past_visits: DataFrame) -> DataFrame:
    """Count transitions (``n``) in either direction between communities ``subject`` and ``item``."""
    lagged = with_previous_row(past_visits, ["author"], ["time", "id"], "community")
    transitions = lagged.filter(F.col("previous.community") != F.col("community"))
    endpoints = ["previous.community", "community"]
    bidirectional = transitions.select(
        F.stack(F.lit(2), *endpoints, *reversed(endpoints)).alias("here", "there")
    )
    return _count_interactions(bidirectional, "here", "there")


def _explode_positions(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per position (``place``) from `first` to `last`, inclusive.

    The result is materialized, or the planner would estimate it to be as small as `df` and broadcast it.
    """
    repartitioned = df.repartition(estimate_task_count(df), *df.columns)
    return materialize(
        repartitioned.withColumn(
            "place", F.explode(F.sequence(first, last.cast("int")))
        )
    )


def recommend_unseen_items(
    seen: DataFrame, scores: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` unseen items for each subject, or all of them if there are fewer.

    Args:
        seen: Distinct ``subject`` and ``item`` pairs to exclude.
        scores: ``subject``, ``item`` and a positive ``score``. Duplicate pairs use the highest score.
        popularity: Every candidate ``item``, with its ``popularity`` as the tie-breaker.
    """
    all_items = popularity.withColumn("all", F.lit(0))
    ranking = with_row_number(
        all_items, ["all"], [F.desc("popularity"), "item"], "place"
    )
    ranking = materialize(ranking.select("item", "place"))

    # If a subject has seen k items, its top n unseen items are within the first k + n of any ranking.
    depths = seen.groupBy("subject").agg((F.count("*") + n).alias("depth"))
    popular_items = salted_join(
        _explode_positions(depths, F.lit(1), F.col("depth")).drop("depth"),
        ranking,
        ["place"],
    )

    candidates = (
        salted_join(scores, ranking, ["item"])
        .unionByName(popular_items.withColumn("score", F.lit(0.0)))
        .groupBy("subject", "item")
        .agg(F.max("score").alias("score"), F.min("place").alias("place"))
        .join(seen, ["subject", "item"], "left_anti")
    )
    top_n = top_n_per_group(candidates, ["subject"], [F.desc("score"), "place"], n)
    return top_n.select("subject", "rank", "item")


def _rank_neighbours(transitions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Rank every ``neighbour`` of each community (``item``) by its ``share`` of the transitions."""
    with_totals = with_group_totals(transitions, ["subject"], n_all=F.sum("n"))
    with_totals = materialize(salted_join(with_totals, popularity, ["item"]))
    ranked = with_row_number(
        with_totals, ["subject"], [F.desc("n"), F.desc("popularity"), "item"], "place"
    )
    share = F.col("n") / (F.col("n_all") + SHRINKAGE)
    neighbours = ranked.select("subject", "place", "item", "popularity", share)
    return materialize(
        neighbours.toDF("item", "place", "neighbour", "popularity", "share")
    )


def _select_top_candidates(
    affinities: DataFrame, neighbours: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each subject's top `n` unseen neighbours (``item``), ranked by their maximum ``score``.

    Each row of `affinities` holds a subject's weight (``habit``) for an item, whose ranked neighbour
    list is scanned. Each iteration doubles the scan depth, but only for lists whose last neighbour still
    outranks the worst of the current top ``n_wanted`` (Fagin, Lotem and Naor's threshold algorithm).
    """
    neg_score = -(F.col("habit") * F.col("share"))
    neg_popularity = -F.col("popularity")
    # Better candidates sort first in ascending order.
    sort_key = F.struct(
        neg_score.alias("loss"), neg_popularity.alias("rarity"), "neighbour"
    )
    seen = seen.select("subject", F.col("item").alias("neighbour"))
    top_n, first, last = None, 1, 2
    while top_n is None or not affinities.isEmpty():
        positions = _explode_positions(affinities, F.lit(first), F.lit(last))
        scanned = salted_join(positions, neighbours, ["item", "place"]).withColumn(
            "standing", sort_key
        )
        scanned = materialize(
            scanned.select(*positions.columns, "neighbour", "standing")
        )
        candidates = scanned.select("subject", "neighbour", "standing")
        candidates = (
            candidates if top_n is None else candidates.unionByName(top_n.drop("rank"))
        ).groupBy(seen.columns)
        unseen = candidates.agg(F.min("standing").alias("standing")).join(
            seen, seen.columns, "left_anti"
        )
        top_n = materialize(top_n_per_group(unseen, ["subject"], ["standing"], n))

        thresholds = top_n.select("subject", "rank", "standing").toDF(
            "subject", "n_wanted", "bar"
        )
        frontier = salted_join(
            scanned.filter(F.col("place") == last),
            thresholds,
            ["subject", "n_wanted"],
            "left",
        )
        active = frontier.filter(
            F.col("bar").isNull() | (F.col("standing") < F.col("bar"))
        )
        affinities = materialize(active.select(affinities.columns))
        first = last + 1
        last = 2 * last
        release_materialized(positions, scanned)
    return top_n.select("subject", "neighbour", -F.col("standing.loss")).toDF(
        "subject", "item", "score"
    )


def recommend_communities(comments: DataFrame, cutoff: int, n: int = 5) -> DataFrame:
    """Recommend `n` new communities to each author, related to those where they comment most.

    A candidate's score is the maximum, over the author's communities, of the author's share of comments
    in that community times the candidate's share of that community's transitions.
    """
    history = get_community_visits(comments).filter(F.col("time") < cutoff)
    history = materialize(history.select("author", "time", "id", "community"))
    interactions = _count_interactions(history, "author", "community")
    transitions = _count_transitions(history)
    popularity = _compute_item_popularity(interactions)

    affinities = with_group_totals(
        interactions, ["subject"], n_all=F.sum("n"), k=F.count("*")
    ).select(
        "subject",
        "item",
        (F.col("n") / F.col("n_all")).alias("habit"),
        F.least(popularity.count() - F.col("k"), F.lit(n))
        .cast("int")
        .alias("n_wanted"),
    )
    affinities = materialize(affinities.filter(F.col("n_wanted") > 0))
    scores = _select_top_candidates(
        affinities, _rank_neighbours(transitions, popularity), interactions, n
    )
    return recommend_unseen_items(interactions, scores, popularity, n).toDF(
        "author", "rank", "community"
    )


def predict_new_flows(comments: DataFrame, cutoff: int, n: int = 10) -> DataFrame:
    """Predict the `n` most likely new link targets for each community with outgoing links.

    A candidate's score is its transition count with the source plus its own links to the source,
    weighted by the square root of the number of communities that already link to the candidate.
    """
    history = comments.filter(F.col("time") < cutoff)
    history = materialize(history.select("author", "time", "id", "subreddit", "match"))
    flows = _count_interactions(
        history.filter(has_link() & (F.col("subreddit") != F.col("match"))),
        "subreddit",
        "match",
    )
    popularity = _compute_item_popularity(flows)

    pair_counts = _count_transitions(get_community_visits(history)).union(
        flows.select("item", "subject", "n")
    )
    pair_counts = (
        filter_by_keys(pair_counts, flows, ["subject"])
        .groupBy("subject", "item")
        .agg(F.sum("n").alias("n"))
    )
    score = (F.col("n") * F.sqrt("popularity")).alias("score")
    scores = salted_join(pair_counts, popularity, ["item"]).select(
        "subject", "item", score
    )

    seen = flows.drop("n").union(flows.select("subject", "subject").distinct())
    return recommend_unseen_items(seen, scores, popularity, n).toDF(
        "source", "rank", "target"
    )
