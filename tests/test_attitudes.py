"""Tests for rater accuracy, rating consensus and the attitude classifier trained on them."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted
from threadtrail.models import attitudes
from threadtrail.schema import OPINION_SCHEMA, RATING_SCHEMA
from threadtrail.sources import tables


def make_ratings_df(spark, votes):
    rated_at = datetime(2011, 6, 1)
    rows = [
        (n, comment_id, rater, rated_at, rating)
        for n, (comment_id, rater, rating) in enumerate(votes)
    ]
    return make_df(spark, rows + rows[:3], RATING_SCHEMA)


def test_accurate_rater_outweighs_two_chance_level_raters(spark):
    votes = [(n, rater, n % 3 - 1) for n in range(90) for rater in ("ann", "bob", None)]
    votes += [
        (n, rater, n // step % 3 - 1)
        for n in range(90)
        for rater, step in (("gus", 3), ("hal", 9))
    ]
    votes += [
        (100, "ann", -1),
        (100, "ann", 1),
        (100, "ann", 7),
        (100, "gus", -1),
        (100, "hal", -1),
    ]
    ratings_df = make_ratings_df(spark, [*votes, (101, "bob", None)])

    accuracy = dict(
        collect_sorted(
            attitudes.estimate_rater_accuracy(ratings_df), "rater", "accuracy"
        )
    )
    assert (
        max(accuracy["gus"], accuracy["hal"]) < 0.4
        and min(accuracy["ann"], accuracy[""]) > 0.9
    )
    consensus = collect_sorted(
        attitudes.compute_rating_consensus(ratings_df),
        "comment_id",
        "n_ratings",
        "attitude",
    )
    assert consensus == [*((n, 5, n % 3 - 1) for n in range(90)), (100, 3, 1)]


def test_predicts_attitudes_for_held_out_comments(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    is_held_out = F.xxhash64("comment_id") % 4 == 0
    ratings_df = tables.read_link_ratings(spark, data_dir)
    links_df = attitudes.classify_link_attitudes(
        tables.read_opinion_comments(spark, data_dir), ratings_df.filter(~is_held_out)
    )
    held_out_df = ratings_df.filter(is_held_out).distinct()
    votes_df = held_out_df.groupBy("comment_id").agg(
        F.collect_list("rating").alias("all")
    )
    unanimous_df = votes_df.filter(
        (F.size("all") > 1) & (F.array_min("all") == F.array_max("all"))
    )
    pairs = (
        links_df.join(unanimous_df, "comment_id")
        .select("predicted", F.col("all")[0])
        .collect()
    )
    assert sum(predicted == label for predicted, label in pairs) / len(pairs) > 0.85


def test_links_default_to_neutral_without_ratings(spark):
    opinions_df = make_df(
        spark, [{"comment_id": 1, "body": "r/pics"}, {"comment_id": 2}], OPINION_SCHEMA
    )
    links_df = attitudes.classify_link_attitudes(
        opinions_df, make_ratings_df(spark, [])
    )
    assert collect_sorted(links_df) == [(1, None, "pics", None, None, 0, None)]


def test_authors_are_weighted_equally_and_ratings_override_predictions(spark):
    links = [("home", "pics", "ann", None, 1)] * 9
    links += [("home", "pics", author, -1, 1) for author in ("bob", "cy", None)]
    schema = "source string, target string, author string, rated int, predicted int"
    result_df = attitudes.aggregate_community_attitudes(
        make_df(spark, [*links, ("home", "home", "ann", 1, 1)], schema)
    )
    assert collect_sorted(result_df) == [
        ("home", "pics", 3, 0, 9, 4, -0.333333, "unfavourable")
    ]
