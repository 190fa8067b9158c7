"""Queries that train a model on the comment history and apply it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadtrail.models import (
    attitudes,
    link_replies,
    link_targets,
    stance,
    suggestions,
    topics,
)
from threadtrail.plans.inputs import load_all_comments, load_comment_history
from threadtrail.sources import tables

# Train/test split: predictive models train on comments before this time and are evaluated on the rest.
CUTOFF = int(datetime(2010, 12, 1, tzinfo=UTC).timestamp())


def predict_recommended_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post-cutoff link's target, among the 20 most frequent, from the preceding comments."""
    return link_targets.predict_targets(
        load_all_comments(spark, data_dir), CUTOFF, n_classes=20
    )


def predict_link_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post-cutoff comment's probability of a recommendation reply, with the actual outcome."""
    return link_replies.predict_link_replies(load_all_comments(spark, data_dir), CUTOFF)


def recommend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five communities each author is most likely to participate in next."""
    return suggestions.recommend_communities(
        load_all_comments(spark, data_dir), CUTOFF, n=5
    )


def predict_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten new targets each community is most likely to start recommending."""
    return suggestions.predict_new_flows(
        load_all_comments(spark, data_dir), CUTOFF, n=10
    )


def conversation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the conversations that lead to recommendations into twelve topics by their text."""
    return topics.cluster_conversation_topics(
        load_comment_history(spark, data_dir), n_topics=12
    )


def stance_toward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community's stance toward the communities it links to, from text and votes."""
    return stance.stance_toward_targets(tables.raw_comments(spark, data_dir))


def rater_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the accuracy of each human link rater, to identify raters who guess."""
    return attitudes.estimate_rater_accuracy(tables.read_link_ratings(spark, data_dir))


def link_rating_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus attitude for each rated link, weighting raters by their accuracy."""
    return attitudes.compute_rating_consensus(tables.read_link_ratings(spark, data_dir))


def predict_link_attitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each link as hostile, neutral or friendly, training on the text of the rated links."""
    opinions = tables.read_opinion_comments(spark, data_dir)
    ratings = tables.read_link_ratings(spark, data_dir)
    return attitudes.classify_link_attitudes(opinions, ratings)


def community_attitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rated and predicted link attitudes by source and target community."""
    return attitudes.aggregate_community_attitudes(
        predict_link_attitudes(spark, data_dir)
    )
