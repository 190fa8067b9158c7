"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.schema import (
    ARCHIVE_LINE_SCHEMA,
    COMMENT_SCHEMA,
    OPINION_SCHEMA,
    RATING_SCHEMA,
    REQUEST_SCHEMA,
    STORED_GROUP_SCHEMA,
)


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comment history, with one row for each time a comment was fetched."""
    return spark.read.schema(COMMENT_SCHEMA).parquet(f"{data_dir}/raw_comments.parquet")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of monthly dumps that haven't been ingested yet."""
    return spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(
        f"{data_dir}/archive_lines.parquet"
    )


def stored_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key-value store export, with one JSON Lines payload per target."""
    return spark.read.schema(STORED_GROUP_SCHEMA).parquet(
        f"{data_dir}/stored_groups.parquet"
    )


def graph_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read visitor requests for target graphs."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        f"{data_dir}/graph_requests.parquet"
    )


def read_opinion_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read comments that express an opinion about the communities they link to."""
    return spark.read.schema(OPINION_SCHEMA).parquet(
        f"{data_dir}/opinion_comments.parquet"
    )


def read_link_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human sentiment ratings for the opinion comments."""
    return spark.read.schema(RATING_SCHEMA).parquet(f"{data_dir}/link_ratings.parquet")
