"""Streaming jobs that incrementally update comments and their conversations.

Refetched comments and parent comments can arrive arbitrarily late, so no watermark can bound the
streaming state. State is stored in tables instead, and each micro-batch is applied idempotently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtrail.functions.links import WHOLE_BODY, LinkRule
from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.operators.comments import annotate
from threadtrail.schema import LINKED_COLUMNS
from threadtrail.sources.archives import parse_comments_with_id
from threadtrail.sources.stores import CommentTable
from threadtrail.sources.versioned import create_empty_df
from threadtrail.streaming.feeds import StreamJob


def upsert_comment_stream(
    lines_df: DataFrame, path: str, job: StreamJob, rule: LinkRule = WHOLE_BODY
) -> StreamingQuery:
    """Upsert a stream of dump lines into a table of annotated comments."""

    def merge_batch(batch_df: DataFrame) -> None:
        CommentTable(batch_df.sparkSession, path).merge(batch_df)

    comments_df = annotate(parse_comments_with_id(lines_df), rule)
    table = CommentTable(lines_df.sparkSession, path)
    if not table.exists:
        table.overwrite(create_empty_df(lines_df.sparkSession, comments_df.schema))
    return job.start(comments_df, merge_batch)


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned comments from a table written by `upsert_comment_stream`.

    Comments with no thread are filtered out but stay in the table, so stale records can't be reinserted.
    """
    comments_df = CommentTable(spark, path).read()
    return comments_df.filter("in_thread").select(*LINKED_COLUMNS, "retrieved_on")


def maintain_groups(
    copies: DataFrame,
    path: str,
    job: StreamJob,
    rule: LinkRule = WHOLE_BODY,
    min_hops: int = 1,
) -> StreamingQuery:
    """Update the `IncrementalGroups` tables at `path` from a stream of raw comments."""

    def update_groups(batch_df: DataFrame) -> None:
        IncrementalGroups(batch_df.sparkSession, path, rule, min_hops).apply(batch_df)

    return job.start(copies, update_groups)
