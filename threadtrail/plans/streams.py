"""Queries that replay a table through a streaming job in micro-batches and read the job's output."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import create_archive_folder, create_populated_store
from threadtrail.scratch import new_scratch_path
from threadtrail.sources import tables
from threadtrail.streaming import comments, feeds, links, requests

N_BATCHES = 3

_WITH_SIGHTINGS = (
    f"{sql.WITH_COMMENTS}, sightings AS (FROM annotated WHERE time IS NOT NULL)"
)


def _create_stream_job(spark: SparkSession) -> feeds.StreamJob:
    return feeds.StreamJob(checkpoint=new_scratch_path(spark, "progress"))


def _replay_as_stream(df: DataFrame) -> DataFrame:
    return feeds.replay_as_stream(
        df, new_scratch_path(df.sparkSession, "feed"), N_BATCHES
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed archives into a cleaned, link-annotated comment table."""
    line_stream = feeds.replay_archives(
        spark, create_archive_folder(spark, data_dir), N_BATCHES
    )
    path = new_scratch_path(spark, "comments")
    comments.upsert_comment_stream(
        line_stream, path, _create_stream_job(spark)
    ).awaitTermination()
    return comments.read_comments(spark, path)


STREAM_ARCHIVE_INGEST_SQL = f"""WITH {sql.TYPED_LINES_CTE},
copies AS (FROM typed WHERE {sql.IS_ARCHIVE} AND id IS NOT NULL), {sql.COMMENTS_CTES}
SELECT {sql.LINKED_COLUMNS_SQL}, retrieved_on FROM comments"""


def stream_conversations_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the conversations by target, handling out-of-order comments."""
    comment_stream = _replay_as_stream(tables.raw_comments(spark, data_dir))
    path = new_scratch_path(spark, "groups")
    comments.maintain_groups(
        comment_stream, path, _create_stream_job(spark)
    ).awaitTermination()
    return IncrementalGroups(spark, path).groups.read()


STREAM_CONVERSATIONS_BY_TARGET_SQL = f"{sql.WITH_CONVERSATIONS} FROM groups"


def stream_daily_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of recommendations per community and day."""
    comment_stream = _replay_as_stream(tables.raw_comments(spark, data_dir))
    path = new_scratch_path(spark, "counts")
    links.maintain_daily_counts(
        comment_stream, path, _create_stream_job(spark)
    ).awaitTermination()
    return links.daily_counts_table(spark, path).read()


STREAM_DAILY_LINK_COUNTS_SQL = f"""{_WITH_SIGHTINGS}
SELECT target, make_timestamp(time * 1000000)::DATE AS day, count(DISTINCT id) AS n_links,
    min(time) AS first_time, max(time) AS last_time
FROM sightings WHERE target IS NOT NULL GROUP BY ALL"""


def stream_link_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming recommendation to its parent comment's author, for replies made within a day."""
    comment_stream = _replay_as_stream(tables.raw_comments(spark, data_dir))
    path = new_scratch_path(spark, "pairs")
    links.maintain_reply_pairs(
        comment_stream, path, _create_stream_job(spark)
    ).awaitTermination()
    return links.ReplyPairStore(spark, path).pairs.read()


STREAM_LINK_REPLY_PAIRS_SQL = f"""{_WITH_SIGHTINGS}
SELECT DISTINCT c.id, c.target, p.id AS parent_id, p.person AS asker, c.time - p.time AS wait_seconds
FROM sightings c JOIN sightings p ON p.id = c.reply_to AND p.id <> c.id
WHERE c.target IS NOT NULL AND p.person IS NOT NULL AND c.time - p.time BETWEEN 0 AND 86400"""


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts where an author posts the same link three or more times, with gaps of at most 30 minutes."""
    comment_stream = _replay_as_stream(tables.raw_comments(spark, data_dir))
    path = new_scratch_path(spark, "bursts")
    links.maintain_bursts(
        comment_stream, path, _create_stream_job(spark)
    ).awaitTermination()
    return links.LinkBurstStore(spark, path).bursts.read()


STREAM_LINK_BURSTS_SQL = f"""{_WITH_SIGHTINGS},
gaps AS (
    SELECT person, target, id, time,
        time - lag(time) OVER (PARTITION BY person, target ORDER BY time) AS gap
    FROM sightings WHERE target IS NOT NULL AND person IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY person, target ORDER BY time) AS run
    FROM gaps
)
SELECT person AS author, target, min(time) AS first_time, max(time) AS last_time,
    count(DISTINCT id) AS n_links
FROM runs GROUP BY person, target, run HAVING n_links >= 3"""


def stream_graph_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every streamed request, rendering each graph on its first request."""
    request_stream = _replay_as_stream(tables.graph_requests(spark, data_dir))
    path = new_scratch_path(spark, "desk")
    store_path = create_populated_store(spark, data_dir).path
    requests.serve_request_stream(
        request_stream, store_path, path, _create_stream_job(spark)
    ).awaitTermination()
    return requests.GraphRequestProcessor(spark, store_path, path).outcomes.read()


STREAM_GRAPH_REQUESTS_SQL = f"""{sql.WITH_CHAINS},
sizes AS (
    SELECT match_group, count(id) AS n FROM stored_groups LEFT JOIN drawn USING (match_group)
    GROUP BY ALL
)
SELECT DISTINCT request_id, target_name,
    CASE WHEN NOT {sql.IS_VALID_NAME} THEN 'invalid' WHEN n IS NULL THEN 'missing' ELSE 'served' END
        AS status,
    if(status = 'served', n, NULL) AS n_edges
FROM graph_requests LEFT JOIN sizes ON match_group = target_name"""
