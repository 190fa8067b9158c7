"""Queries on the full, untrimmed reply graph."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.operators import threads
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_comment_history

# Defines `topped`: comments with an acyclic ancestor chain, each with its topmost known ancestor.
_WITH_TOPS = f"""{sql.WITH_COMMENTS},
topped AS (
    SELECT c.id, c.id AS top_id, 0 AS depth, c.reply_to AS missing_id
    FROM comments c ANTI JOIN comments p ON p.id = c.reply_to
    UNION ALL
    SELECT c.id, top_id, depth + 1, missing_id FROM topped t JOIN comments c ON c.reply_to = t.id
)"""

# Defines `labelled`. Comments in a cycle and their descendants are grouped by the smallest id in the cycle.
_WITH_COMPONENTS = f"""{_WITH_TOPS},
above AS (
    SELECT id, reply_to AS ancestor FROM comments ANTI JOIN topped USING (id)
    UNION
    SELECT a.id, c.reply_to FROM above a JOIN comments c ON c.id = a.ancestor
),
joined AS (
    SELECT id, top_id FROM topped
    UNION ALL
    SELECT id, min(ancestor) FROM above
    WHERE ancestor IN (SELECT id FROM above WHERE id = ancestor) GROUP BY id
),
labelled AS (
    SELECT min(id) OVER same AS component, {sql.LINKED_COLUMNS_SQL}, count(*) OVER same AS count
    FROM comments JOIN joined USING (id) WINDOW same AS (PARTITION BY top_id)
)"""

# Defines `below`: the subtree of each link in a complete thread, with `hops` as the distance from the link.
_WITH_LINK_SUBTREES = f"""{sql.WITH_CONVERSATIONS},
subtree AS (
    SELECT id AS link_id, match AS link_target, id, 0 AS hops FROM rooted WHERE match <> ''
    UNION ALL
    SELECT link_id, link_target, c.id, hops + 1 FROM subtree s JOIN comments c ON c.reply_to = s.id
),
below AS (FROM subtree JOIN comments USING (id))"""


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build comment-to-parent edges, flagging post parents, missing parents and replies across posts."""
    return threads.build_reply_edges(load_comment_history(spark, data_dir))


REPLY_EDGES_SQL = f"""{sql.WITH_COMMENTS}
SELECT c.id AS src, c.parent_id AS dst,
    CASE WHEN c.reply_to IS NULL THEN 'post' WHEN p.id IS NULL THEN 'absent' ELSE 'comment' END
        AS dst_kind,
    coalesce(c.post_id <> p.post_id, false) AS crosses_post
FROM comments c LEFT JOIN comments p ON p.id = c.reply_to"""


def comment_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's topmost ancestor and depth, flagging missing parents and cycles."""
    return threads.compute_comment_ancestry(load_comment_history(spark, data_dir))


COMMENT_ANCESTRY_SQL = f"""{_WITH_TOPS}
SELECT id,
    CASE WHEN top_id IS NULL THEN 'loop' WHEN missing_id IS NULL THEN 'rooted' ELSE 'broken' END
        AS status,
    top_id, depth, missing_id
FROM comments LEFT JOIN topped USING (id)"""


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's connected component, labelled by its smallest id, and the component size."""
    return threads.connected_components(load_comment_history(spark, data_dir))


REPLY_COMPONENTS_SQL = f"{_WITH_COMPONENTS} SELECT id, component, count FROM labelled"


def matched_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full threads, including side branches, that contain a link and more than one comment."""
    return threads.find_matched_components(load_comment_history(spark, data_dir))


MATCHED_COMPONENTS_SQL = f"""{_WITH_COMPONENTS}
FROM labelled WHERE count > 1 AND component IN (SELECT component FROM labelled WHERE match <> '')"""


def whole_threads_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group full threads by target, repeating each thread once per community it links to."""
    return threads.group_threads_by_target(load_comment_history(spark, data_dir))


WHOLE_THREADS_BY_TARGET_SQL = f"""{_WITH_COMPONENTS}
SELECT match_group, component, {sql.LINKED_COLUMNS_SQL}
FROM (SELECT DISTINCT match AS match_group, component FROM labelled WHERE match <> '')
JOIN labelled USING (component)"""


def conversation_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth, width and link count of each complete thread."""
    return threads.compute_thread_stats(load_comment_history(spark, data_dir))


CONVERSATION_SHAPES_SQL = f"""{sql.WITH_CONVERSATIONS}
SELECT root_id, max(subreddit) FILTER (depth = 0) AS subreddit, count(*) AS n_comments,
    count(*) FILTER (is_leaf) AS n_leaves, count(DISTINCT person) AS n_authors,
    max(depth) AS max_depth, max(width) AS max_width, count(*) FILTER (match <> '') AS n_links,
    min(depth) FILTER (match <> '') AS first_link_depth
FROM (
    SELECT *, count(*) OVER (PARTITION BY root_id, depth) AS width,
        NOT EXISTS (FROM comments c WHERE c.reply_to = rooted.id) AS is_leaf
    FROM rooted
) GROUP BY root_id"""


def recommendation_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics for each recommendation from its reply subtree."""
    return threads.recommendation_follow_ups(load_comment_history(spark, data_dir))


RECOMMENDATION_FOLLOW_UPS_SQL = f"""{_WITH_LINK_SUBTREES}
SELECT link_id AS id, link_target AS target, count(*) FILTER (hops = 1) AS n_replies,
    count(*) - 1 AS n_descendants, max(hops) AS height,
    coalesce(sum(score) FILTER (hops > 0), 0)::BIGINT AS score_sum,
    count(DISTINCT person) FILTER (hops > 0) AS n_authors
FROM below GROUP BY link_id, link_target"""


def recommendation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommendations that descend from another recommendation in the same thread."""
    return threads.recommendation_cascades(load_comment_history(spark, data_dir))


RECOMMENDATION_CASCADES_SQL = f"""{_WITH_LINK_SUBTREES}
SELECT id, match AS target, arg_min(link_id, below.hops) AS previous_id,
    arg_min(link_target, below.hops) AS previous_target, min(below.hops) AS hops,
    arg_max(link_target, below.hops) AS first_target, count(*) AS n_before
FROM below WHERE match <> '' AND below.hops > 0 GROUP BY id, match"""
