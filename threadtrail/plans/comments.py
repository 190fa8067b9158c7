"""Queries that clean, filter, annotate and sort individual comments."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.functions.text import comment_label
from threadtrail.jobs import layout
from threadtrail.operators import comments, groups
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_comment_history
from threadtrail.schema import CLEAN_COLUMNS, LINKED_COLUMNS
from threadtrail.scratch import new_scratch_path
from threadtrail.sources import tables


def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every raw comment record to the seven columns needed for conversations."""
    return comments.project_comments(tables.raw_comments(spark, data_dir))


PROJECT_COMMENTS_SQL = f"SELECT {sql.CLEAN_COLUMNS_SQL} FROM (SELECT *, link_id AS post_id FROM raw_comments)"


def filter_parent_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw comment records whose parent is a comment or a post."""
    return comments.filter_parent_kind(tables.raw_comments(spark, data_dir))


FILTER_PARENT_KIND_SQL = f"SELECT {sql.RAW_COLUMNS_SQL} FROM raw_comments WHERE parent_id[:3] IN ('t1_', 't3_')"


def normalize_parent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the parent id of every raw comment record so that it can be joined to comment ids."""
    return comments.normalize_parent_id(tables.raw_comments(spark, data_dir))


NORMALIZE_PARENT_ID_SQL = f"""
SELECT * REPLACE (regexp_replace(parent_id, '^t1_', '') AS parent_id)
FROM (SELECT {sql.RAW_COLUMNS_SQL} FROM raw_comments)"""


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each comment that belongs to a thread."""
    return load_comment_history(spark, data_dir).select(*CLEAN_COLUMNS)


CLEAN_COMMENTS_SQL = f"{sql.WITH_COMMENTS} SELECT {sql.CLEAN_COLUMNS_SQL} FROM comments"


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each comment's whole-body link, first community mention and list of all mentions."""
    return comments.extract_links(tables.raw_comments(spark, data_dir))


EXTRACT_LINKS_SQL = rf"""{sql.WITH_COMMENTS}
SELECT id, match, {sql.MENTION} AS mention,
    CASE WHEN body IS NOT NULL THEN coalesce(array_to_string(
        list_filter(names, lambda name, place: list_position(names, name) = place), ','), '')
    END AS all_mentions
FROM (SELECT *, regexp_extract_all(body, '\br/(\w+)', 1) AS names FROM comments)"""


def filter_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments whose entire body is a link to a community."""
    return comments.filter_linking(load_comment_history(spark, data_dir)).select(
        *LINKED_COLUMNS
    )


FILTER_LINKING_SQL = f"{sql.WITH_COMMENTS} SELECT {sql.LINKED_COLUMNS_SQL} FROM comments WHERE match <> ''"


def filter_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments that reply directly to a post and can therefore start a conversation."""
    return comments.filter_top_level(load_comment_history(spark, data_dir)).select(
        *LINKED_COLUMNS
    )


FILTER_TOP_LEVEL_SQL = f"{sql.WITH_COMMENTS} SELECT {sql.LINKED_COLUMNS_SQL} FROM comments WHERE reply_to IS NULL"


def comment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each comment's graph label from its author, score and wrapped, sanitized body."""
    return load_comment_history(spark, data_dir).select(
        "id", comment_label().alias("label")
    )


COMMENT_LABELS_SQL = (
    f"{sql.WITH_COMMENTS} SELECT id, {sql.LABEL} AS label FROM comments"
)


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments per post, treating null post ids as one group."""
    return groups.count_rows_per_group(load_comment_history(spark, data_dir), "post_id")


GROUP_SIZES_SQL = (
    f"{sql.WITH_COMMENTS} SELECT post_id, count(*) AS count FROM comments GROUP BY ALL"
)


def drop_singleton_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments of posts with more than one comment, along with each post's comment count."""
    return groups.drop_singleton_groups(clean_comments(spark, data_dir), "post_id")


DROP_SINGLETON_POSTS_SQL = f"""{sql.WITH_COMMENTS}
SELECT {sql.CLEAN_COLUMNS_SQL}, count(*) OVER (PARTITION BY post_id) AS count
FROM comments WHERE post_id IS NOT NULL QUALIFY count > 1"""


def order_comments_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comments sorted by post, and return each comment's position in the output files."""
    sorted_table = layout.write_by_post(
        load_comment_history(spark, data_dir), new_scratch_path(spark, "by-post")
    )
    return layout.with_file_position(sorted_table.read()).select(
        "post_id", "id", "position"
    )


ORDER_COMMENTS_BY_POST_SQL = f"""{sql.WITH_COMMENTS}
SELECT post_id, id, row_number() OVER (ORDER BY post_id NULLS FIRST, id) AS position FROM comments"""
