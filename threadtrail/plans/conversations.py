"""Queries on the conversations that lead to a recommendation."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.functions.links import MENTION_ANY_CASE
from threadtrail.jobs.publish import write_group_table
from threadtrail.operators import associations, conversations, groups, sketches
from threadtrail.operators.comments import get_thread_comments
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_comment_history
from threadtrail.scratch import new_scratch_path
from threadtrail.sources import tables


def conversations_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conversations by the community they recommend.

    The groups are written to a table that supports single-target reads, then read back.
    """
    return write_group_table(
        load_comment_history(spark, data_dir), new_scratch_path(spark, "groups")
    ).read()


CONVERSATIONS_BY_TARGET_SQL = f"{sql.WITH_CONVERSATIONS} FROM groups"


def conversations_by_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conversations by lowercased target, matching links anywhere in the comment body."""
    comments = get_thread_comments(
        tables.raw_comments(spark, data_dir), MENTION_ANY_CASE
    )
    return conversations.group_conversations_by_target(comments)


CONVERSATIONS_BY_MENTION_SQL = CONVERSATIONS_BY_TARGET_SQL.replace(
    sql.WHOLE_BODY_LINK, sql.MENTION_ANY_CASE
)


def linked_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct comments on paths to a link, with their conversation id and size."""
    return conversations.build_linked_conversations(
        load_comment_history(spark, data_dir)
    )


LINKED_CONVERSATIONS_SQL = f"{sql.WITH_CONVERSATIONS} FROM conversations"


def trim_to_link_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links at least two hops below their top-level comment, along with their ancestors."""
    return conversations.trim_to_link_paths(
        load_comment_history(spark, data_dir), min_hops=2
    )


TRIM_TO_LINK_PATHS_SQL = f"""{sql.WITH_CONVERSATIONS}
SELECT {sql.LINKED_COLUMNS_SQL} FROM comments WHERE id IN (SELECT id FROM paths WHERE depth >= 2)"""


def root_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path from each linking reply up to its top-level comment."""
    return conversations.build_root_paths(load_comment_history(spark, data_dir))


ROOT_PATHS_SQL = f"{sql.WITH_CONVERSATIONS} FROM paths"


def component_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct communities recommended in each conversation."""
    return groups.get_component_targets(
        conversations.get_conversation_members(load_comment_history(spark, data_dir))
    )


COMPONENT_TARGETS_SQL = (
    f"{sql.WITH_CONVERSATIONS} SELECT DISTINCT component, match_group FROM groups"
)


def distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct communities recommended across all conversations."""
    return groups.get_distinct_targets(component_targets(spark, data_dir))


DISTINCT_TARGETS_SQL = (
    f"{sql.WITH_CONVERSATIONS} SELECT DISTINCT match_group FROM groups"
)


def chain_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transcript of each path from a top-level comment down to a recommendation."""
    return conversations.build_chain_transcripts(load_comment_history(spark, data_dir))


CHAIN_TRANSCRIPTS_SQL = rf"""{sql.WITH_CONVERSATIONS}
SELECT seed_id, paths.target, max(subreddit) FILTER (hop = 0) AS source, count(*) AS n_comments,
    string_agg(id, '>' ORDER BY hop DESC) AS path,
    string_agg(regexp_replace(concat(author, ': ', body), '[\r\n]', ' ', 'g'), chr(10)
        ORDER BY hop DESC) AS transcript
FROM paths JOIN comments USING (id) GROUP BY ALL"""


def month_boundary_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendations lost per month when each month is processed independently."""
    return conversations.month_boundary_losses(load_comment_history(spark, data_dir))


MONTH_BOUNDARY_LOSSES_SQL = f"""{sql.WITH_CONVERSATIONS},
dated AS (SELECT id, coalesce({sql.MONTH}, 'unknown') AS written FROM comments),
seeds AS (
    SELECT seed_id, target, max(written) FILTER (hop = 0) AS month,
        count(DISTINCT written) > 1 OR max(written) = 'unknown' AS lost
    FROM paths JOIN dated USING (id) GROUP BY seed_id, target
)
SELECT month, count(*) AS n_seeds, count(*) FILTER (lost) AS n_lost,
    count(DISTINCT target) AS n_targets,
    count(DISTINCT target) - count(DISTINCT target) FILTER (NOT lost) AS n_targets_lost
FROM seeds GROUP BY month"""


def top_conversations_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three conversations by score per target, to preview targets too large to display."""
    return conversations.get_top_conversations(
        load_comment_history(spark, data_dir), n=3
    )


TOP_CONVERSATIONS_PER_TARGET_SQL = f"""{sql.WITH_CONVERSATIONS},
scored AS (
    SELECT match_group, component, max(subreddit) FILTER (id = component) AS source,
        count(*) AS n_comments, count(*) FILTER (match = match_group) AS n_links,
        coalesce(sum(score) FILTER (match = match_group), 0)::BIGINT AS link_score,
        coalesce(sum(score), 0)::BIGINT AS total_score
    FROM groups GROUP BY match_group, component
)
SELECT match_group, row_number() OVER (
        PARTITION BY match_group ORDER BY link_score DESC, total_score DESC, component)::INT AS rank,
    * EXCLUDE (match_group)
FROM scored QUALIFY rank <= 3"""


def sample_conversations_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of three complete conversations per target."""
    return conversations.sample_conversations(
        load_comment_history(spark, data_dir), size=3
    )


def co_recommended_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of communities that are recommended in the same conversations."""
    return associations.find_co_recommended_targets(
        load_comment_history(spark, data_dir)
    )


CO_RECOMMENDED_TARGETS_SQL = f"""{sql.WITH_CONVERSATIONS},
targets AS (
    SELECT *, count(*) OVER (PARTITION BY match_group) AS n
    FROM (SELECT DISTINCT component, match_group FROM groups)
)
SELECT a.match_group AS target_a, b.match_group AS target_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT component) FROM targets) / (a.n * b.n) AS lift
FROM targets a JOIN targets b ON a.component = b.component AND a.match_group < b.match_group
GROUP BY a.match_group, b.match_group, a.n, b.n"""


def target_lead_in_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF in the conversations leading to each community."""
    return associations.rank_lead_in_terms(load_comment_history(spark, data_dir), n=10)


TARGET_LEAD_IN_TERMS_SQL = f"""{sql.WITH_CONVERSATIONS},
uses AS (
    SELECT match_group, lower(word) AS term, count(*) AS n_uses
    FROM (
        SELECT match_group, unnest(regexp_extract_all(body, '[A-Za-z]{{3,}}')) AS word
        FROM groups WHERE match = ''
    ) GROUP BY ALL
),
weighted AS (
    SELECT *, n_uses * ln((SELECT count(DISTINCT match_group) FROM uses) / n_targets) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS n_targets FROM uses)
)
SELECT match_group,
    row_number() OVER (PARTITION BY match_group ORDER BY round(weight, 6) DESC, term)::INT AS rank,
    term, n_uses, n_targets, weight
FROM weighted QUALIFY rank <= 10"""


def approx_time_to_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from conversation start to recommendation, per target."""
    return sketches.estimate_time_to_link(load_comment_history(spark, data_dir))
