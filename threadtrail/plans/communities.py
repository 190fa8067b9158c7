"""Queries on links between communities and on their audiences.

In this module, a link is the first community mentioned anywhere in a comment's body.
"""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.functions.links import MENTION
from threadtrail.operators import audiences, flows, names, sketches
from threadtrail.operators.comments import annotate
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_all_comments, load_all_links
from threadtrail.sources import tables


def community_link_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate link, author and post counts by source and target community."""
    return flows.aggregate_link_flows(load_all_links(spark, data_dir))


COMMUNITY_LINK_FLOWS_SQL = f"""{sql.WITH_COMMENTS},
flows AS (
    SELECT subreddit AS source, target, count(*) AS n_links, count(DISTINCT person) AS n_authors,
        count(DISTINCT post_id) AS n_posts, coalesce(sum(score), 0)::BIGINT AS score_sum
    FROM latest WHERE subreddit IS NOT NULL AND target IS NOT NULL GROUP BY ALL
)
SELECT f.*, f.n_links / sum(f.n_links) OVER (PARTITION BY f.target) AS share,
    coalesce(back.n_links, 0) AS n_back,
    row_number() OVER (PARTITION BY f.target ORDER BY f.n_links DESC, f.source)::INT AS source_rank
FROM flows f LEFT JOIN flows back ON back.source = f.target AND back.target = f.source"""


def monthly_target_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations and distinct source communities per target and month."""
    return flows.compute_monthly_trends(load_all_links(spark, data_dir))


MONTHLY_TARGET_TRENDS_SQL = f"""{sql.WITH_COMMENTS},
links AS (
    SELECT *, min(month) OVER (PARTITION BY target, subreddit) AS first_month
    FROM (SELECT target, subreddit, {sql.MONTH} AS month FROM latest)
    WHERE target IS NOT NULL AND month IS NOT NULL
),
monthly AS (
    SELECT target, month, count(*) AS n_links, count(DISTINCT subreddit) AS n_sources,
        count(DISTINCT subreddit) FILTER (month = first_month) AS n_new_sources
    FROM links GROUP BY target, month
)
SELECT m.*, coalesce(p.n_links, 0) AS n_previous,
    sum(m.n_links) OVER (PARTITION BY m.target ORDER BY m.month)::BIGINT AS n_total,
    rank() OVER (PARTITION BY m.month ORDER BY m.n_links DESC)::INT AS rank
FROM monthly m LEFT JOIN monthly p ON p.target = m.target
    AND p.month = strftime((m.month || '-01')::DATE - 1, '%Y-%m')"""


def link_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links per target that were added or removed by edits and deletions between fetches."""
    return flows.link_revisions(annotate(tables.raw_comments(spark, data_dir), MENTION))


LINK_REVISIONS_SQL = f"""{sql.WITH_COMMENTS},
refetched AS (
    SELECT first(target ORDER BY retrieved_on NULLS FIRST) AS earlier,
        last(target ORDER BY retrieved_on NULLS FIRST) AS later
    FROM (SELECT DISTINCT id, retrieved_on, target FROM annotated) GROUP BY id HAVING count(*) > 1
),
events AS (
    SELECT earlier AS target, if(earlier = later, 'kept', 'withdrawn') AS fate FROM refetched
    UNION ALL
    SELECT later, 'added' FROM refetched WHERE earlier IS DISTINCT FROM later
)
SELECT target, count(*) FILTER (fate = 'kept') AS n_kept,
    count(*) FILTER (fate = 'added') AS n_added, count(*) FILTER (fate = 'withdrawn') AS n_withdrawn
FROM events WHERE target IS NOT NULL GROUP BY target"""


def top_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten authors who recommend each community most often."""
    return flows.get_top_recommenders(load_all_comments(spark, data_dir), n=10)


TOP_RECOMMENDERS_SQL = f"""{sql.WITH_COMMENTS},
recommenders AS (
    SELECT target, person AS author, count(*) AS n_links, count(DISTINCT subreddit) AS n_sources,
        coalesce(sum(score), 0)::BIGINT AS score_sum
    FROM latest WHERE target IS NOT NULL AND person IS NOT NULL GROUP BY ALL
)
SELECT target, row_number() OVER (
        PARTITION BY target ORDER BY n_links DESC, score_sum DESC, author)::INT AS rank,
    author, n_links, n_sources, score_sum,
    EXISTS (FROM latest c WHERE c.author = r.author AND c.subreddit = r.target) AS is_member
FROM recommenders r QUALIFY rank <= 10"""


def recommendation_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors who first comment in a community within 30 days of being referred to it."""
    return flows.count_conversions(load_all_comments(spark, data_dir))


RECOMMENDATION_CONVERSIONS_SQL = f"""{sql.WITH_COMMENTS},
referrals AS (
    SELECT p.person, c.target, min(c.time) AS referred
    FROM latest c JOIN latest p ON p.id = c.reply_to
    WHERE c.target IS NOT NULL AND c.time IS NOT NULL AND p.person IS NOT NULL
        AND p.person IS DISTINCT FROM c.author
    GROUP BY ALL
),
visits AS (SELECT person, subreddit AS target, min(time) AS visited FROM latest GROUP BY ALL)
SELECT target, count(*) AS n_referred, count(*) FILTER (visited <= referred) AS n_already,
    count(*) FILTER (visited - referred BETWEEN 1 AND 2592000) AS n_converted,
    n_converted / nullif(n_referred - n_already, 0) AS rate
FROM referrals LEFT JOIN visits USING (person, target) GROUP BY target"""


def resolve_target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link target to a community, distinguishing case variants and typos from dead links."""
    return names.resolve_target_names(load_all_comments(spark, data_dir))


RESOLVE_TARGET_NAMES_SQL = f"""{sql.WITH_COMMENTS},
targets AS (
    SELECT target, translate(target, {sql.ASCII_LOWERCASE_ARGS}) AS folded, count(*) AS n_links
    FROM latest WHERE target IS NOT NULL GROUP BY ALL
),
communities AS (
    SELECT subreddit AS community, translate(subreddit, {sql.ASCII_LOWERCASE_ARGS}) AS folded, count(*) AS n
    FROM latest WHERE subreddit IS NOT NULL GROUP BY ALL
)
SELECT target, n_links,
    CASE WHEN community = target THEN 'exact' WHEN c.folded = t.folded THEN 'case'
        WHEN community IS NOT NULL THEN 'typo' ELSE 'unknown' END AS status,
    community
FROM targets t LEFT JOIN communities c ON levenshtein(t.folded, c.folded) <= 1
QUALIFY row_number() OVER (
    PARTITION BY target ORDER BY community <> target, c.folded <> t.folded, n DESC, community) = 1"""


def author_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transitions between communities from each author's chronologically ordered comments."""
    return audiences.author_migrations(load_all_comments(spark, data_dir))


AUTHOR_MIGRATIONS_SQL = f"""{sql.WITH_COMMENTS},
steps AS (
    SELECT person, lag(subreddit) OVER in_time AS source, subreddit AS destination,
        time - lag(time) OVER in_time AS gap,
        row_number() OVER (PARTITION BY person, subreddit ORDER BY time, id) AS visit
    FROM latest WHERE person IS NOT NULL AND subreddit IS NOT NULL AND time IS NOT NULL
    WINDOW in_time AS (PARTITION BY person ORDER BY time, id)
)
SELECT source, destination, count(*) AS n_moves, count(DISTINCT person) AS n_authors,
    count(*) FILTER (visit = 1) AS n_first_visits, avg(gap) AS mean_gap_seconds
FROM steps WHERE source <> destination GROUP BY ALL"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of communities that share at least five commenters."""
    return audiences.compute_audience_overlap(
        load_all_comments(spark, data_dir), min_shared=5
    )


AUDIENCE_OVERLAP_SQL = f"""{sql.WITH_COMMENTS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS n
    FROM (SELECT DISTINCT subreddit, person FROM latest WHERE person IS NOT NULL)
)
SELECT a.subreddit AS community_a, b.subreddit AS community_b, a.n AS n_a, b.n AS n_b,
    count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.person = b.person AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.n, b.n HAVING count(*) >= 5"""


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities with similar sets of commenters without an all-pairs comparison."""
    return audiences.find_similar_audiences(load_all_comments(spark, data_dir))


def approx_target_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters on the posts where each community was recommended."""
    return sketches.estimate_target_reach(load_all_comments(spark, data_dir))


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter source-to-target flows (at least 0.1% of all links) in bounded memory."""
    return sketches.find_heavy_hitter_flows(
        load_all_links(spark, data_dir), min_share=0.001
    )
