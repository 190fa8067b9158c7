"""Queries on the network in which each comment that mentions another community is a link."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.network import reachability, referrals
from threadtrail.network.graph import build_link_edges
from threadtrail.network.neighbourhoods import detect_neighbourhoods
from threadtrail.network.pagerank import pagerank
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_all_comments, load_all_links

_WITH_EDGES = f"""{sql.WITH_COMMENTS},
edges AS (SELECT DISTINCT subreddit AS source, target FROM latest WHERE subreddit <> target)"""


def community_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by PageRank over the recommendation graph."""
    return pagerank(build_link_edges(load_all_links(spark, data_dir)))


def community_link_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the recommendation graph."""
    return reachability.find_strongly_connected_components(
        build_link_edges(load_all_links(spark, data_dir))
    )


COMMUNITY_LINK_CIRCLES_SQL = f"""{_WITH_EDGES},
reach AS (
    SELECT node AS origin, node FROM (SELECT unnest([source, target]) AS node FROM edges)
    UNION
    SELECT origin, target FROM reach JOIN edges ON source = node
)
SELECT there.origin AS community, min(there.node) AS circle, count(*) AS n_members
FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin
GROUP BY ALL"""


def community_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest hop distance from each community to the one with the highest in-degree."""
    return reachability.compute_hop_distances(
        build_link_edges(load_all_links(spark, data_dir))
    )


COMMUNITY_HOP_DISTANCES_SQL = f"""{_WITH_EDGES},
goals AS (SELECT target AS goal FROM edges GROUP BY target ORDER BY count(*) DESC, target LIMIT 1),
routes(community, goal, hops, next_community) USING KEY (community) AS (
    SELECT goal, goal, 0, NULL::VARCHAR FROM goals
    UNION ALL
    SELECT source, min(goal), min(hops) + 1, min(target)
    FROM routes JOIN edges ON target = community
    WHERE source NOT IN (SELECT community FROM recurring.routes) GROUP BY source
)
FROM routes"""


def community_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communities into neighbourhoods whose members mostly recommend each other."""
    return detect_neighbourhoods(build_link_edges(load_all_links(spark, data_dir)))


def referral_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of authors linked by recommendation replies."""
    return referrals.referral_networks(load_all_comments(spark, data_dir))


REFERRAL_NETWORKS_SQL = f"""{sql.WITH_COMMENTS},
referrals AS (
    SELECT c.person AS giver, p.person AS asker FROM latest c JOIN latest p ON p.id = c.reply_to
    WHERE c.target IS NOT NULL AND c.person <> p.person
),
ties AS (SELECT giver AS here, asker AS there FROM referrals UNION SELECT asker, giver FROM referrals),
labels(author, network) USING KEY (author) AS (
    SELECT DISTINCT person, person FROM latest WHERE person IS NOT NULL
    UNION ALL
    SELECT there, min(news.network)
    FROM labels news JOIN ties ON here = news.author JOIN recurring.labels held ON held.author = there
    WHERE news.network < held.network GROUP BY there
),
given AS (SELECT giver AS author, count(*) AS n FROM referrals GROUP BY ALL)
SELECT author, network, count(*) OVER whole AS n_members,
    coalesce(sum(n) OVER whole, 0)::BIGINT AS n_referrals
FROM labels LEFT JOIN given USING (author) WINDOW whole AS (PARTITION BY network)"""
