"""Queries that turn stored groups into display graphs."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.jobs import publish, serve
from threadtrail.operators import chains, display
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.archives import IS_PUBLISHED, PUBLISHED_MONTH
from threadtrail.plans.inputs import create_populated_store, create_month_dump
from threadtrail.scratch import new_scratch_path
from threadtrail.sources import tables
from threadtrail.sources.stores import GraphStore

_QUOTED = r"""'"' || regexp_replace({}, '(["\\])', '\\\1', 'g') || '"'""".format

# Defines `documents`.
_WITH_DOCUMENTS = f"""{sql.WITH_CHAINS},
clusters AS (
    SELECT match_group, subreddit, printf(
        '  subgraph %s {{\n    style=filled; color=lightgrey;\n    label=%s;\n%s  }}\n',
        {_QUOTED("'cluster_' || subreddit")}, {_QUOTED("'/r/' || subreddit")},
        string_agg(printf('    %s -> %s;\n', {_QUOTED("parent_id")}, {_QUOTED("id")}), ''
            ORDER BY id)) AS text
    FROM drawn GROUP BY match_group, subreddit
),
subgraphs AS (
    SELECT match_group, count(*) AS n, string_agg(text, '' ORDER BY subreddit) AS text
    FROM clusters GROUP BY match_group
),
boxes AS (
    SELECT match_group, count(*) AS n, string_agg(
        printf('  %s [label=%s, shape=box];\n', {_QUOTED("id")}, {_QUOTED(sql.LABEL)}), ''
        ORDER BY id) AS text
    FROM drawn GROUP BY match_group
),
documents AS (
    SELECT match_group, coalesce(s.n, 0) AS n_clusters, coalesce(b.n, 0) AS n_edges,
        coalesce(b.n, 0) + 1 AS n_nodes,
        concat(
            printf('digraph %s {{\n  label=%s;\n  fontsize=50;\n',
                {_QUOTED("match_group")}, {_QUOTED("'Comment graph for /r/' || match_group")}),
            s.text,
            printf('  "subreddit_name" [label=%s, shape=doublecircle];\n', {_QUOTED("match_group")}),
            b.text, '}}\n') AS dot
    FROM stored_groups
    LEFT JOIN subgraphs s USING (match_group) LEFT JOIN boxes b USING (match_group)
)"""


def target_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply chains in each stored group that lead to that group's target."""
    return chains.build_target_chains(tables.stored_groups(spark, data_dir))


TARGET_CHAINS_SQL = f"{sql.WITH_CHAINS} FROM chains"


def source_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stored target's chain comments by source community."""
    return chains.build_source_clusters(tables.stored_groups(spark, data_dir))


SOURCE_CLUSTERS_SQL = f"""{sql.WITH_CHAINS}
SELECT match_group, subreddit, count(*) AS n_comments, string_agg(id, ',' ORDER BY id) AS comment_ids
FROM drawn GROUP BY ALL"""


def target_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent-to-child edges of each stored target's graph."""
    return display.build_target_edges(tables.stored_groups(spark, data_dir))


TARGET_EDGES_SQL = f"""{sql.WITH_CHAINS}
SELECT match_group, subreddit, parent_id AS src, id AS dst FROM drawn"""


def target_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of each stored target's graph: labelled comment boxes and one target node."""
    return display.build_target_nodes(tables.stored_groups(spark, data_dir))


TARGET_NODES_SQL = f"""{sql.WITH_CHAINS}
SELECT match_group, id AS node_id, {sql.LABEL} AS label, 'box' AS shape FROM drawn
UNION ALL
SELECT match_group, 'subreddit_name', match_group, 'doublecircle' FROM stored_groups"""


def export_target_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a DOT document for every stored target, and read the documents back."""
    graph_store = serve.export_graphs(
        tables.stored_groups(spark, data_dir), new_scratch_path(spark, "graphs")
    )
    return display.documents(graph_store.read())


EXPORT_TARGET_GRAPHS_SQL = f"{_WITH_DOCUMENTS} FROM documents"


def requested_target_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests in one batch, returning a DOT document per valid, stored target requested."""
    store = create_populated_store(spark, data_dir)
    requests_df = tables.graph_requests(spark, data_dir)
    return serve.serve_requests(
        store.path, requests_df, new_scratch_path(spark, "graphs")
    )


REQUESTED_TARGET_GRAPHS_SQL = f"""{_WITH_DOCUMENTS}, {sql.REQUESTED_CTE}
FROM requested JOIN documents USING (match_group)"""


def redraw_changed_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all stored groups, publish a month to the store, and re-render only new or changed graphs."""
    store = create_populated_store(spark, data_dir)
    graphs_path = new_scratch_path(spark, "graphs")
    graph_sizes = display.compute_graph_sizes(
        serve.export_graphs(store.read(), graphs_path).read()
    )
    previous_edge_counts = graph_sizes.select("match_group", "n_edges").toDF(
        "match_group", "n_edges_before"
    )
    publish.publish_dump(
        spark, create_month_dump(spark, data_dir, PUBLISHED_MONTH), store.path
    )
    actions = serve.update_graphs(spark, store.path, graphs_path)
    update_summary = actions.join(previous_edge_counts, "match_group", "full").fillna(
        {"action": "kept"}
    )
    return update_summary.join(
        display.documents(GraphStore(spark, graphs_path).read()), "match_group"
    )


REDRAW_CHANGED_GRAPHS_SQL = f"""WITH published AS (
    WITH RECURSIVE {sql.TYPED_LINES_CTE}, copies AS (FROM typed WHERE {IS_PUBLISHED} AND id IS NOT NULL),
    {sql.COMMENTS_CTES}, {sql.CONVERSATIONS_CTES}, {sql.GROUP_LINES_CTE}
    SELECT match_group, string_agg(line, chr(10) ORDER BY line) AS payload FROM group_lines GROUP BY ALL
), final_store AS (
    SELECT match_group, coalesce(p.payload, s.payload) AS payload,
        CASE WHEN s.payload IS NULL THEN 'added' WHEN s.payload <> p.payload THEN 'redrawn' ELSE 'kept' END
            AS action
    FROM stored_groups s FULL JOIN published p USING (match_group)
), earlier AS ({_WITH_DOCUMENTS} SELECT match_group, n_edges AS n_edges_before FROM documents),
later AS ({_WITH_DOCUMENTS.replace("stored_groups", "final_store")} FROM documents)
SELECT match_group, action, n_edges_before, n_clusters, n_edges, n_nodes, dot
FROM final_store JOIN later USING (match_group) LEFT JOIN earlier USING (match_group)"""
