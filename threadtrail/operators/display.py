"""Build each target's display graph as edge and node tables and as a DOT document.

A document is represented as a table of *statements*, each with a ``kind``, a sortable ``position`` and
``text``. Only `documents` concatenates them, so graphs of any size are built and stored in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.text import comment_label, dot_string, null_to_empty
from threadtrail.operators.chains import get_chain_comments
from threadtrail.operators.groups import get_distinct_targets
from threadtrail.operators.ordering import concat_text_by_group

# Graph styling: hub node id, node shapes, title and cluster style.
HUB_ID = "subreddit_name"
HUB_SHAPE = "doublecircle"
COMMENT_SHAPE = "box"
TITLE_PREFIX = "Comment graph for /r/"
TITLE_STYLE = "fontsize=50;"
CLUSTER_STYLE = "style=filled; color=lightgrey;"

_LABEL_FIELDS = ("author", "score", "body")

# Maps each statement kind to its section number. Keys are in document order.
_SECTION_ORDER = {
    "head": 0,
    "cluster": 1,
    "edge": 1,
    "cluster_end": 1,
    "hub": 2,
    "node": 3,
    "end": 4,
}


def _select_edges(comments: DataFrame, *extra_columns: Column) -> DataFrame:
    return comments.select(
        "match_group",
        null_to_empty("subreddit").alias("subreddit"),
        null_to_empty("parent_id").alias("src"),
        F.col("id").alias("dst"),
        *extra_columns,
    )


def build_target_edges(chunks: DataFrame) -> DataFrame:
    """Build a parent-to-child edge for each chain comment, assigned to the child's community."""
    return _select_edges(get_chain_comments(chunks, ["subreddit", "parent_id"]))


def build_labelled_edges(chunks: DataFrame) -> DataFrame:
    """Return the `build_target_edges` rows plus the child's ``label``, as needed to build a document."""
    comments = get_chain_comments(chunks, ["subreddit", "parent_id", *_LABEL_FIELDS])
    return _select_edges(comments, comment_label().alias("label"))


def build_target_nodes(chunks: DataFrame) -> DataFrame:
    """Build a labelled node for each chain comment and a hub node for each target."""
    comment_nodes = get_chain_comments(chunks, _LABEL_FIELDS).select(
        "match_group",
        F.col("id").alias("node_id"),
        comment_label().alias("label"),
        F.lit(COMMENT_SHAPE).alias("shape"),
    )
    hub_nodes = get_distinct_targets(chunks).select(
        "match_group",
        F.lit(HUB_ID),
        F.col("match_group").alias("label"),
        F.lit(HUB_SHAPE),
    )
    return comment_nodes.union(hub_nodes)


def _build_statement(
    kind: str,
    template: str,
    *values: Column,
    cluster: str | None = None,
    item: str | None = None,
) -> Column:
    position = F.struct(
        F.lit(_SECTION_ORDER[kind]).alias("section"),
        (F.col(cluster) if cluster else F.lit("")).alias("cluster"),
        F.lit(list(_SECTION_ORDER).index(kind)).alias("step"),
        (F.col(item) if item else F.lit("")).alias("item"),
    )
    text = F.format_string(template, *values)
    return F.struct(
        F.lit(kind).alias("kind"), position.alias("position"), text.alias("text")
    )


def _explode_statements(
    df: DataFrame, *statements: Column, keep: Sequence[str] = ("match_group",)
) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*statements)))


def build_graph_statements(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Build each target's DOT statements from a `build_labelled_edges` result, which is read twice.

    `targets` has one row per ``match_group``. Its other columns are preserved on the head, hub and end
    statements. A target without edges has only its hub node.
    """
    graph_name = dot_string("match_group")
    base_statements = _explode_statements(
        targets,
        _build_statement(
            "head",
            f"digraph %s {{\n  label=%s;\n  {TITLE_STYLE}",
            graph_name,
            dot_string(F.lit(TITLE_PREFIX), "match_group"),
        ),
        _build_statement(
            "hub", f'  "{HUB_ID}" [label=%s, shape={HUB_SHAPE}];', graph_name
        ),
        _build_statement("end", "}\n"),
        keep=targets.columns,
    )
    cluster_statements = _explode_statements(
        edges.select("match_group", "subreddit").distinct(),
        _build_statement(
            "cluster",
            f"  subgraph %s {{\n    {CLUSTER_STYLE}\n    label=%s;",
            dot_string(F.lit("cluster_"), "subreddit"),
            dot_string(F.lit("/r/"), "subreddit"),
            cluster="subreddit",
        ),
        _build_statement("cluster_end", "  }", cluster="subreddit"),
    )
    node = dot_string("dst")
    parent = dot_string("src")
    label = dot_string("label")
    comment_statements = _explode_statements(
        edges,
        _build_statement(
            "edge", "    %s -> %s;", parent, node, cluster="subreddit", item="dst"
        ),
        _build_statement(
            "node", f"  %s [label=%s, shape={COMMENT_SHAPE}];", node, label, item="dst"
        ),
    )
    return base_statements.unionByName(
        cluster_statements.union(comment_statements), allowMissingColumns=True
    )


def _build_count_columns() -> dict[str, Column]:
    kinds_by_metric = {
        "n_clusters": ["cluster"],
        "n_edges": ["edge"],
        "n_nodes": ["hub", "node"],
    }
    return {
        name: F.col("kind").isin(kinds).cast("int")
        for name, kinds in kinds_by_metric.items()
    }


def compute_graph_sizes(statements: DataFrame) -> DataFrame:
    """Count the clusters, edges and nodes in each target's graph."""
    aggregations = [
        F.sum(indicator).alias(name)
        for name, indicator in _build_count_columns().items()
    ]
    return statements.groupBy("match_group").agg(*aggregations)


def documents(statements: DataFrame) -> DataFrame:
    """Return one row per target with its graph sizes and the full document in ``dot``."""
    concatenated = concat_text_by_group(
        statements,
        ["match_group"],
        "text",
        "\n",
        ["position"],
        **_build_count_columns(),
    )
    return concatenated.withColumnRenamed("text", "dot")
