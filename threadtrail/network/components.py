"""Connected components of an arbitrary graph, using graph contraction.

Each iteration maps every node to a representative, the lowest-ranked among itself and its neighbours, and
rewrites the edges to connect representatives. Random ranks remove a constant fraction of the nodes per iteration
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), so the iteration count
is logarithmic regardless of the graph's diameter, and the edge table never grows. Alternate
iterations rank by id instead, which collapses a star centred on its smallest id in one step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.operators.skew import filter_by_keys, salted_join, with_group_totals
from threadtrail.scratch import release_materialized, materialize


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("src") != F.col("dst"))
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return materialize(valid_edges.select(*endpoints).distinct())


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(endpoint, F.lit(iteration)) if iteration % 2 else F.lit(0)
        return F.struct(rank.alias("lot"), F.col(endpoint).alias("leader"))

    min_endpoint = F.least(build_sort_key("src"), build_sort_key("dst")).alias("offer")
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["leader"].alias("group"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = salted_join(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("group", endpoint)
    return _to_undirected_edges(edges)


def label_edge_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``src``, ``dst``) with its component's representative node.

    The label, ``group``, is shared by the whole component. Self-loops and edges with a null endpoint
    are ignored.
    """
    edges = _to_undirected_edges(edges)
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(_select_representatives(edges, len(levels)))
        stale = edges
        edges = _contract_edges(edges, levels[-1])
        release_materialized(stale)

    groups = levels.pop()
    for representatives in reversed(levels):
        joined = salted_join(
            representatives, groups.toDF("group", "onward"), ["group"], "left"
        )
        resolved = joined.select("node", F.coalesce("onward", "group").alias("group"))
        stale, groups = groups, materialize(resolved)
        release_materialized(stale, representatives)
    return groups


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    id_col: str = "id",
    src_col: str = "src",
    dst_col: str = "dst",
    component_col: str = "component",
) -> DataFrame:
    """Return `vertices` with an added column holding the smallest id in each vertex's component.

    Edges are treated as undirected, and ignored if an endpoint is not in `vertices`. An isolated
    vertex is its own component, and a vertex with a null id has a null component.
    """
    valid_edges = edges.select(F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))
    for endpoint in ("src", "dst"):
        valid_edges = filter_by_keys(
            valid_edges, vertices.select(F.col(id_col).alias(endpoint)), [endpoint]
        )
    members = with_group_totals(
        label_edge_components(valid_edges), ["group"], _smallest=F.min("node")
    )
    component_ids = materialize(
        members.select(F.col("node").alias(id_col), "_smallest")
    )
    labelled = vertices.join(component_ids, id_col, "left").select(
        *vertices.columns, "_smallest"
    )
    return labelled.withColumn(component_col, F.coalesce("_smallest", id_col)).drop(
        "_smallest"
    )
