"""Jobs that build graph documents and a catalog from stored groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.functions.links import WHOLE_BODY, LinkRule
from threadtrail.jobs.ingest import ingest_archives
from threadtrail.jobs.publish import materialize_dump_comments
from threadtrail.operators import display, payloads
from threadtrail.operators.conversations import group_conversations_by_target
from threadtrail.operators.requests import (
    CATALOG_SIZE,
    count_requests_by_name,
    target_catalog,
)
from threadtrail.operators.skew import filter_by_keys
from threadtrail.scratch import materialize, scratch_scope
from threadtrail.sources.archives import month_range
from threadtrail.sources.stores import GraphStore, GroupStore


def _render_graphs(chunks: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Render payload chunks as graph statements. Each ``head`` row records its payload's fingerprint."""
    targets = payloads.compute_fingerprints(chunks) if targets is None else targets
    return display.build_graph_statements(
        targets, materialize(display.build_labelled_edges(chunks))
    )


def export_graphs(chunks: DataFrame, graphs_path: str) -> GraphStore:
    """Render a graph for every target in a payload table, overwriting all existing documents."""
    graph_store = GraphStore(chunks.sparkSession, graphs_path)
    with scratch_scope(chunks.sparkSession):
        graph_store.overwrite(_render_graphs(chunks))
    return graph_store


def _sync_graphs(
    chunks: DataFrame, statements: DataFrame, graph_store: GraphStore
) -> DataFrame:
    """Sync the `statements` subset of `graph_store` with the given payload chunks in a single commit."""
    headers = statements.filter(F.col("kind") == "head").select(
        "match_group", "fingerprint"
    )
    fingerprints = payloads.compute_fingerprints(chunks).join(
        headers.toDF("match_group", "drawn"), "match_group", "full"
    )
    action = (
        F.when(F.col("drawn").isNull(), "added")
        .when(F.col("fingerprint").isNull(), "removed")
        .when(F.col("drawn") != F.col("fingerprint"), "redrawn")
    )
    changes = materialize(
        fingerprints.withColumn("action", action).dropna(subset="action")
    )
    if not changes.isEmpty():
        with scratch_scope(chunks.sparkSession):
            targets = changes.select("match_group", "fingerprint").dropna()
            new_statements = _render_graphs(
                filter_by_keys(chunks, targets, ["match_group"]), targets
            )
            graph_store.upsert(
                new_statements, replacing=changes.filter(F.col("action") != "added")
            )
    return changes.select("match_group", "action")


def update_graphs(spark: SparkSession, store_path: str, graphs_path: str) -> DataFrame:
    """Sync all graph documents with the group store, rendering only targets whose payload has changed.

    Returns the affected targets, with ``action`` set to ``added``, ``redrawn`` or ``removed``.
    """
    chunks = GroupStore(spark, store_path).read()
    graph_store = GraphStore(spark, graphs_path)
    if not graph_store.exists:
        graph_store = export_graphs(chunks.limit(0), graphs_path)
    return _sync_graphs(chunks, graph_store.read(), graph_store)


def render_stale_graphs(
    names: DataFrame, group_store: GroupStore, graph_store: GraphStore
) -> None:
    """Render missing or stale documents for the `names` found in `group_store`. Names must be valid."""
    with scratch_scope(names.sparkSession):
        if graph_store.exists:
            _sync_graphs(
                group_store.lookup(names), graph_store.lookup(names), graph_store
            )
        else:
            graph_store.overwrite(
                _render_graphs(materialize(group_store.lookup(names)))
            )


def serve_requests(store_path: str, requests: DataFrame, graphs_path: str) -> DataFrame:
    """Return an up-to-date document and ``n_requests`` for each requested target, rendering as needed.

    Names that are invalid or missing from the store are omitted. A document is reused until its
    target's payload changes.
    """
    spark = requests.sparkSession
    request_counts = materialize(count_requests_by_name(requests))
    graph_store = GraphStore(spark, graphs_path)
    render_stale_graphs(request_counts, GroupStore(spark, store_path), graph_store)
    return request_counts.join(
        display.documents(graph_store.lookup(request_counts)), "match_group"
    )


def write_catalog(groups: DataFrame, path: str, size: int = CATALOG_SIZE) -> None:
    """Write the first `size` targets to a new directory as one JSON array of ``id``/``text`` objects."""
    entries = F.sort_array(F.collect_list(F.struct("id", "text")))
    target_catalog(groups, size).agg(F.to_json(entries)).write.text(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog and add a ``display`` column with each name formatted for the search box."""
    entries = spark.read.schema("id int, text string").json(path)
    return entries.withColumn("display", F.concat(F.lit("/r/"), "text"))


def archives_to_graphs(
    spark: SparkSession,
    source: str,
    first_month: str,
    end_month: str,
    output: str,
    rule: LinkRule = WHOLE_BODY,
    min_hops: int = 1,
) -> DataFrame:
    """Run the end-to-end pipeline on a half-open range of months, treated as a single dataset.

    Writes the ``comments``, ``store`` and ``graphs`` tables under `output`, and returns the labelled
    edges that were rendered.
    """
    table = ingest_archives(spark, source, f"{output}/comments", first_month, end_month)
    raw_comments = table.read(month_range(first_month, end_month)).filter(
        F.col("id").isNotNull()
    )
    group_store = GroupStore(spark, f"{output}/store")
    with scratch_scope(spark):
        groups = group_conversations_by_target(
            materialize_dump_comments(raw_comments, rule), min_hops
        )
        edition = F.lit(f"{first_month}/{end_month}").alias("edition")
        group_store.overwrite(payloads.to_payload_chunks(groups, edition))
    edges = materialize(display.build_labelled_edges(group_store.read()))
    statements = display.build_graph_statements(
        payloads.compute_fingerprints(group_store.read()), edges
    )
    GraphStore(spark, f"{output}/graphs").overwrite(statements)
    return edges
