"""Serving a stream of graph requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtrail.jobs.serve import render_stale_graphs
from threadtrail.operators.display import compute_graph_sizes
from threadtrail.operators.requests import classify_requests, filter_valid_requests
from threadtrail.operators.sizing import materialize_for_size_stats
from threadtrail.scratch import materialize
from threadtrail.sources.stores import GraphStore, GroupStore
from threadtrail.sources.versioned import KeyedTable
from threadtrail.streaming.feeds import StreamJob


class GraphRequestProcessor:
    """Processes graph requests, storing rendered graphs and request outcomes under one directory.

    A republished target is re-rendered the next time it is requested.
    """

    def __init__(self, spark: SparkSession, store_path: str, path: str):
        self._store = GroupStore(spark, store_path)
        self.graphs = GraphStore(spark, f"{path}/graphs")
        # About a million consecutive request ids share a bucket, so duplicate checks scan few rows.
        id_range = F.shiftright("request_id", 20)
        self.outcomes = KeyedTable(spark, f"{path}/outcomes", ["request_id"], id_range)

    def serve(self, requests: DataFrame) -> None:
        """Process the requests that have no recorded outcome. No payload is rendered twice."""
        new_requests = materialize(self.outcomes.absent(requests).distinct())
        target_names = filter_valid_requests(new_requests)
        render_stale_graphs(target_names, self._store, self.graphs)
        graph_sizes = materialize_for_size_stats(
            compute_graph_sizes(self.graphs.lookup(target_names))
        )
        self.outcomes.append(classify_requests(new_requests, graph_sizes))


def serve_request_stream(
    requests: DataFrame, store_path: str, path: str, job: StreamJob
) -> StreamingQuery:
    """Run a `GraphRequestProcessor` at `path` on a stream of requests."""

    def serve_batch(batch: DataFrame) -> None:
        GraphRequestProcessor(batch.sparkSession, store_path, path).serve(batch)

    return job.start(requests, serve_batch)
