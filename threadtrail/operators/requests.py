"""Validate and classify visitor requests, and build the catalog of available targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.functions.links import is_valid_name
from threadtrail.operators.groups import get_distinct_targets
from threadtrail.operators.names import match_closest_names
from threadtrail.operators.skew import salted_join
from threadtrail.scratch import materialize

CATALOG_SIZE = 1000


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose raw ``target_name`` is valid, renaming that column to ``match_group``."""
    valid_requests = requests.filter(is_valid_name("target_name"))
    return valid_requests.withColumnRenamed("target_name", "match_group")


def count_requests_by_name(requests: DataFrame) -> DataFrame:
    """Count the distinct requests for each valid name (``match_group``)."""
    by_name = filter_valid_requests(requests).groupBy("match_group")
    return by_name.agg(F.count_distinct("request_id").alias("n_requests"))


def classify_requests(requests: DataFrame, graph_sizes: DataFrame) -> DataFrame:
    """Label each request ``invalid``, ``missing`` or ``served``, and add its graph's edge count."""
    edge_counts = graph_sizes.select(
        F.col("match_group").alias("target_name"), "n_edges"
    )
    joined = salted_join(
        requests.select("request_id", "target_name"),
        edge_counts.filter(is_valid_name("target_name")),
        ["target_name"],
        "left",
    )
    status = (
        F.when(~is_valid_name("target_name"), "invalid")
        .when(F.col("n_edges").isNull(), "missing")
        .otherwise("served")
    )
    return joined.select("request_id", "target_name", status.alias("status"), "n_edges")


def suggest_stored_names(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Suggest the closest stored name, if any, for each valid requested name that isn't stored.

    Among equally close matches, the ``suggestion`` is the most requested one.
    """
    request_counts = materialize(count_requests_by_name(requests))
    stored = get_distinct_targets(groups)
    missing = request_counts.join(stored, "match_group", "left_anti").toDF(
        "target_name", "n_requests"
    )
    candidates = stored.join(request_counts, "match_group", "left").fillna(0)
    return match_closest_names(missing, "target_name", candidates, "suggestion")


def target_catalog(groups: DataFrame, size: int = CATALOG_SIZE) -> DataFrame:
    """Return the first `size` targets sorted by name, numbered from 0."""
    targets = get_distinct_targets(groups).orderBy("match_group").limit(size)
    row_index = F.row_number().over(Window.orderBy("match_group")) - 1
    return targets.select(row_index.alias("id"), F.col("match_group").alias("text"))
