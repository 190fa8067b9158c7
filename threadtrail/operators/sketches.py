"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the input."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import has_link
from threadtrail.operators.conversations import is_seed, build_reply_forest
from threadtrail.operators.forest import ROOTED
from threadtrail.operators.skew import salted_join
from threadtrail.scratch import materialize, materialize_measured

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is exact for a few hundred values.
HLL_LOG_REGISTERS = 14
# The rank error of a quantile is at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000
# Merge per-task frequent items into this many sketches, so that no single task merges them all.
N_SKETCHES = 256


def estimate_target_reach(comments: DataFrame) -> DataFrame:
    """Count the posts that link to each target and estimate their distinct commenters.

    Each post is sketched once, so a large post contributes one sketch per target instead of all its
    authors.
    """
    posts = comments.filter(F.col("post_id").isNotNull())
    author_hash = F.when(fields.author_or_null().isNotNull(), F.xxhash64("author"))
    posts = materialize(posts.select("post_id", "match", author_hash.alias("author")))
    links = (
        posts.filter(has_link())
        .select("post_id", F.col("match").alias("target"))
        .distinct()
    )
    author_sketch = F.hll_sketch_agg("author", HLL_LOG_REGISTERS).alias("authors")
    return (
        salted_join(links, posts.groupBy("post_id").agg(author_sketch), ["post_id"])
        .groupBy("target")
        .agg(
            F.count("*").alias("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("reach"),
        )
    )


def find_heavy_hitter_flows(links: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the (source, target) pairs that account for at least `min_share` of all links.

    Links are aggregated into a fixed number of frequent-items sketches, whose combined error is at
    most a quarter of `min_share`. A threshold of three quarters of `min_share` therefore returns
    every heavy hitter and no pair with less than half that share.
    """
    # A sketch's error is at most 3.5 / capacity times its input row count.
    capacity = math.ceil(3.5 / (min_share / 4))
    flows = links.filter(F.col("source").isNotNull()).select(
        F.to_json(F.array("source", "target")).alias("flow"),
        (F.spark_partition_id() % N_SKETCHES).alias("sketch"),
    )
    frequent_items = F.expr(f"approx_top_k(flow, {capacity}, {capacity})").alias(
        "frequent"
    )
    sketches = flows.groupBy("sketch").agg(frequent_items, F.count("*").alias("n"))
    sketches, metrics = materialize_measured(sketches, n_total=fields.total("n"))

    flow = F.from_json("item", "array<string>")
    return (
        sketches.select(F.inline("frequent"))
        .groupBy(flow[0].alias("source"), flow[1].alias("target"))
        .agg(F.sum("count").alias("estimate"))
        .filter(F.col("estimate") >= 0.75 * min_share * metrics["n_total"])
        .withColumn("n_total", F.lit(metrics["n_total"]).cast("long"))
    )


def estimate_time_to_link(comments: DataFrame) -> DataFrame:
    """Estimate per-target quantiles of the seconds from a conversation's root comment to a link."""
    ancestry = build_reply_forest(comments, ["time"]).ancestry()
    seeds = ancestry.filter(is_seed()).select(
        "top_id", F.col("match").alias("target"), "time"
    )
    roots = ancestry.filter((F.col("status") == ROOTED) & (F.col("depth") == 0))
    elapsed_seconds = F.col("time") - F.col("opened_at")
    quantiles = F.percentile_approx(
        elapsed_seconds, [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        salted_join(
            seeds, roots.select("top_id", F.col("time").alias("opened_at")), ["top_id"]
        )
        .filter(elapsed_seconds >= 0)
        .groupBy("target")
        .agg(
            F.count("*").alias("n_links"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )
