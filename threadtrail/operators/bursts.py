"""Detect bursts of links posted by one account in quick succession."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP_SECONDS = 1800
MIN_LINKS = 3


def detect_link_bursts(
    link_events: DataFrame, max_gap: int = MAX_GAP_SECONDS, min_links: int = MIN_LINKS
) -> DataFrame:
    """Return sessions with at least `min_links` distinct comments per ``author`` and ``target``.

    A gap of more than `max_gap` seconds ends a session. Events in a time bucket of that length always
    share a session, so links are pre-aggregated per bucket and the window scales with buckets rather
    than links. An ``id`` may appear with several timestamps, and is counted once per session.
    """
    keys = ["author", "target"]
    first_time = F.min("first_time").alias("first_time")
    last_time = F.max("last_time").alias("last_time")
    previous_bucket = F.lag("slot").over(
        Window.partitionBy(*keys, "id").orderBy("slot")
    )
    buckets = (
        link_events.groupBy(*keys, "id", F.floor(F.col("time") / max_gap).alias("slot"))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumn("seen_in", previous_bucket)
        .groupBy(*keys, "slot", "seen_in")
        .agg(first_time, last_time, F.count("*").alias("n"))
    )
    time_window = Window.partitionBy(*keys).orderBy("first_time", "seen_in")
    previous_end = F.max("last_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        F.col("first_time") - previous_end > max_gap
    )
    is_duplicate = F.col("seen_in") >= F.col("run")
    return (
        buckets.withColumn("opening", F.when(is_session_start, F.col("slot")))
        .withColumn("run", F.max("opening").over(time_window))
        .groupBy(*keys, "run")
        .agg(
            first_time,
            last_time,
            F.sum(F.when(is_duplicate, 0).otherwise(F.col("n"))).alias("n_links"),
        )
        .filter(F.col("n_links") >= min_links)
        .drop("run")
    )
