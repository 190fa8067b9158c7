"""Streaming queries over the links in raw comments.

Each fetched copy of a comment is evaluated independently and nothing is retracted, so a link counts
even if it is deleted later. Late data is never dropped, and the results are independent of arrival
order and batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtrail.functions import fields
from threadtrail.functions.links import MENTION, has_link
from threadtrail.operators.bursts import MAX_GAP_SECONDS, detect_link_bursts
from threadtrail.operators.comments import annotate
from threadtrail.operators.sizing import get_core_count
from threadtrail.operators.skew import filter_by_keys, salted_join
from threadtrail.scratch import materialize
from threadtrail.session import overridden
from threadtrail.sources.stores import id_range
from threadtrail.sources.versioned import KeyedTable
from threadtrail.streaming.feeds import StreamJob

PAIR_COLUMNS = ("id", "target", "parent_id", "asker", "wait_seconds")
# There is no watermark, so state is never evicted. Keep it on disk and checkpoint only the changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}
# A cell groups links by author, target and day. Its key is the day followed by this many bits of
# the (author, target) hash.
_PAIR_BITS = 40


def _get_timestamped_copies(copies: DataFrame) -> DataFrame:
    """Return the comment copies that have a timestamp. ``author`` and ``target`` are null if missing."""
    timestamped = annotate(copies, MENTION).filter(F.col("time").isNotNull())
    target = F.when(has_link(), F.col("match")).alias("target")
    return timestamped.select(
        "id", "reply_to", fields.author_or_null().alias("author"), target, "time"
    )


def daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["day", "target"], bucket_by=F.col("day"))


def maintain_daily_counts(
    copies: DataFrame, path: str, job: StreamJob
) -> StreamingQuery:
    """Maintain the count and first and last timestamps of linking comments per target and UTC day."""
    links = _get_timestamped_copies(copies).filter(F.col("target").isNotNull())
    # Split each copy into an id row and a timestamp row. A single deduplication then covers
    # both, even if copies of a comment have different timestamps.
    stacked = links.select(
        "target",
        fields.utc_day(F.col("time")).alias("day"),
        F.stack(F.lit(2), "id", F.lit(None), F.lit(None), "time").alias("id", "time"),
    )
    counts = (
        stacked.dropDuplicates()
        .groupBy("target", "day")
        .agg(
            F.count("id").alias("n_links"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )

    def upsert_batch(batch: DataFrame) -> None:
        daily_counts_table(batch.sparkSession, path).upsert(batch)

    # The number of state partitions is fixed on the first run, and each commits a file per batch.
    # A shuffle partition count sized for the full history would be far too high.
    with overridden(
        copies.sparkSession,
        ROCKSDB_STATE_STORE_CONF
        | {"spark.sql.shuffle.partitions": get_core_count(copies)},
    ):
        return job.start(counts, upsert_batch, output_mode="update")


class ReplyPairStore:
    """Stores linking replies paired with their parent comment's author, under one directory.

    Only replies posted within `max_wait` seconds of the parent are paired.

    This is a symmetric join with both sides persisted in a table keyed by parent id. In the state
    store, a side that can never be evicted would hold the full history, and the skewed key of a
    comment with many replies couldn't be salted.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_wait: int = fields.SECONDS_PER_DAY
    ):
        keys = list(dict.fromkeys(["parent_id", *PAIR_COLUMNS]))
        self.pairs = KeyedTable(spark, f"{path}/pairs", keys, id_range("parent_id"))
        self._sides = KeyedTable(
            spark, f"{path}/sides", ["parent_id"], id_range("parent_id")
        )
        self._max_wait = max_wait

    def apply(self, copies: DataFrame) -> None:
        new_sides = materialize(self._as_sides(_get_timestamped_copies(copies)))
        # A replayed batch is appended twice, but this only reproduces existing pairs.
        self._sides.append(new_sides)
        stored_sides = self._sides.read_near(new_sides)
        matched_pairs = self._pair(new_sides, stored_sides).union(
            self._pair(stored_sides, new_sides)
        )
        self.pairs.insert(materialize(matched_pairs.distinct()))

    @staticmethod
    def _as_sides(comments: DataFrame) -> DataFrame:
        """Return both join sides: candidate parents (``asker`` set) and linking replies (``target`` set)."""
        parents = comments.select("id", "author", "time").toDF(
            "parent_id", "asker", "time"
        )
        replies = comments.filter(F.col("reply_to") != F.col("id")).select(
            F.col("reply_to").alias("parent_id"), "id", "target", "time"
        )
        return (
            parents.dropna()
            .unionByName(replies.dropna(), allowMissingColumns=True)
            .distinct()
        )

    def _pair(self, reply_source: DataFrame, parent_source: DataFrame) -> DataFrame:
        replies = reply_source.select("parent_id", "id", "target", "time").dropna()
        parents = parent_source.select(
            "parent_id", "asker", F.col("time").alias("asked")
        ).dropna()
        joined = salted_join(replies, parents, ["parent_id"])
        with_wait_time = joined.withColumn(
            "wait_seconds", F.col("time") - F.col("asked")
        )
        return with_wait_time.filter(
            F.col("wait_seconds").between(0, self._max_wait)
        ).select(*PAIR_COLUMNS)


def maintain_reply_pairs(
    copies: DataFrame, path: str, job: StreamJob
) -> StreamingQuery:
    """Append each new pair exactly once to the `ReplyPairStore` at `path`."""
    return job.start(
        copies, lambda batch: ReplyPairStore(batch.sparkSession, path).apply(batch)
    )


def _epoch_day(time: Column) -> Column:
    return F.floor(time / fields.SECONDS_PER_DAY)


def _cell_key(day: Column) -> Column:
    pair_hash = F.shiftrightunsigned(F.xxhash64("author", "target"), 64 - _PAIR_BITS)
    return F.shiftleft(day, _PAIR_BITS) + pair_hash


def _explode_window_cells(links: DataFrame, margin_seconds: int) -> DataFrame:
    days = F.sequence(
        _epoch_day(F.col("time") - margin_seconds),
        _epoch_day(F.col("time") + margin_seconds),
    )
    return links.withColumn("day", F.explode(days)).select(
        _cell_key(F.col("day")).alias("cell"), *links.columns
    )


class LinkBurstStore:
    """Stores bursts of repeated links and their source links, under one directory.

    Both tables are bucketed by day. A late link may merge two sessions, so each batch re-reads
    only the sessions adjacent to its links.
    """

    def __init__(self, spark: SparkSession, path: str):
        keys = ["first_time", "author", "target"]
        self.bursts = KeyedTable(
            spark, f"{path}/bursts", keys, _epoch_day(F.col("first_time"))
        )
        self._links = KeyedTable(
            spark, f"{path}/links", ["cell"], F.shiftright("cell", _PAIR_BITS)
        )

    def apply(self, copies: DataFrame) -> None:
        new_links = materialize(
            _get_timestamped_copies(copies).drop("reply_to").dropna()
        )
        # Bursts count distinct comments, so duplicates from a replayed batch are harmless.
        self._links.append(
            new_links.withColumn("cell", _cell_key(_epoch_day(F.col("time"))))
        )
        links = self._whole_runs(new_links)
        candidate_starts = links.withColumnRenamed("time", "first_time")
        stale_bursts = (
            self.bursts.lookup(candidate_starts) if self.bursts.exists else None
        )
        self.bursts.upsert(detect_link_bursts(links), replacing=stale_bursts)

    def _whole_runs(self, new_links: DataFrame) -> DataFrame:
        """Read stored links in the cells around `new_links`, expanding until every session is complete."""
        cells = _explode_window_cells(new_links, MAX_GAP_SECONDS).select("cell")
        margin_seconds = fields.SECONDS_PER_DAY
        while True:
            cells = materialize(cells.distinct())
            links = materialize(self._links.lookup(cells).drop("cell"))
            required_cells = _explode_window_cells(links, MAX_GAP_SECONDS)
            boundary_links = filter_by_keys(
                required_cells, cells, ["cell"], keep_listed=False
            )
            if boundary_links.isEmpty():
                return links
            cells = cells.union(
                _explode_window_cells(
                    boundary_links.drop("cell"), margin_seconds
                ).select("cell")
            )
            margin_seconds *= 4


def maintain_bursts(copies: DataFrame, path: str, job: StreamJob) -> StreamingQuery:
    """Incrementally update the `LinkBurstStore` at `path`."""
    return job.start(
        copies, lambda batch: LinkBurstStore(batch.sparkSession, path).apply(batch)
    )
