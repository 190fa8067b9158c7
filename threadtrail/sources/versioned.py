"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a job that fails
midway loses rows, and a table can't be overwritten while reading from itself. Here, each write goes
to a new folder, and a small manifest then lists the folders that make up the table::

    <path>/data/write=<unique>/[<column>=<value>/]part-*.parquet
    <path>/versions/0000000007.json

Nothing is ever deleted. `VersionedTable.unused_folders` lists what a retention policy may remove.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtrail.operators.membership import KeyFilter
from threadtrail.operators.sizing import get_input_bytes, will_broadcast
from threadtrail.operators.skew import filter_by_keys, salted_join
from threadtrail.scratch import materialize
from threadtrail.sources.files import Folder

BUCKET_BYTES = 1 << 30
MAX_FRAGMENTS = 32
# Lookups of up to this many keys use predicate pushdown to skip non-matching Parquet pages.
MAX_PUSHED_KEYS = 256
# Probing this many rows usually reveals when that limit is exceeded, without a full shuffle.
PROBED_ROWS = 4 * MAX_PUSHED_KEYS
PAGE_ROWS = 512


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class VersionedTable:
    """A versioned table, optionally partitioned by one column whose values are safe in folder names.

    An instance sees the snapshot that was current when it was opened, plus its own writes. Its next
    write fails if another writer has committed since (but see `Folder.rename` on simultaneous
    commits). Keyword arguments to a write are metadata (`notes`), committed together with the rows.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._versions = Folder(spark, f"{self.path}/versions")
        manifest_names = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        self._current: dict[str, Any] = {"number": 0, "folders": {}, "notes": {}}
        if manifest_names:
            self._current = json.loads(self._versions.read_text(manifest_names[-1]))

    @property
    def version(self) -> int:
        return self._current["number"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def n_bytes(self) -> int:
        return sum(self._current["folders"].values())

    @property
    def notes(self) -> dict[str, Any]:
        return self._current["notes"]

    def fragments(self) -> Counter[str]:
        """Count the fragments (one per write) in each partition."""
        return Counter(map(_parse_partition_value, self._current["folders"]))

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the full table, or only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = self._current["folders"]
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        schema = StructType.fromJson(self._current["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        return df.select(*schema.names)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        self._commit(df, notes, survives=lambda folder: False)

    def overwrite_partitions(
        self, df: DataFrame, partitions: Iterable[Any], **notes: Any
    ) -> None:
        """Overwrite the given partitions with `df`. Any that receive no rows are left empty."""
        partition_values = set(map(str, partitions))
        self._commit(
            df,
            notes,
            survives=lambda folder: _parse_partition_value(folder)
            not in partition_values,
        )

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._commit(df, notes, survives=lambda folder: True)

    def unused_folders(self) -> list[str]:
        """List the folders that belong only to older versions or uncommitted writes."""
        write_folders = Folder(self.spark, f"{self.path}/data").names()
        all_folders = {
            folder
            for write_folder in write_folders
            for folder in self._folders_of(write_folder)
        }
        unused = all_folders - set(self._current["folders"])
        return [f"{self.path}/data/{folder}" for folder in sorted(unused)]

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self._partition_by:
            return [write_folder]
        names = Folder(self.spark, f"{self.path}/data/{write_folder}").names()
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{self._partition_by}=")
        ]

    def _commit(
        self, df: DataFrame, notes: dict[str, Any], survives: Callable[[str], bool]
    ) -> None:
        next_version = self.version + 1
        write_folder = f"write=v{next_version}-{uuid.uuid4().hex}"
        data_folder = Folder(self.spark, f"{self.path}/data")
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(
            f"{data_folder.path}/{write_folder}", partitionBy=self._partition_by
        )
        retained = {
            folder: size
            for folder, size in self._current["folders"].items()
            if survives(folder)
        }
        manifest = {
            "number": next_version,
            "schema": df.schema.toNullable().jsonValue(),
            "folders": retained
            | {
                folder: data_folder.size(folder)
                for folder in self._folders_of(write_folder)
            },
            "notes": self.notes | notes,
        }
        self._versions.create_text(f"{next_version:010d}.json", json.dumps(manifest))
        self._current = manifest


class KeyedTable:
    """A hash-bucketed versioned table with fixed-cost lookups and upserts for small sets of keys.

    Upserts are merge-on-read: they append the new rows, plus *tombstones* that hide older rows for the
    replaced keys. Bucket b stores its tombstones in partition ``~b`` until both are compacted.
    Buckets are added as the table grows, so that each holds about `BUCKET_BYTES`.

    Args:
        keys: Non-null key columns for lookups and upserts. A key may have multiple rows.
        bucket_by: An expression over the first key column. Rows with equal values share a bucket.
        n_buckets: Minimum number of buckets. Defaults to one per core.

    DataFrames that supply keys are evaluated more than once, so they should be cheap to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: Column,
        n_buckets: int | None = None,
    ):
        self.path = path
        self.keys = list(keys)
        self.files = VersionedTable(spark, path, partition_by="bucket")
        self._hash = F.xxhash64(bucket_by)
        self._fewest_buckets = n_buckets or spark.sparkContext.defaultParallelism

    @property
    def exists(self) -> bool:
        return self.files.exists

    def read(self) -> DataFrame:
        return self._current_rows(range(self._n_buckets))

    def read_split(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows last written at or before `version`, and those written or compacted since."""
        buckets = range(self._n_buckets)
        is_older = F.col("_version") <= version
        # Prefilter to avoid shuffling the whole table when there are too many tombstones to broadcast.
        may_be_removed = KeyFilter(
            self.files.read(~b for b in buckets), *self.keys
        ).passes(*self.keys)
        unaffected_df = self.files.read(buckets).filter(~may_be_removed).drop("bucket")
        df = unaffected_df.unionByName(self._dated_rows(buckets, may_be_removed))
        return df.filter(is_older).drop("_version"), df.filter(~is_older).drop(
            "_version"
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching `keys_df` on the first key column. May include other rows in their buckets."""
        first_key = F.col(self.keys[0])
        bucket = self._bucket(self._n_buckets)
        key_buckets_df = keys_df.select(first_key, bucket)
        bucket_by_key = dict(probed_rows := key_buckets_df.take(PROBED_ROWS))
        if len(bucket_by_key) <= MAX_PUSHED_KEYS and len(probed_rows) == PROBED_ROWS:
            bucket_by_key = dict(key_buckets_df.distinct().take(MAX_PUSHED_KEYS + 1))
        if len(bucket_by_key) <= MAX_PUSHED_KEYS:
            return self._current_rows(
                set(bucket_by_key.values()), first_key.isin(list(bucket_by_key))
            )
        return self._current_rows(
            [row[0] for row in keys_df.select(bucket).distinct().collect()]
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys_df`."""
        return filter_by_keys(self.read_near(keys_df), keys_df, self.keys)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table (anti join)."""
        if not self.exists:
            return df
        existing_df = self.read_near(df).select(self.keys)
        if not will_broadcast(existing_df):
            # Semi join first, so that a small batch can be broadcast instead of shuffling the table.
            existing_df = existing_df.distinct().join(
                df.select(self.keys).distinct(), self.keys, "left_semi"
            )
        return filter_by_keys(df, existing_df, self.keys, keep_listed=False).select(
            df.columns
        )

    def overwrite(self, df: DataFrame) -> None:
        self._lay_out_anew(df, get_input_bytes(df))

    def append(self, df: DataFrame) -> None:
        self._change(df, removed=None)

    def insert(self, df: DataFrame) -> None:
        """Insert only the rows with new keys, making the operation idempotent."""
        self.append(self.absent(df))

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Delete all rows whose key is in `replacing` (defaults to `df`), and insert `df`."""
        if replacing is None and self.exists:
            df = replacing = materialize(df)
        self._change(df, replacing)

    @property
    def _n_buckets(self) -> int:
        return self.files.notes.get("n_buckets", self._fewest_buckets)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(self._hash, F.lit(n_buckets))

    def _current_rows(
        self, buckets: Collection[int], condition: Column | str = "true"
    ) -> DataFrame:
        return self._dated_rows(buckets, condition).drop("_version")

    def _dated_rows(
        self, buckets: Collection[int], condition: Column | str = "true"
    ) -> DataFrame:
        df = self.files.read(buckets).filter(condition).drop("bucket")
        columns = df.columns
        fragment_counts = self.files.fragments()
        if tombstone_partitions := [
            ~bucket for bucket in buckets if str(~bucket) in fragment_counts
        ]:
            tombstones = (
                self.files.read(tombstone_partitions)
                .filter(condition)
                .groupBy(self.keys)
            )
            joined_df = salted_join(
                df, tombstones.agg(F.max("_version").alias("_from")), self.keys, "left"
            )
            df = joined_df.filter(
                F.col("_from").isNull() | (F.col("_version") >= F.col("_from"))
            )
        return df.select(columns)

    def _change(self, df: DataFrame, removed: DataFrame | None) -> None:
        if not self.exists:
            self.overwrite(df)
            return
        self.files.append(self._laid_out(df, self._n_buckets, removed))
        fragment_counts = self.files.fragments().items()
        if self.files.n_bytes > 2 * BUCKET_BYTES * self._n_buckets:
            self._lay_out_anew(self.read(), self.files.n_bytes)
        elif fragmented := {
            max(int(part), ~int(part))
            for part, n in fragment_counts
            if n > MAX_FRAGMENTS
        }:
            compacted_df = self._laid_out(
                self._current_rows(fragmented), self._n_buckets
            )
            self.files.overwrite_partitions(
                compacted_df, fragmented | {~bucket for bucket in fragmented}
            )

    def _lay_out_anew(self, df: DataFrame, n_bytes: int) -> None:
        n_buckets = max(self._fewest_buckets, math.ceil(n_bytes / BUCKET_BYTES))
        self.files.overwrite(
            self._laid_out(df, n_buckets), keys=self.keys, n_buckets=n_buckets
        )

    def _laid_out(
        self, df: DataFrame, n_buckets: int, removed: DataFrame | None = None
    ) -> DataFrame:
        bucketed_df = df.withColumn("bucket", self._bucket(n_buckets))
        if removed is not None:
            tombstones_df = removed.select(
                *self.keys, F.bitwise_not(self._bucket(n_buckets)).alias("bucket")
            )
            bucketed_df = bucketed_df.unionByName(
                tombstones_df.distinct(), allowMissingColumns=True
            )
        # Rebalancing splits a skewed bucket across tasks. Sorting lets readers skip Parquet pages.
        versioned_df = bucketed_df.withColumn("_version", F.lit(self.files.version + 1))
        return versioned_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a keyed table, versioned table or plain Parquet folder."""
    table = VersionedTable(spark, path)
    if keys := table.notes.get("keys"):
        return KeyedTable(spark, path, keys, F.col(keys[0])).read()
    return table.read() if table.exists else spark.read.parquet(path)
