"""Helpers to read file streams, replay tables as streams and process micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadtrail.scratch import scratch_scope
from threadtrail.sources import archives
from threadtrail.sources.files import Folder


@dataclass(frozen=True)
class StreamJob:
    """The checkpoint location and trigger for a streaming query.

    Without an `interval` (e.g. ``"10 minutes"``), the query processes all available data and stops,
    to be restarted by a scheduler.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch. The last batch is replayed after a failure."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(handle_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in `folder`."""
    return (
        spark.readStream.schema(schema)
        .options(**_batch_limit_options(files_per_batch))
        .parquet(folder)
    )


def read_archive_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from monthly archives as they arrive in `folder`. Other files are never opened."""
    reader = spark.readStream.schema("line string").options(
        **_batch_limit_options(files_per_batch)
    )
    return reader.text(f"{folder}/{archives.ARCHIVE_GLOB}", lineSep="\n")


def replay_as_stream(df: DataFrame, folder: str, n_batches: int) -> DataFrame:
    """Write `df` to a new folder and stream it back in about `n_batches` micro-batches."""
    spark = df.sparkSession
    n_target_files = n_batches * spark.sparkContext.defaultParallelism
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / n_target_files)
    ).parquet(folder)
    n_written_files = sum(
        name.endswith(".parquet") for name in Folder(spark, folder).names()
    )
    return read_parquet_stream(
        spark, folder, df.schema, math.ceil(n_written_files / n_batches)
    )


def replay_archives(spark: SparkSession, folder: str, n_batches: int) -> DataFrame:
    """Stream the existing archives in `folder` in about `n_batches` micro-batches."""
    lines_df = archives.read_month_lines(
        spark, folder, archives.list_available_months(spark, folder)
    )
    return read_archive_stream(
        spark, folder, math.ceil(len(lines_df.inputFiles()) / n_batches)
    )
