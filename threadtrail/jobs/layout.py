"""File layout that clusters comments by post."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.operators.sizing import estimate_task_count
from threadtrail.operators.skew import salted_join
from threadtrail.schema import CLEAN_COLUMNS
from threadtrail.sources.versioned import VersionedTable

# Spark pads part-file numbers to five digits. Beyond that, file name order would not match sort order.
MAX_FILES = 100_000


def write_by_post(comments: DataFrame, path: str) -> VersionedTable:
    """Write comments sorted by post and id in file name order, never splitting a post across files.

    Comments with a null ``post_id`` are partitioned by id and may span any number of files.
    """
    n_files = min(estimate_task_count(comments), MAX_FILES)
    fallback_key = F.when(F.col("post_id").isNull(), F.col("id"))
    partitioned_comments = comments.select(*CLEAN_COLUMNS).repartitionByRange(
        n_files, "post_id", fallback_key
    )
    table = VersionedTable(comments.sparkSession, path)
    table.overwrite(partitioned_comments.sortWithinPartitions("post_id", "id"))
    return table


def with_file_position(df: DataFrame) -> DataFrame:
    """Add a 1-based ``position``, ordered by file name and row index, to rows read directly from Parquet."""
    indexed_rows = df.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = indexed_rows.groupBy("file_name").agg(F.count("*").alias("load"))
    # This unpartitioned window processes only one row per file.
    row_offset = F.sum("load").over(Window.orderBy("file_name")) - F.col("load")
    file_offsets = row_counts.select("file_name", row_offset.alias("before"))
    position = (F.col("before") + F.col("row_index") + 1).alias("position")
    return salted_join(
        indexed_rows, file_offsets, ["file_name"], load=row_counts
    ).select(*df.columns, position)
