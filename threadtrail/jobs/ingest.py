"""Jobs that ingest comments from dumps into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.operators.archive_checks import validate_lines
from threadtrail.operators.comments import deduplicate_comments
from threadtrail.operators.membership import build_duplicate_key_filter
from threadtrail.operators.sizing import repartition_if_few_splits
from threadtrail.scratch import materialize, scratch_scope
from threadtrail.sources import archives
from threadtrail.sources.stores import CommentTable
from threadtrail.sources.versioned import VersionedTable


def monthly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table of raw comments partitioned by archive month."""
    return VersionedTable(spark, path, partition_by="month")


def ingest_archives(
    spark: SparkSession, source: str, table_path: str, first_month: str, end_month: str
) -> VersionedTable:
    """Ingest the archives from `first_month` (inclusive) to `end_month` (exclusive) into a monthly table.

    Partitions for the available months are overwritten in a single commit. All other partitions are
    preserved, including months in the range that have no archive.
    """
    months = archives.list_available_months_in_range(
        spark, source, first_month, end_month
    )
    raw_comments = archives.parse_comment_lines(
        archives.read_month_lines(spark, source, months), "month"
    )
    table = monthly_table(spark, table_path)
    table.overwrite_partitions(raw_comments, months)
    return table


def quarantine_lines(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> VersionedTable:
    """Write valid lines to a monthly table and quarantine invalid lines with a rejection reason.

    Returns the quarantine table.
    """
    spark = lines.sparkSession
    is_rejected = F.col("reason").isNotNull()
    quarantine_table = VersionedTable(spark, quarantine_path)
    with scratch_scope(spark):
        validation_results = validate_lines(lines).withColumn(
            "line", F.when(is_rejected, F.col("line"))
        )
        validation_results = materialize(validation_results)
        quarantine_table.overwrite(
            validation_results.filter(is_rejected).drop("comment")
        )
        valid_rows = validation_results.filter(~is_rejected).withColumn(
            "month", archives.extract_archive_month()
        )
        monthly_table(spark, table_path).overwrite(
            valid_rows.select("month", "comment.*")
        )
    return quarantine_table


def parse_archive_comments(lines: DataFrame) -> DataFrame:
    """Parse comments from the lines whose ``file_name`` is a valid archive name."""
    archive_lines = lines.filter(archives.extract_archive_month().isNotNull())
    return archives.parse_comments_with_id(
        repartition_if_few_splits(archive_lines, "line_id")
    )


def load_comments(raw_comments: DataFrame, table_path: str) -> None:
    """Initialize the table maintained by `upsert_comments` with the latest historical record per id.

    `raw_comments` is scanned more than once so that only duplicate ids are shuffled for deduplication.
    """
    is_duplicate = build_duplicate_key_filter(raw_comments, "id")
    latest = raw_comments.filter(~is_duplicate).unionByName(
        deduplicate_comments(raw_comments.filter(is_duplicate))
    )
    CommentTable(raw_comments.sparkSession, table_path).overwrite(latest)


def upsert_comments(raw_comments: DataFrame, table_path: str) -> DataFrame:
    """Upsert raw comments into a table that keeps only the latest record per id.

    Returns the ``id`` and ``action`` of each row that was ``inserted`` or ``updated``.
    """
    return CommentTable(raw_comments.sparkSession, table_path).merge(raw_comments)
