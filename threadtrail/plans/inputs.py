"""Helpers that prepare a data directory's tables as inputs for operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.functions.links import MENTION
from threadtrail.operators.comments import (
    get_current_comments,
    get_current_links,
    get_thread_comments,
)
from threadtrail.scratch import new_scratch_path
from threadtrail.sources import archives, tables
from threadtrail.sources.stores import GroupStore


def load_comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each comment that belongs to a thread, with its whole-body link."""
    return get_thread_comments(tables.raw_comments(spark, data_dir))


def load_all_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of every comment, in a thread or not, with its first community mention."""
    return get_current_comments(tables.raw_comments(spark, data_dir), MENTION)


def load_all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments whose latest version mentions a community."""
    return get_current_links(tables.raw_comments(spark, data_dir), MENTION)


def create_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the archive lines as bzip2 files to a new scratch directory and return its path."""
    archive_dir = new_scratch_path(spark, "archives")
    archives.write_archives(tables.archive_lines(spark, data_dir), archive_dir)
    return archive_dir


def create_month_dump(spark: SparkSession, data_dir: str, month: str) -> str:
    """Write one month's archive lines, uncompressed, to a new scratch directory and return its path."""
    lines = tables.archive_lines(spark, data_dir)
    path = new_scratch_path(spark, "dump")
    archives.write_dump(
        lines.filter(lines.file_name == archives.archive_name(month)), path
    )
    return path


def create_populated_store(spark: SparkSession, data_dir: str) -> GroupStore:
    """Create a scratch store populated from the `stored_groups` table."""
    store = GroupStore(spark, new_scratch_path(spark, "store"))
    store.load(tables.stored_groups(spark, data_dir))
    return store
