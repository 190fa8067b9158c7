"""Monthly comment dumps: JSON Lines in files named ``RC_YYYY-MM.bz2``.

An archive is either a single file or a folder of part files. bzip2 is splittable, so Spark reads a
large month in parallel either way.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.functions import json_lines
from threadtrail.operators.sizing import repartition_if_few_splits, estimate_task_count
from threadtrail.schema import COMMENT_SCHEMA
from threadtrail.sources.files import Folder

_MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
_ARCHIVE_NAME_PATTERN = rf"RC_({_MONTH_PATTERN})\.bz2"
ARCHIVE_GLOB = "RC_[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}.bz2"


def archive_name(month: str) -> str:
    return f"RC_{month}.bz2"


def is_month(col_name: str) -> Column:
    """Check whether a column's value is a month in ``YYYY-MM`` format."""
    return F.col(col_name).rlike(rf"\A{_MONTH_PATTERN}\z")


def extract_archive_month(file_name: Column | str = "file_name") -> Column:
    """Extract the month from an archive file name, or null if the name is not an exact match."""
    return F.nullif(
        F.regexp_extract(file_name, rf"\A{_ARCHIVE_NAME_PATTERN}\z", 1), F.lit("")
    )


def month_range(start_month: str, end_month: str) -> list[str]:
    """List the months from `start_month` (inclusive) to `end_month` (exclusive), all as ``YYYY-MM``."""
    for month in (start_month, end_month):
        if not re.fullmatch(_MONTH_PATTERN, month):
            raise ValueError(f"{month!r} is not a month of the form YYYY-MM")
    if end_month < start_month:
        raise ValueError(
            f"the range ends ({end_month}) before it starts ({start_month})"
        )
    start, end = (
        int(month[:4]) * 12 + int(month[5:]) - 1 for month in (start_month, end_month)
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end)]


def list_available_months(spark: SparkSession, folder: str) -> list[str]:
    """List the months that have an archive in `folder`, oldest first."""
    matches = (
        re.fullmatch(_ARCHIVE_NAME_PATTERN, name)
        for name in Folder(spark, folder).names()
    )
    return [match[1] for match in matches if match]


def list_available_months_in_range(
    spark: SparkSession, folder: str, start_month: str, end_month: str
) -> list[str]:
    """List the months in a half-open range that have an archive in `folder`."""
    requested_months = set(month_range(start_month, end_month))
    return [
        month
        for month in list_available_months(spark, folder)
        if month in requested_months
    ]


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or compressed text files, splitting on line feeds only."""
    return spark.read.schema("line string").text(list(paths), lineSep="\n")


def read_month_lines(
    spark: SparkSession, folder: str, months: Sequence[str]
) -> DataFrame:
    """Read ``month`` and ``line`` from the archives for `months`. No other files are opened."""
    lines_df = read_lines(
        spark, *(f"{folder}/{archive_name(month)}" for month in months)
    )
    month = F.regexp_extract(
        "_metadata.file_path", rf".*/{_ARCHIVE_NAME_PATTERN}(?:/[^/]+)?\z", 1
    )
    return lines_df.select(month.alias("month"), "line")


def parse_comment_lines(lines_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse non-blank lines as comments. Lines that aren't JSON objects yield all-null fields."""
    comment = json_lines.parse_object("line", COMMENT_SCHEMA)
    return lines_df.filter(~json_lines.is_blank("line")).select(
        *extra_cols, F.inline(F.array(comment))
    )


def parse_comments_with_id(lines_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse lines as comments, keeping only JSON objects that have an id."""
    return lines_df.select(
        *extra_cols, json_lines.explode_fields_with_id("line", COMMENT_SCHEMA)
    )


def read_comments_in_range(
    spark: SparkSession, folder: str, start_month: str, end_month: str
) -> DataFrame:
    """Read ``month`` and the comment fields for every non-blank line in a half-open month range."""
    months = list_available_months_in_range(spark, folder, start_month, end_month)
    return parse_comment_lines(read_month_lines(spark, folder, months), "month")


def write_dump(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new folder as uncompressed JSON Lines."""
    repartitioned_df = repartition_if_few_splits(lines_df, "line_id")
    repartitioned_df.select("line").write.text(path, compression="none", lineSep="\n")


def write_archives(lines_df: DataFrame, folder: str) -> None:
    """Write ``line`` to one bzip2 archive per ``file_name``, in a new folder."""
    # Compression dominates the cost, so range-partition to give each month tasks in proportion to its size.
    repartitioned_df = lines_df.repartitionByRange(
        estimate_task_count(lines_df), "file_name", "line_id"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", "line"
    )
    sorted_df.write.partitionBy("file_name").text(
        folder, compression="bzip2", lineSep="\n"
    )

    output_folder = Folder(lines_df.sparkSession, folder)
    for name in output_folder.names():
        if name.startswith("file_name="):
            output_folder.rename(name, name.removeprefix("file_name="))
