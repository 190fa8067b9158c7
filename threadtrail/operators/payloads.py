"""Serialize groups to JSON Lines payloads and parse them back.

A payload table has the columns ``match_group`` and ``payload``. A payload may be split across several
rows, called *chunks*: each holds whole lines, no comment appears in more than one, and the payload is
the chunks in lexicographic order. Everything here except `assemble_payloads` works on chunks, so a
popular target never has to fit in one task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import json_lines
from threadtrail.operators.ordering import (
    concat_text_by_group,
    with_row_number,
    with_running_total,
)
from threadtrail.operators.sizing import estimate_task_count, materialize_for_size_stats
from threadtrail.operators.skew import salted_join
from threadtrail.schema import LINKED_COLUMNS, build_string_schema

PAYLOAD_FIELDS = ("component", "match_group", *LINKED_COLUMNS, "count")
PAGE_SIZE = 100


def serialize_payload_line() -> Column:
    """Serialize a group's row as one JSON line of its payload."""
    return json_lines.to_json_line(*PAYLOAD_FIELDS)


def to_payload_chunks(groups: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert groups to payload chunks of one line each."""
    return groups.select(
        "match_group", serialize_payload_line().alias("payload"), *extra_columns
    )


def assemble_payloads(chunks: DataFrame, **sums: Column) -> DataFrame:
    """Return one row per target with `sums` over its chunks and its full payload as a single string."""
    return concat_text_by_group(chunks, ["match_group"], "payload", "\n", **sums)


def paginate(chunks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split payloads into pages of `page_size` chunks, for stores with a value size limit.

    Pages are numbered from 1, and joining a target's pages with newlines gives its payload. Page size
    is bounded regardless of the target's size.
    """
    numbered = with_row_number(chunks, ["match_group"], ["payload"], "number")
    paged = numbered.withColumn("page", F.ceil(F.col("number") / page_size))
    return paged.groupBy("match_group", "page").agg(
        F.array_join(F.sort_array(F.collect_list("payload")), "\n").alias("payload")
    )


def paginate_by_bytes(chunks: DataFrame, max_bytes: int) -> DataFrame:
    """Split each payload's UTF-8 bytes into pages of at most `max_bytes`.

    Each row has ``page`` (from 1), ``n_pages`` and ``data``. An empty payload produces one empty page.
    """

    def get_page(offset: Column) -> Column:
        return F.call_function("div", offset, F.lit(max_bytes)) + 1

    # Prefix every chunk with a newline. The first newline is at offset -1, so no page includes it.
    size = F.octet_length("payload").cast("long") + 1
    end = F.col("end") - 1
    with_offsets = with_running_total(chunks, ["match_group"], ["payload"], size, "end")
    first_page, last_page = (
        get_page(F.greatest(offset, F.lit(0))) for offset in (end - size, end - 1)
    )
    page_start = (F.col("page") - 1) * max_bytes - (end - size)
    skip_bytes = F.greatest(page_start, F.lit(0))
    prefixed = F.concat(F.lit("\n"), "payload").cast("binary")
    part = F.substr(
        prefixed,
        (skip_bytes + 1).cast("int"),
        (page_start + max_bytes - skip_bytes).cast("int"),
    )
    parts = with_offsets.withColumn(
        "page", F.explode(F.sequence(first_page, last_page))
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("end", part.cast("string").alias("part")))
    )["part"]
    pages = parts.groupBy("match_group", "page").agg(
        F.array_join(sorted_parts, "").cast("binary").alias("data")
    )
    n_pages = get_page(F.greatest(F.sum(size) - 2, F.lit(0))).alias("n_pages")
    totals = materialize_for_size_stats(
        chunks.groupBy("match_group").agg(n_pages, F.count("*").alias("load"))
    )
    with_page_counts = salted_join(
        pages, totals.drop("load"), ["match_group"], load=totals
    )
    return with_page_counts.select("match_group", "page", "n_pages", "data")


def compute_fingerprints(chunks: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` of each target's payload bytes, whether stored whole or line by line.

    The fingerprint is the sum of the line hashes. A chunk with unsorted lines also adds its own hash.
    """
    lines = F.split("payload", "\n")
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    unsorted_hash = F.when(lines != F.sort_array(lines), F.xxhash64("payload"))
    terms = chunks.select(
        "match_group",
        F.explode_outer(F.array_append(hashes, unsorted_hash)).alias("term"),
    )
    return terms.groupBy("match_group").agg(
        F.sum(F.col("term").cast("decimal(28)")).alias("fingerprint")
    )


def count_lines(payload_col: str = "payload") -> Column:
    """Count the non-empty lines in a payload or chunk."""
    return F.array_size(F.array_remove(F.split(payload_col, "\n"), "")).cast("long")


def explode_payload_lines(chunks: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its 1-based position in the chunk as ``line_no``."""
    other_columns = chunks.drop("payload").columns
    lines = chunks.select(
        *other_columns, F.posexplode(F.split("payload", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def parse_payloads(
    chunks: DataFrame, fields: Sequence[str] = LINKED_COLUMNS
) -> DataFrame:
    """Parse `fields` as strings from every line that is a JSON object with an id."""
    parsed = json_lines.explode_fields_with_id("line", build_string_schema(*fields))
    # Splitting is cheap but parsing is expensive, so repartition in between to spread large payloads.
    lines = explode_payload_lines(chunks).repartition(
        estimate_task_count(chunks), "line_no", "line"
    )
    return lines.select("*", parsed).drop("line")


def parse_stored_comments(chunks: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse `fields` of each target's comments, deduplicating by id to the last of ``n_copies`` lines."""
    fields = list(dict.fromkeys(fields))
    return (
        parse_payloads(chunks, ["id", *fields])
        .groupBy("match_group", "id")
        .agg(
            F.max_by(F.struct(*fields), "line_no").alias("last"),
            F.count("*").alias("n_copies"),
        )
        .select("match_group", "id", "last.*", "n_copies")
    )
