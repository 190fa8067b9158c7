"""Removing repeated runs of lines, found by content-defined chunking. Built-in functions only.

A rolling hash over the hashes of the last few lines decides whether a chunk ends after a line. The
cuts inside a passage therefore don't depend on where in a document it stands. A text is chunked once
for each remainder of that hash, so that every line ends a chunk in exactly one of the chunkings, and
a repeated passage is found even if one chunking happens to have no cut in it.

Cuts alone miss short passages and the edges of long ones, where they depend on the lines around. So the
shortest removable run that starts at a line, and the one that ends at it, are chunks too. They depend on
nothing outside them, and those within a removable passage cover all of it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.binding import let
from threadtrail.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    temp_column_name,
    join_by_document_key,
)
from threadtrail.operators.membership import KeyFilter
from threadtrail.scratch import release_materialized, materialize


def _lines() -> Column:
    return F.split("text", "\n")


def _line_numbers(lines: Column) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)


def _join_lines(lines: Column, numbers: Column) -> Column:
    return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """The cyclic polynomial hash of the window that ends with each line."""

    def rotated(value: Column, by: int) -> Column:
        return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))

    def ending_at(newest: Column, number: Column) -> Column:
        older = (
            rotated(F.coalesce(F.get(hashes, number - age), F.lit(0)), age)
            for age in range(1, window_lines)
        )
        return reduce(lambda total, term: total.bitwiseXOR(term), older, newest)

    return F.transform(hashes, ending_at)


def _run(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _chunk_content(lines: Column, run: Column) -> Column:
    return F.array_join(
        F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), "\n"
    )


def _trim_whitespace(content: Column) -> Column:
    return F.btrim(content, F.lit(ASCII_WHITESPACE))


def _content_defined_runs(lines: Column, mean_lines: int, window_lines: int) -> Column:
    """The chunks of all chunkings, by their ``first`` and ``last`` line number."""

    def between(ends: Column) -> Column:
        def chunk(last: Column, place: Column) -> Column:
            return _run(F.coalesce(F.get(ends, place - 1) + 1, F.lit(0)), last)

        return F.transform(ends, chunk)

    def chunkings(rolling: Column) -> Column:
        def chunking(remainder: Column) -> Column:
            def is_end(number: Column) -> Column:
                is_cut = F.pmod(rolling[number], F.lit(mean_lines)) == remainder
                return is_cut | (number == F.size(lines) - 1)

            return let(F.filter(_line_numbers(lines), is_end), between)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(mean_lines - 1)), chunking)
        )

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return let(let(hashes, lambda each: _rolling_hashes(each, window_lines)), chunkings)


def _shortest_runs(lines: Column, min_bytes: int) -> Column:
    """From each line with a word, down and up, the shortest run to another that has `min_bytes`."""
    # Every further line with a word adds at least two bytes, so no run needs more steps.
    steps = F.sequence(F.lit(1), F.lit(max(1, min_bytes // 2)))

    def among(worded: Column, sizes: Column) -> Column:
        def shortest(place: Column, up: int, down: int) -> Column:
            def extended(found: Column, step: Column) -> Column:
                run = _run(
                    F.get(worded, place - up * step), F.get(worded, place + down * step)
                )
                is_enough = (
                    F.octet_length(_trim_whitespace(_chunk_content(lines, run)))
                    >= min_bytes
                )
                return F.coalesce(found, F.when(is_enough, run))

            first = F.get(worded, place - up)
            last = F.get(worded, place + down)
            searched = F.aggregate(
                steps, F.lit(None).cast("struct<first: int, last: int>"), extended
            )
            pair_bytes = F.get(sizes, first) + F.get(sizes, last)
            return F.when(pair_bytes >= min_bytes, _run(first, last)).when(
                pair_bytes.isNotNull(), searched
            )

        downwards = F.transform(worded, lambda _, place: shortest(place, up=0, down=1))
        upwards = F.transform(worded, lambda _, place: shortest(place, up=1, down=0))
        return F.filter(F.concat(downwards, upwards), lambda run: run.isNotNull())

    def measured(sizes: Column) -> Column:
        worded = F.filter(_line_numbers(lines), lambda number: sizes[number] > 0)
        return let(worded, lambda numbers: among(numbers, sizes))

    return let(
        F.transform(lines, lambda line: F.octet_length(_trim_whitespace(line))),
        measured,
    )


def _deduplicate_runs(runs: Column) -> Column:
    """Runs are packed into numbers, since ``array_distinct`` takes quadratic time on structs."""
    packed = F.transform(
        runs, lambda run: F.shiftleft(run["first"].cast("long"), 32) + run["last"]
    )

    def unpacked(both: Column) -> Column:
        return _run(
            F.shiftright(both, 32).cast("int"), both.bitwiseAND(0xFFFFFFFF).cast("int")
        )

    return F.transform(F.array_distinct(packed), unpacked)


def _chunks(
    lines: Column, mean_lines: int, window_lines: int, min_bytes: int
) -> Column:
    """The chunks of both kinds, each once: ``first`` and ``last`` line number, and ``content``."""
    runs = F.concat(
        _content_defined_runs(lines, mean_lines, window_lines),
        _shortest_runs(lines, min_bytes),
    )
    return F.transform(
        _deduplicate_runs(runs),
        lambda run: run.withField("content", _chunk_content(lines, run)),
    )


def _digest(content: Column) -> Column:
    return F.xxhash64(content)


def line_chunks(
    docs: DataFrame, mean_lines: int = 3, window_lines: int = 2, min_bytes: int = 40
) -> DataFrame:
    """The chunks that may be removed: ``document`` key, ``first`` and ``last`` line, and ``content``.

    Such a chunk has words on at least two lines, and `min_bytes` bytes inside its outer white space.
    """
    if mean_lines < 2 or not 1 <= window_lines < 64:
        raise ValueError("mean_lines must be at least 2, and window_lines from 1 to 63")
    chunks = let(
        _lines(), lambda lines: _chunks(lines, mean_lines, window_lines, min_bytes)
    )
    bare = _trim_whitespace(F.col("content"))
    return (
        docs.select(document_key().alias("document"), chunks.alias("chunks"))
        .select("document", F.inline_outer("chunks"))
        .filter(bare.contains("\n") & (F.octet_length(bare) >= min_bytes))
    )


def repeated_lines(chunks: DataFrame) -> DataFrame:
    """Per ``document``, the sorted ``lines`` of its chunks whose content occurs earlier in the corpus.

    Digests find the suspects, and only their content is shuffled, to be compared byte for byte. Each
    task sends a content once, however many copies it has seen, and nothing is joined by content.
    """
    place = ["document", "first", "last"]
    chunks = chunks.withColumn("digest", _digest(F.col("content")))
    digests = materialize(chunks.drop("content"))
    repeated = digests.groupBy("digest").count().filter(F.col("count") > 1)
    is_suspect = KeyFilter(repeated, "digest").passes("digest")

    by_content = chunks.filter(is_suspect).groupBy("digest", "content")
    originals = by_content.agg(F.min(F.struct(*place)).alias("place")).select("place.*")
    copies = digests.filter(is_suspect).join(originals, place, "left_anti")
    numbers = F.flatten(F.collect_set(F.sequence("first", "last")))
    lines = F.sort_array(F.array_distinct(numbers)).alias("lines")
    found = materialize(copies.groupBy("document").agg(lines))
    release_materialized(digests)
    return found


def remove_repeated_chunks(
    docs: DataFrame,
    mean_lines: int = 3,
    window_lines: int = 2,
    min_bytes: int = 40,
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Take out of ``text`` every run of lines that occurs earlier in the corpus.

    A run with words on at least two lines and `min_bytes` bytes goes whole, whatever stands around it.
    Earlier means a smaller ``doc_id`` (null last), or higher up in the same text, so the first
    occurrence of every line stays. Every row is returned, with its other columns: a null text stays
    null, and a text that loses all its lines becomes empty. Rows equal in id and text are one
    document, and all get its result. Texts that merely share an id are ordered by a hash.

    Args:
        docs: The documents.
        mean_lines: The expected number of lines in a chunk, and the number of chunkings.
        window_lines: The number of lines that decide on a cut.
        min_bytes: Shorter chunks repeat by chance, and stay.
        removed_col: The column to add, or replace, with the numbers of the removed lines, from 0.
    """
    found = temp_column_name("lines")
    chunks = line_chunks(docs, mean_lines, window_lines, min_bytes)
    marked = join_by_document_key(docs, repeated_lines(chunks), found)
    remaining = let(
        _lines(),
        lambda lines: _join_lines(lines, F.array_except(_line_numbers(lines), found)),
    )
    cleaned = {
        "text": F.when(F.col(found).isNull(), F.col("text")).otherwise(remaining),
        removed_col: F.coalesce(found, F.array().cast("array<int>")),
    }
    return marked.withColumns(cleaned).drop(found)
