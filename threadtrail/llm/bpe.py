"""Byte-level BPE over overlapping chunks, so that a long text can be encoded by many tasks in parallel.

A text is split into chunks that each overlap the next, and every chunk is pre-tokenized into pieces
independently. A chunk may begin in the middle of a piece, but once it shares a piece boundary with
the previous chunk, the two scans agree from there on. The chunks are stitched together at that
shared boundary, and each chunk encodes only the pieces between its two stitch points.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.llm.arrays import (
    ArrowTransform,
    concat_lists,
    map_column_slices,
    lengths_of,
    map_slices,
)
from threadtrail.llm.byte_ranks import ByteRanks
from threadtrail.llm.corpus import document_key, valid_utf8_text
from threadtrail.llm.piece_cache import PieceCache
from threadtrail.scratch import materialize

# The pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of trailing pieces that text after the chunk can change, e.g. "'" and "l" becoming "'ll".
UNSTABLE_PIECES = 2

_SCAN = pa.struct({name: pa.list_(pa.int32()) for name in ("lengths", "head", "tail")})
_SCAN_DDL = "struct<lengths: array<int>, head: array<int>, tail: array<int>>"


def _split(pattern: str, text: str) -> list[str]:
    pieces = regex.findall(pattern, text)
    if sum(map(len, pieces)) != len(text):
        raise ValueError(
            "the split pattern must match every character, and capture no group"
        )
    return pieces


def _encode_pieces(encoder: PieceCache, rows: Iterable[list[str]]) -> pa.ListArray:
    pieces = [pa.array(row, pa.binary()) for row in rows]
    return concat_lists(
        encoder(pa.concat_arrays(pieces)), np.array([len(row) for row in pieces])
    )


def _encode_single_chunks(
    texts: DataFrame, ranks: ByteRanks, pattern: str
) -> DataFrame:
    """Encode texts that fit in a single chunk, which need no stitching and no shuffle."""

    def encode(encoder: PieceCache, batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = (_split(pattern, text.as_py()) for text in batch["text"])
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": _encode_pieces(encoder, pieces)}
        )

    return map_slices(
        texts, "doc_id long, ids array<int>", lambda: partial(encode, ranks.encoder())
    )


def _scan_chunks(
    texts: DataFrame, pattern: str, chunk_size: int, overlap: int
) -> DataFrame:
    """Split texts into chunks, with their piece ``lengths`` and the piece boundaries in both overlaps.

    ``head`` offsets are relative to the start of the chunk, and ``tail`` offsets to the start of the next.
    """

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + chunk_size + overlap]
                for start in range(0, len(text) - overlap, chunk_size)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def find_boundaries(chunk: str) -> dict:
        lengths = np.fromiter(map(len, _split(pattern, chunk)), np.int32)
        stable = np.cumsum(np.append(0, lengths[:-UNSTABLE_PIECES]), dtype=np.int32)
        head = stable[stable <= overlap]
        tail = stable[stable >= chunk_size] - chunk_size
        return {"lengths": lengths, "head": head, "tail": tail}

    def scan(chunks: pa.Array) -> pa.Array:
        return pa.array(map(find_boundaries, chunks.to_pylist()), _SCAN)

    chunks = map_column_slices(
        F.col("text"), "array<string>", lambda: split_into_chunks
    )
    distinct_chunks = (
        texts.select(document_key().alias("document"), chunks.alias("chunks"))
        .select("document", F.posexplode_outer("chunks").alias("number", "chunk"))
        .groupBy("document", "number", "chunk")
        .agg(F.count("*").alias("n_rows"))
    )
    return materialize(
        distinct_chunks.withColumn(
            "scan", map_column_slices(F.col("chunk"), _SCAN_DDL, lambda: scan)
        )
    )


def _resolve_chunk_boundaries(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Return each chunk's ``start`` and ``stop`` offsets (null: chunk end), valid if ``is_stitched``."""
    doc_window = Window.partitionBy("document")
    ordered_window = doc_window.orderBy("number")
    shared_boundaries = F.array_intersect(
        F.lag("scan.tail").over(ordered_window), "scan.head"
    )
    start = F.when(F.col("number") == 0, 0).otherwise(F.array_min(shared_boundaries))
    range_cols = {
        "stop": F.lead("start").over(ordered_window) + chunk_size,
        "is_stitched": F.bool_and(F.col("start").isNotNull()).over(doc_window),
    }
    return materialize(
        chunks.select("document", "number", start.alias("start")).withColumns(
            range_cols
        )
    )


def _extract_chunk_pieces(chunk: pa.StructScalar) -> list[str]:
    text, start, stop = (chunk[name].as_py() for name in ("chunk", "start", "stop"))
    stop = len(text) if stop is None else stop
    boundaries = chain([0], accumulate(chunk["lengths"].values.to_numpy().tolist()))
    return [
        text[begin:end] for begin, end in pairwise(boundaries) if start <= begin < stop
    ]


def _encode_stitched(
    chunks: DataFrame, boundaries: DataFrame, ranks: ByteRanks
) -> DataFrame:
    def make_transform() -> ArrowTransform:
        encoder = ranks.encoder()
        return lambda rows: _encode_pieces(encoder, map(_extract_chunk_pieces, rows))

    stitched = chunks.join(boundaries.filter("is_stitched"), ["document", "number"])
    chunk = F.struct("chunk", "scan.lengths", "start", "stop")
    chunk_ids = map_column_slices(
        chunk,
        "array<int>",
        make_transform,
        lambda rows: lengths_of(rows.field("chunk")),
    )
    ids = F.flatten(F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"])
    encoded_docs = (
        stitched.withColumn("ids", chunk_ids)
        .groupBy("document", "n_rows")
        .agg(ids.alias("ids"))
    )
    with_duplicates = encoded_docs.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.select("document.doc_id", "ids")


def encode_documents(
    docs: DataFrame,
    ranks: ByteRanks,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    The result matches encoding the text in a single pass, regardless of chunk size. If an overlap has
    no shared boundary because a piece spans it, that text is retried with larger chunks and overlaps.
    Null and empty texts produce no tokens. Rows with a null ``doc_id`` and duplicate rows are
    preserved, and other columns are ignored.

    `pattern` must match every character and must not use lookbehind. A piece may depend on the text
    after it only within the next `UNSTABLE_PIECES` pieces.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    chunk_size = chunk_chars
    overlap = overlap_chars
    encoded_dfs = []
    while True:
        fits_in_chunk = F.length("text") <= chunk_size + overlap
        chunks = _scan_chunks(
            texts.filter(~fits_in_chunk), pattern, chunk_size, overlap
        )
        boundaries = _resolve_chunk_boundaries(chunks, chunk_size)
        encoded_dfs.append(
            _encode_single_chunks(texts.filter(fits_in_chunk), ranks, pattern)
        )
        encoded_dfs.append(_encode_stitched(chunks, boundaries, ranks))
        unstitched = boundaries.filter(
            ~F.col("is_stitched") & (F.col("number") == 0)
        ).select("document")
        if unstitched.isEmpty():
            return reduce(lambda acc, df: acc.unionByName(df), encoded_dfs)
        join_condition = document_key() == F.col("document")
        texts = materialize(
            texts.filter(~fits_in_chunk).join(
                materialize(unstitched), join_condition, "left_semi"
            )
        )
        overlap *= 32
        chunk_size = max(chunk_size, 4 * overlap)


def decode_ids(ids: Column, ranks: ByteRanks) -> Column:
    """Decode `ids` to raw bytes, so partial UTF-8 characters are safe. Null input yields no bytes."""
    return map_column_slices(ids, "binary", lambda: ranks.decode)
