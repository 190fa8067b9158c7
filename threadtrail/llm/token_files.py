"""Read and write a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

A corpus directory contains:

- ``manifest.json``: the format, the shared frequency table and the start offset of each *part* in the
  global token stream. It is written last, so a directory without it is incomplete.
- ``blocks/``: the parts in order, one row per document: ``doc_id``, ``part``, ``offset`` (in tokens from
  the start of the part), ``n_tokens`` and its binary rANS ``blocks`` (see `rans`). Rows are stored
  as uncompressed Parquet so that Spark can commit, split and skip them on any file system.

Documents are compressed before they are sorted, so the shuffle is no larger than the output.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.llm.arrays import (
    SLICE_BYTES,
    ArrowTransform,
    as_binary,
    as_lists,
    bounded_slices,
    concat_bytes,
    concat_lists,
    map_column_slices,
    lengths_of,
    offsets,
    concat_ranges,
)
from threadtrail.llm.corpus import valid_utf8_text
from threadtrail.llm.rans import MAX_BLOCK_IDS, FrequencyTable, normalize_frequencies
from threadtrail.llm.tokenizer import TextTokenizer
from threadtrail.scratch import release_materialized, materialize
from threadtrail.sources.files import Folder

FORMAT = "rans-token-blocks-1"
MANIFEST = "manifest.json"


def _tokenize_documents(
    docs: DataFrame, tokenizer: TextTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each document, append `end_id`, and store ``ids`` as the raw bytes of an `id_dtype` array."""

    def make_transform() -> ArrowTransform:
        encode = tokenizer.encoder()

        def tokenize_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            lengths = lengths_of(ids)
            terminated_ids = np.insert(
                ids.flatten().to_numpy().astype(id_dtype), np.cumsum(lengths), end_id
            )
            return as_binary(terminated_ids, offsets(lengths + 1))

        return tokenize_batch

    ids = map_column_slices(valid_utf8_text(), "binary", make_transform)
    return docs.select(F.col("doc_id").cast("long"), ids.alias("ids"))


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in bounded_slices(lengths_of(batch["ids"]), SLICE_BYTES):
                counts += np.bincount(
                    concat_bytes(batch["ids"][rows]).view(id_dtype),
                    minlength=vocab_size,
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partition_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = dict(partition_counts.groupBy("id").sum("n").collect())
    return np.array([totals.get(token_id, 0) for token_id in range(vocab_size)])


def _compress_tokens(
    tokenized: DataFrame, table: FrequencyTable, id_dtype: np.dtype
) -> DataFrame:
    def compress_batch(documents: pa.Array) -> pa.Array:
        lengths = lengths_of(documents) // id_dtype.itemsize
        n_blocks = -(-lengths // MAX_BLOCK_IDS)
        remaining = np.repeat(lengths, n_blocks) - MAX_BLOCK_IDS * concat_ranges(
            0, n_blocks
        )
        blocks = table.encode(
            concat_bytes(documents).view(id_dtype), np.minimum(remaining, MAX_BLOCK_IDS)
        )
        return as_lists(pa.array(blocks, pa.binary()), n_blocks)

    n_tokens = (F.octet_length("ids") / id_dtype.itemsize).cast("long")
    blocks = map_column_slices(F.col("ids"), "array<binary>", lambda: compress_batch)
    return tokenized.select(
        "doc_id", n_tokens.alias("n_tokens"), blocks.alias("blocks")
    )


def _assign_part_offsets(compressed: DataFrame) -> DataFrame:
    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        next_offset = 0
        for batch in batches:
            starts = next_offset + offsets(batch["n_tokens"].to_numpy())
            next_offset = starts[-1]
            with_part = batch.append_column(
                "part", pa.array(np.full(len(batch), partition_id))
            )
            yield with_part.append_column("offset", pa.array(starts[:-1]))

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("blocks")
    sorted_docs = compressed.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_docs.mapInArrow(
        add_offsets, f"{compressed.schema.toDDL()}, part long, offset long"
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer: TextTokenizer, end_id: int
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the corpus to the new directory `path`.

    A null or empty text produces only the end id. Every row is written, including duplicates. Null
    document ids sort last, and ties are broken by a hash of the tokens. Other columns are
    ignored. An empty DataFrame produces a valid, empty corpus.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    spark = docs.sparkSession
    vocab_size = max(tokenizer.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenized = materialize(_tokenize_documents(docs, tokenizer, end_id, id_dtype))
    frequencies = normalize_frequencies(
        _count_token_ids(tokenized, vocab_size, id_dtype)
    )
    compressed = materialize(
        _compress_tokens(tokenized, FrequencyTable(frequencies), id_dtype)
    )
    release_materialized(tokenized)
    _assign_part_offsets(compressed).write.parquet(f"{path}/blocks", compression="none")
    release_materialized(compressed)

    # Safe to collect: there is at most one part per shuffle partition.
    part_sizes = dict(
        spark.read.parquet(f"{path}/blocks").groupBy("part").sum("n_tokens").collect()
    )
    part_starts = offsets(
        [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)]
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "part_starts": part_starts.tolist(),
        "frequencies": frequencies.tolist(),
    }
    Folder(spark, path).create_text(MANIFEST, json.dumps(manifest))


class TokenFiles:
    """Reader for a corpus written by `write_token_files`. Reading a corrupt block raises `CorruptBlockError`."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = json.loads(Folder(spark, path).read_text(MANIFEST))
        if manifest["format"] != FORMAT:
            raise ValueError(
                f"{path} has the format {manifest['format']}, not {FORMAT}"
            )
        part_starts = manifest["part_starts"]
        self.n_tokens = part_starts[-1]
        self._table = FrequencyTable(manifest["frequencies"])
        parts = spark.createDataFrame(
            pa.table({"part": range(len(part_starts)), "start": part_starts})
        )
        stored = spark.read.parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
        self._stored = stored.withColumn("start", F.col("start") + F.col("offset"))

    def _decoded(self, blocks: Column) -> Column:
        table = self._table

        def decode_batch(rows: pa.Array) -> pa.Array:
            ids = as_lists(*table.decode(rows.flatten().to_pylist()))
            return concat_lists(ids, lengths_of(rows))

        def get_max_token_counts(rows: pa.Array) -> np.ndarray:
            return lengths_of(rows) * MAX_BLOCK_IDS

        return map_column_slices(
            blocks, "array<int>", lambda: decode_batch, get_max_token_counts
        ).alias("ids")

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start`` (its global token offset) and ``ids``."""
        return self._stored.select("doc_id", "start", self._decoded(F.col("blocks")))

    def blocks(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for blocks overlapping the token range [`start`, `stop`)."""
        block_start = F.col("start") + F.col("number").cast("long") * MAX_BLOCK_IDS
        block_end = F.least(
            block_start + MAX_BLOCK_IDS, F.col("start") + F.col("n_tokens")
        )
        blocks = self._stored.select(
            "*", F.posexplode("blocks").alias("number", "block")
        )
        overlapping = blocks.filter((block_start < stop) & (block_end > start))
        return overlapping.select(
            "doc_id", block_start.alias("start"), self._decoded(F.array("block"))
        )
