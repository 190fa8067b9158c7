"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

The codes are hash-partitioned into bounded *shards* and the queries into bounded *blocks*. A task indexes
one shard and searches it for one block of queries (`multi_index`), and Spark merges the per-shard results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.llm.arrays import (
    as_binary,
    concat_bytes,
    map_column_slices,
    lengths_of,
    offsets,
    concat_ranges,
)
from threadtrail.llm.multi_index import MultiIndex
from threadtrail.operators.sizing import get_max_tasks, get_core_count
from threadtrail.operators.skew import top_n_per_group
from threadtrail.scratch import materialize_measured

SHARD_CODES = 1 << 21
# Approximate limit on the neighbours returned per task, which bounds the size of a query block.
BLOCK_RESULTS = 1 << 20


def sign_code(vector: Column) -> Column:
    """Binarize a vector to one bit per element, set if it is positive. Null and NaN elements map to 0."""

    def pack_signs(vectors: pa.Array) -> pa.Array:
        lengths = lengths_of(vectors)
        byte_offsets = offsets(-(-lengths // 8))
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], lengths)] = (
            vectors.flatten().fill_null(0).to_numpy() > 0
        )
        return as_binary(np.packbits(bits), byte_offsets)

    return F.when(
        F.size(vector) > 0, map_column_slices(vector, "binary", lambda: pack_signs)
    )


def _split_into_segments(codes: pa.ChunkedArray, n_segments: int) -> np.ndarray:
    """Convert the codes to zero-padded rows of 16-bit segments."""
    codes = codes.combine_chunks()
    matrix = np.zeros((len(codes), 2 * n_segments), np.uint8)
    matrix[np.arange(2 * n_segments) < lengths_of(codes)[:, None]] = concat_bytes(codes)
    return matrix.view(np.uint16)


def _distinct_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    codes = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")
    )
    return codes.filter(F.col("id").isNotNull() & (F.length("code") > 0)).distinct()


def _replicate_to_tiles(
    df: DataFrame, bucket_col: str, n_buckets: int, other: str, n_replicas: int
) -> DataFrame:
    """Hash rows into `n_buckets` buckets, and replicate each to `n_replicas` tiles along the `other` axis."""
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.xxhash64("id", "code"), F.lit(n_buckets)).cast("int")
    )
    replicated = bucketed.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return replicated.repartition(get_max_tasks(df), "shard", "block")


def nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    id_col: str = "id",
    code_col: str = "code",
) -> DataFrame:
    """Return the `k` nearest rows of `codes` by Hamming distance for each query, or all rows if fewer.

    Both tables have an integer id and a binary code; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``. Ties go to the smaller id, and
    a query that also appears in `codes` matches itself. Rows with a null id, or a null or empty code,
    are dropped from both inputs. Duplicate rows count once, but an id with two codes is treated as two
    rows, each with its own results. Shorter codes are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    metrics = {
        "n": F.count("*"),
        "n_bytes": F.coalesce(F.max(F.length("code")), F.lit(1)),
    }
    # Among rows with the same code, only the k smallest ids can appear in any result.
    candidates = top_n_per_group(
        _distinct_codes(codes, id_col, code_col), ["code"], ["id"], k
    )
    index_df, index_stats = materialize_measured(candidates.drop("rank"), **metrics)
    query_df, query_stats = materialize_measured(
        _distinct_codes(queries, id_col, code_col), **metrics
    )
    n_segments = math.ceil(max(index_stats["n_bytes"], query_stats["n_bytes"]) / 2)
    n_shards = max(1, math.ceil(index_stats["n"] / SHARD_CODES))
    n_blocks = math.ceil(
        max(query_stats["n"] * k / BLOCK_RESULTS, get_core_count(codes) / n_shards)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        neighbour_idx = distances = np.zeros((len(block), 0), np.int64)
        if len(block) and len(shard):
            shard_index = MultiIndex(_split_into_segments(shard["code"], n_segments))
            neighbour_idx, distances = shard_index.nearest(
                _split_into_segments(block["code"], n_segments), k
            )
        query_rows = block.take(
            np.repeat(np.arange(len(block)), neighbour_idx.shape[1])
        )
        return pa.table(
            {
                "query_id": query_rows["id"],
                "code": query_rows["code"],
                "neighbour_id": shard["id"].take(neighbour_idx.ravel()),
                "distance": distances.ravel().astype(np.int32),
            }
        )

    blocks = _replicate_to_tiles(
        query_df, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    shards = _replicate_to_tiles(
        index_df, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    schema = "query_id long, code binary, neighbour_id long, distance int"
    shard_results = blocks.cogroup(shards).applyInArrow(search, schema)
    merged = top_n_per_group(
        shard_results, ["query_id", "code"], ["distance", "neighbour_id"], k
    )
    return merged.select("query_id", "rank", "neighbour_id", "distance")
