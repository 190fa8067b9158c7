"""Best-fit packing of documents into training sequences, keeping conflicting documents apart.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are hash-partitioned into *pools* of bounded size, so every pool reflects the
corpus's distribution of sources and lengths, and a hot source or cluster is spread across all pools. One
task packs each pool in decreasing length order, starting with any source or cluster that needs many bins.

`pack_documents` assigns bins from lengths alone. `pack_sequences` packs token ids and returns sequences.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from threadtrail.llm.arrays import as_lists, concat_lists, map_column_slices
from threadtrail.llm.corpus import document_key, valid_utf8_text, split_words
from threadtrail.llm.simhash import near_duplicate_clusters
from threadtrail.llm.tokenizer import TextTokenizer
from threadtrail.network.components import label_edge_components
from threadtrail.operators.sizing import coalesce_small_splits, get_max_tasks
from threadtrail.operators.skew import salted_join, with_group_totals
from threadtrail.scratch import materialize, materialize_measured

POOL_PIECES = 4096
# A source or cluster is crowded if it alone needs more than this fraction of its pool's estimated bins.
CROWDED_SHARE = 0.25
# Cache a source's blocked residuals (where every bin is at its source limit) once there are this many.
MIN_REMEMBERED = 16


@dataclass
class Bin:
    """A sequence being packed. Sources and clusters have integer ids, and sets of them are bitmaps."""

    number: int
    residual: int
    # The bitmap at index i holds the sources with more than i pieces in this bin.
    sources: list[int]
    clusters: int = 0

    def add(self, length: int, source_bit: int, cluster_bit: int) -> None:
        self.residual -= length
        self.clusters |= cluster_bit
        first_free = next(
            i for i, bitmap in enumerate(self.sources) if not bitmap & source_bit
        )
        self.sources[first_free] |= source_bit


class OpenBins:
    """Bins ordered by residual capacity, with ties broken by insertion order."""

    def __init__(self):
        self._by_residual: dict[int, list[Bin]] = defaultdict(list)
        # Bit r is set while some bin has residual capacity r.
        self._residuals = 0
        # Per source, a bitmap of the residuals at which every bin is known to be at that source's limit.
        self._shut: dict[int, int] = {}

    def put(self, bin_: Bin) -> None:
        self._by_residual[bin_.residual].append(bin_)
        self._residuals |= 1 << bin_.residual
        for source_bit in self._shut:
            if not bin_.sources[-1] & source_bit:
                self._shut[source_bit] &= ~(1 << bin_.residual)

    def take_tightest(
        self, length: int, source_bit: int, cluster_bit: int
    ) -> Bin | None:
        """Pop the fullest bin with enough capacity and no conflict, scanning residuals in ascending order."""
        blocked = self._shut.get(source_bit, 0)
        candidates = self._residuals >> length << length & ~blocked
        while candidates:
            lowest_bit = candidates & -candidates
            bins = self._by_residual[lowest_bit.bit_length() - 1]
            is_blocked = True
            for index, bin_ in enumerate(bins):
                if bin_.sources[-1] & source_bit:
                    continue
                if not bin_.clusters & cluster_bit:
                    if len(bins) == 1:
                        self._residuals ^= lowest_bit
                    return bins.pop(index)
                is_blocked = False
            if (
                is_blocked
                and (blocked := blocked | lowest_bit).bit_count() >= MIN_REMEMBERED
            ):
                self._shut[source_bit] = blocked
            candidates ^= lowest_bit
        return None


def best_fit(
    lengths: list[int],
    sources: list[int | None],
    clusters: list[int | None],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Assign each piece a bin number and offset, in input order. A None source or cluster never conflicts."""
    open_bins, n_bins, placements = OpenBins(), 0, []
    for length, *group_ids in zip(lengths, sources, clusters):
        source_bit, cluster_bit = (
            0 if group_id is None else 1 << group_id for group_id in group_ids
        )
        bin_ = open_bins.take_tightest(length, source_bit, cluster_bit)
        if bin_ is None:
            bin_ = Bin(n_bins, capacity, [0] * max_per_source)
            n_bins = n_bins + 1
        placements.append((bin_.number, capacity - bin_.residual))
        bin_.add(length, source_bit, cluster_bit)
        open_bins.put(bin_)
    return placements


def _pack_pool(pool: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    """Pack one pool and return its pieces with their ``bin_id`` and ``bin_offset``."""

    def encode_column(column: str) -> pa.Array:
        return pool[column].combine_chunks().dictionary_encode().indices

    def get_group_sizes(column: str) -> np.ndarray:
        group_ids = encode_column(column).fill_null(-1).to_numpy() + 1
        return np.bincount(group_ids)[group_ids] * (group_ids > 0)

    # Pack crowded sources first. If packed last, each of their short pieces would need a new bin.
    bins_needed = np.maximum(
        get_group_sizes("source") / max_per_source, get_group_sizes("cluster")
    )
    is_crowded = bins_needed > max(
        1, CROWDED_SHARE * np.sum(pool["n_tokens"].to_numpy()) / capacity
    )
    tie_breakers = ((name, "ascending") for name in pool.column_names if name != "ids")
    sort_keys = [
        ("is_crowded", "descending"),
        ("n_tokens", "descending"),
        *tie_breakers,
    ]
    pool = pool.append_column("is_crowded", pa.array(is_crowded)).sort_by(sort_keys)

    piece_cols = (
        col.to_pylist()
        for col in (pool["n_tokens"], encode_column("source"), encode_column("cluster"))
    )
    bin_numbers, bin_offsets = np.array(
        best_fit(*piece_cols, capacity, max_per_source)
    ).T
    packed = pool.append_column(
        "bin_id", pa.array((pool["pool"].to_numpy() << 24) + bin_numbers)
    )
    return packed.append_column("bin_offset", pa.array(bin_offsets)).drop_columns(
        ["pool", "is_crowded"]
    )


def _build_sequences(packed: pa.Table) -> pa.Table:
    """Return one row per bin of a packed pool, with its token ``ids`` and the ``pieces`` they come from."""
    packed = packed.sort_by(
        [(name, "ascending") for name in ("bin_id", "bin_offset", "n_tokens")]
    )
    bin_ids, counts = np.unique(packed["bin_id"], return_counts=True)
    pieces = packed.drop_columns(["bin_id", "ids"]).to_struct_array().combine_chunks()
    ids = concat_lists(packed["ids"].combine_chunks(), counts)
    return pa.table({"bin_id": bin_ids, "ids": ids, "pieces": as_lists(pieces, counts)})


def token_ids(tokenizer: TextTokenizer, end_id: int) -> Column:
    """Return the token ids of a document's text, followed by `end_id`."""
    return F.array_append(
        map_column_slices(valid_utf8_text(), "array<int>", tokenizer.encoder), end_id
    )


def token_count(tokenizer: TextTokenizer) -> Column:
    """Count the tokens in a document's text, plus one for the end-of-document token."""
    return map_column_slices(valid_utf8_text(), "long", tokenizer.counter) + 1


def duplicate_cluster_key() -> Column:
    """Return a cluster key shared by texts that differ only in case and whitespace, or null for blank text."""
    return F.when(
        F.col("text").rlike(r"\S"), F.xxhash64(split_words(F.lower(valid_utf8_text())))
    )


def cluster_documents(docs: DataFrame, length: Column, source: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``length``, ``source`` and ``cluster`` of exact and near duplicates.

    Clusters are SimHash groups. SimHash only case-folds A-Z, so groups whose texts differ only in case
    and whitespace are merged. Blank texts get a null cluster. No text is shuffled.
    """
    metadata_cols = length.alias("length"), source.alias("source")
    # Coalesce small splits, since each task that counts tokens calls the tokenizer once per distinct word.
    rows = materialize(
        coalesce_small_splits(docs).select(
            document_key().alias("document"), *metadata_cols
        )
    )
    rows = materialize(salted_join(rows, near_duplicate_clusters(docs), ["document"]))
    has_word = F.col("wording").isNotNull()
    overlaps = (
        rows.filter(has_word)
        .select("wording", F.col("cluster").alias("src"))
        .distinct()
    )
    edges = with_group_totals(overlaps, ["wording"], dst=F.min("src")).filter(
        F.col("src") != F.col("dst")
    )
    components = label_edge_components(
        materialize(edges.select("src", "dst"))
    ).withColumnRenamed("node", "cluster")
    cluster = F.when(has_word, F.coalesce("group", "cluster")).alias("cluster")
    labelled = salted_join(rows, components, ["cluster"], "left")
    return labelled.select("document.doc_id", "length", "source", cluster)


def _n_pieces(capacity: int) -> Column:
    return F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))


def _materialize_and_count_pools(
    documents: DataFrame, capacity: int
) -> tuple[DataFrame, int]:
    """Materialize the documents and return them with the number of pools needed for their pieces."""
    materialized, metrics = materialize_measured(
        documents, n_pieces=F.sum(_n_pieces(capacity))
    )
    return materialized, math.ceil((metrics["n_pieces"] or 1) / POOL_PIECES)


def _number_duplicates(documents: DataFrame) -> DataFrame:
    """Add a ``copy`` number to distinguish duplicate rows, so they partition deterministically on retry.

    Duplicates are counted and then expanded in batches, so no single task generates all copies of a hot row.
    """
    row_counts = documents.groupBy(*documents.columns).count()
    batches = row_counts.withColumn(
        "run", F.explode(F.sequence(F.lit(1), "count", F.lit(POOL_PIECES)))
    )
    copy_numbers = F.sequence("run", F.least(F.col("run") + (POOL_PIECES - 1), "count"))
    repartitioned = batches.repartition(get_max_tasks(batches), *batches.columns)
    return repartitioned.select(
        *documents.columns, F.explode(copy_numbers).alias("copy")
    )


def _pieces(documents: DataFrame, capacity: int) -> DataFrame:
    last_piece = (_n_pieces(capacity) - 1).cast("int")
    pieces = documents.withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
    start = F.col("piece").cast("long") * capacity
    range_cols = {
        "token_start": start,
        "n_tokens": F.least(F.col("length") - start, F.lit(capacity)),
    }
    return pieces.withColumns(range_cols).drop("length")


def _group_by_pool(pieces: DataFrame, n_pools: int) -> GroupedData:
    pool_id = F.pmod(F.xxhash64(*pieces.drop("ids").columns), F.lit(n_pools))
    pooled = pieces.withColumn("pool", pool_id).drop("copy")
    return pooled.repartition(min(n_pools, get_max_tasks(pooled)), "pool").groupBy(
        "pool"
    )


def _validate_limits(capacity: int, max_per_source: int) -> None:
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and max_per_source must be positive")


def pack_documents(
    docs: DataFrame,
    length: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    max_per_source: int = 1,
) -> DataFrame:
    """Assign every token of every row to a bin of `capacity` tokens.

    A bin holds at most one piece per duplicate `cluster` and at most `max_per_source` pieces per `source`.
    Each piece is assigned to the fullest eligible bin in its pool. Ties between pieces are broken by id,
    and ties between bins by which reached that fill level first.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``piece`` (zero-based), ``token_start``
    and ``n_tokens`` (its token range in the document), ``bin_id`` (unique, not consecutive) and
    ``bin_offset``. A null source or cluster never conflicts. A null or negative `length` is treated as
    zero and produces one empty piece. Duplicate rows and rows with a null id are packed normally. Other
    columns are ignored.
    """
    _validate_limits(capacity, max_per_source)
    length = F.greatest(length.cast("long"), F.lit(0)).alias("length")
    metadata = docs.select(
        "doc_id", source.alias("source"), cluster.alias("cluster"), length
    )
    documents, n_pools = _materialize_and_count_pools(metadata, capacity)
    pieces = _pieces(_number_duplicates(documents), capacity)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, max_per_source)

    schema = (
        pieces.drop("copy")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    return _group_by_pool(pieces, n_pools).applyInArrow(pack, schema)


def pack_sequences(
    docs: DataFrame,
    ids: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    max_per_source: int = 1,
) -> DataFrame:
    """Pack the token `ids` of every row using the rules of `pack_documents`, shuffling them only once.

    Returns one row per sequence: ``bin_id``, its unpadded ``ids``, and its ordered ``pieces``, whose
    offsets are the attention mask boundaries. Null `ids` are treated as empty. Pool assignment depends on
    a row's input position, so repartitioning the input produces different but equally full sequences.
    """
    _validate_limits(capacity, max_per_source)
    encoded = docs.select(
        "doc_id", source.alias("source"), cluster.alias("cluster"), ids.alias("ids")
    )
    ids_or_empty = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    derived_cols = {
        "ids": ids_or_empty,
        "length": F.size(ids_or_empty),
        "copy": F.monotonically_increasing_id(),
    }
    documents, n_pools = _materialize_and_count_pools(
        encoded.withColumns(derived_cols), capacity
    )
    token_slice = F.slice("ids", (F.col("token_start") + 1).cast("int"), capacity)
    pieces = _pieces(documents, capacity).withColumn("ids", token_slice)

    def pack(pool: pa.Table) -> pa.Table:
        return _build_sequences(_pack_pool(pool, capacity, max_per_source))

    piece_schema = (
        pieces.drop("copy", "ids").schema.toNullable().add("bin_offset", "long")
    )
    schema = StructType.fromDDL("bin_id long, ids array<int>").add(
        "pieces", ArrayType(piece_schema)
    )
    return _group_by_pool(pieces, n_pools).applyInArrow(pack, schema)
