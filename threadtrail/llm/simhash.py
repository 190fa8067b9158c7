"""Near-duplicate detection using SimHash fingerprints and a hierarchical index in Gray code order.

The index has three levels, none of which introduces false negatives:

1. The 64 bits are split into a few more blocks than the maximum Hamming distance, so similar fingerprints
   match on some of them. Each combination of blocks, with its bit pattern, is the root of one *tree*.
2. Spark sorts each tree's fingerprints by Gray rank and splits them into *pages* of bounded size. Internal
   nodes store the bits their pages share, and joins descend the tree, pruning node pairs too far apart.
3. Tasks continue the traversal within the remaining page pairs (`gray_index`).

Fingerprints are deduplicated first, and tasks return spanning edges rather than all matching pairs.

Near duplicates of a very common text form a dense cluster (the ``cloud`` column) of fingerprints too
similar to prune. Edges within and between adjacent pages already connect most of it. Dense trees are
then rebuilt with each cluster on its own pages, which do not need to be compared with each other.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.llm.arrays import (
    bounded_slices,
    map_column_slices,
    lengths_of,
    offsets,
    concat_ranges,
)
from threadtrail.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    temp_column_name,
    valid_utf8_text,
)
from threadtrail.llm.gray_index import find_spanning_edges
from threadtrail.llm.span_hashes import span_hashes
from threadtrail.network.components import label_edge_components
from threadtrail.operators.membership import KeyFilter
from threadtrail.operators.ordering import with_row_number
from threadtrail.operators.sizing import get_max_tasks
from threadtrail.operators.skew import filter_by_keys, salted_join, with_group_totals
from threadtrail.scratch import release_materialized, materialize, materialize_measured

SEED = 42
# Bit votes are first summed in 8-bit counters, which would overflow above this value.
SHINGLES_PER_RUN = 255
PAGE_SIZE = 4096
# Each internal node has 2 ** UPPER_BITS children.
UPPER_BITS = 4
# A tree with more pages than this is considered dense.
CROWDED_PAGES = 32
FINGERPRINTS_PER_STEP = 1 << 18
_FOLDED = bytes.maketrans(
    ASCII_WHITESPACE.encode(), b" " * len(ASCII_WHITESPACE)
).lower()


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of hashes. The group sizes, `counts`, must be nonzero."""
    n_runs = -(-counts // SHINGLES_PER_RUN)
    run_starts = np.repeat(
        offsets(counts)[:-1], n_runs
    ) + SHINGLES_PER_RUN * concat_ranges(0, n_runs)
    codes = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        run_votes = (
            np.add.reduceat(hashes >> bit & 0x0101010101010101, run_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        votes = np.add.reduceat(run_votes, offsets(n_runs)[:-1], dtype=np.int64)
        codes[votes > counts[:, None] // 2] |= 1 << bit
    return codes.view(np.int64).ravel()


def _normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z, trim the text and collapse whitespace to single spaces."""
    text = text.translate(_FOLDED).strip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text


def _codes(normalized_texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash (the bitwise majority of its shingle hashes) as a signed 64-bit integer."""
    data = b" ".join([*normalized_texts, b""])
    sizes = np.fromiter(map(len, normalized_texts), np.int64)
    word_starts = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
    )
    text_first_words = np.searchsorted(word_starts, offsets(sizes + 1))
    widths = np.minimum(np.diff(text_first_words), shingle_words)
    n_shingles = np.diff(text_first_words) - widths + 1
    shingle_first_words = concat_ranges(text_first_words[:-1], n_shingles)
    starts = word_starts[shingle_first_words]
    lengths = (
        word_starts[shingle_first_words + np.repeat(widths, n_shingles)] - 1 - starts
    )
    return np.where(
        sizes > 0,
        _majority_bits(span_hashes(data, starts, lengths, SEED), n_shingles),
        0,
    )


def _case_insensitive_hashes(normalized_texts: list[bytes]) -> pa.Array:
    """Hash each text after Unicode lowercasing, returning null for empty texts."""
    lowercased = (
        text if text.isascii() else text.decode().lower().encode()
        for text in normalized_texts
    )
    hashes = [xxhash.xxh64_intdigest(text) if text else None for text in lowercased]
    return pa.array(hashes, pa.uint64()).view(pa.int64())


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, with_wording: bool
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> pa.Array:
        normalized = list(map(_normalize_text, texts.cast(pa.binary()).to_pylist()))
        text_hashes = (
            _case_insensitive_hashes(normalized)
            if with_wording
            else pa.nulls(len(normalized), pa.int64())
        )
        codes = pa.array(_codes(normalized, shingle_words))
        return pa.StructArray.from_arrays(
            [codes, text_hashes], ["fingerprint", "wording"]
        )

    hashes = map_column_slices(
        valid_utf8_text(),
        "struct<fingerprint: long, wording: long>",
        lambda: hash_batch,
    )
    hashed_docs = docs.select(document_key().alias("document"), hashes.alias("found"))
    return hashed_docs.select("document", "found.*")


def gray_rank(code: Column) -> Column:
    """Return the rank of `code` in the reflected Gray code, offset to sort as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), 63))


def root_masks(max_distance: int, root_blocks: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within `max_distance` match under at least one."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    blocks = [block.sum() for block in np.array_split(bits, max_distance + root_blocks)]
    return (
        np.array(list(combinations(blocks, root_blocks)))
        .sum(axis=1)
        .view(np.int64)
        .tolist()
    )


def _build_index_entries(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Return one row per ``fingerprint`` and ``tree``, with its Gray ``rank`` and a null ``cloud``."""
    code = F.col("fingerprint")
    # Hash collisions are harmless: they only merge trees.
    trees = F.array(*(F.xxhash64(F.lit(mask), code.bitwiseAND(mask)) for mask in masks))
    ranked = fingerprints.select(
        code, gray_rank(code).alias("rank"), F.lit(None).cast("long").alias("cloud")
    )
    return ranked.withColumn("tree", F.explode(trees))


def _assign_dense_clusters(pages: DataFrame, groups: DataFrame) -> DataFrame:
    """Explode `pages` into entries, setting ``cloud`` to the group id for groups of at least `PAGE_SIZE`."""
    group_sizes = with_group_totals(groups, ["group"], size=F.count("*"))
    clusters = (
        group_sizes.filter(F.col("size") >= PAGE_SIZE)
        .select("node", "group")
        .toDF("fingerprint", "cloud")
    )
    entries = pages.select("tree", F.explode("fingerprints").alias("fingerprint"))
    ranked = entries.withColumn("rank", gray_rank(F.col("fingerprint")))
    return materialize(ranked.join(clusters, "fingerprint", "left"))


def _node_summary_aggs(and_col: str, or_col: str) -> list[Column]:
    """Return aggregates for a subtree's bitwise AND, bitwise OR and cluster (if all entries share one)."""
    is_single_cluster = (F.count("cloud") == F.count("*")) & (
        F.min("cloud") == F.max("cloud")
    )
    cluster = F.when(is_single_cluster, F.min("cloud")).alias("cloud")
    return [
        F.bit_and(and_col).alias("in_all"),
        F.bit_or(or_col).alias("in_any"),
        cluster,
    ]


def _build_pages(entries: DataFrame) -> DataFrame:
    numbered = with_row_number(entries, ["tree"], ["cloud", "rank"], "place")
    pages = numbered.groupBy(
        "tree", F.floor((F.col("place") - 1) / PAGE_SIZE).alias("page")
    ).agg(
        F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))[
            "fingerprint"
        ].alias("fingerprints"),
        *_node_summary_aggs("fingerprint", "fingerprint"),
    )
    return pages.filter((F.size("fingerprints") > 1) | (F.col("page") > 0))


def _candidate_page_pairs(
    pages: DataFrame, last_page: int, max_distance: int
) -> DataFrame:
    """Return the pairs of distinct pages (``left``, ``right``) in each ``tree`` that remain after pruning."""
    roots = pages.filter(F.col("page") == 1).select("tree")
    pages = pages.join(roots, "tree", "left_semi")
    pairs = roots.withColumns({"left": F.lit(0), "right": F.lit(0)})
    left_only_bits = F.col("left_all").bitwiseAND(F.bitwise_not("right_any"))
    right_only_bits = F.col("right_all").bitwiseAND(F.bitwise_not("left_any"))
    may_match = F.bit_count(left_only_bits.bitwiseOR(right_only_bits)) <= max_distance
    may_be_disconnected = F.coalesce(
        F.col("left_cloud") != F.col("right_cloud"), F.lit(True)
    )
    for shift in reversed(range(0, last_page.bit_length(), UPPER_BITS)):
        by_node = pages.groupBy("tree", F.shiftright("page", shift).alias("node"))
        nodes = by_node.agg(*_node_summary_aggs("in_all", "in_any"))
        nodes = materialize(
            nodes.withColumn("parent", F.shiftright("node", UPPER_BITS))
        )
        for side in ("left", "right"):
            children = nodes.toDF(
                "tree", side, f"{side}_all", f"{side}_any", f"{side}_cloud", "parent"
            )
            parents = pairs.withColumnRenamed(side, "parent")
            pairs = parents.join(children, ["tree", "parent"]).drop("parent")
        pairs = pairs.filter(
            (F.col("left") <= F.col("right")) & may_match & may_be_disconnected
        )
        pairs = materialize(pairs.select("tree", "left", "right"))
    return pairs.filter(F.col("left") < F.col("right"))


def _adjacent_page_pairs(pages: DataFrame) -> DataFrame:
    page = F.col("page")
    return pages.filter(page > 0).select(
        "tree", (page - 1).alias("left"), page.alias("right")
    )


def _join_page_fingerprints(pages: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Look up ``left_page`` and ``right_page`` for `pairs`, and add self-comparisons (null ``right_page``)."""
    self_pairs = pages.filter(F.col("cloud").isNull()).select(
        F.col("fingerprints").alias("left_page")
    )
    if pairs is None:
        return self_pairs.withColumn("right_page", F.lit(None).cast("array<long>"))
    for side in ("left", "right"):
        page_lookup = pages.select("tree", "page", "fingerprints").toDF(
            "tree", side, f"{side}_page"
        )
        pairs = pairs.repartition(get_max_tasks(pairs), "tree", side).join(
            page_lookup, ["tree", side]
        )
    return pairs.select("left_page", "right_page").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _links(comparisons: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = lengths_of(batch["left_page"]) + lengths_of(batch["right_page"])
            for rows in bounded_slices(sizes, FINGERPRINTS_PER_STEP):
                left = batch["left_page"][rows]
                right = batch["right_page"][rows]
                left_indices = np.arange(len(left))
                is_pair = lengths_of(right) > 0
                right_indices = np.where(
                    is_pair, len(left) + np.cumsum(is_pair) - 1, left_indices
                )
                codes = np.concatenate([left.flatten(), right.flatten()])
                page_sizes = np.concatenate(
                    [lengths_of(left), lengths_of(right)[is_pair]]
                )
                src, dst = find_spanning_edges(
                    codes, page_sizes, left_indices, right_indices, max_distance
                )
                yield pa.record_batch({"src": src, "dst": dst})

    return materialize(comparisons.mapInArrow(find_edges, "src long, dst long"))


def _link_dense_trees(pages: DataFrame, last_page: int, max_distance: int) -> DataFrame:
    """Link fingerprints in two passes: find the clusters in dense trees, then those trees' remaining edges."""
    dense_trees = materialize(
        pages.filter(F.col("page") == CROWDED_PAGES).select("tree")
    )
    dense_pages, sparse_pages = (
        filter_by_keys(pages, dense_trees, ["tree"], keep) for keep in (True, False)
    )
    pairs = _candidate_page_pairs(sparse_pages, CROWDED_PAGES - 1, max_distance).union(
        _adjacent_page_pairs(dense_pages)
    )
    edges = _links(_join_page_fingerprints(pages, pairs), max_distance)
    groups = label_edge_components(edges)

    entries = _assign_dense_clusters(dense_pages, groups)
    clustered_pages = materialize(_build_pages(entries))
    remaining_edges = _links(
        _join_page_fingerprints(
            clustered_pages,
            _candidate_page_pairs(clustered_pages, last_page, max_distance),
        ),
        max_distance,
    )
    release_materialized(dense_trees, edges, entries, clustered_pages)
    return remaining_edges.union(groups)


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 4, root_blocks: int = 2
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within `max_distance`."""
    entries = _build_index_entries(
        distinct_fingerprints, root_masks(max_distance, root_blocks)
    )
    pages, metrics = materialize_measured(
        _build_pages(entries), last_page=F.max("page")
    )
    last_page = metrics["last_page"] or 0
    if last_page < CROWDED_PAGES:
        pairs = (
            _candidate_page_pairs(pages, last_page, max_distance) if last_page else None
        )
        edges = _links(_join_page_fingerprints(pages, pairs), max_distance)
    else:
        edges = _link_dense_trees(pages, last_page, max_distance)
    release_materialized(pages)
    return edges


def _with_group_representative(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    root_blocks: int,
    with_wording: bool = False,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and the smallest key in its group (``first``)."""
    if (
        shingle_words < 1
        or root_blocks < 1
        or not 0 <= max_distance <= 64 - root_blocks
    ):
        raise ValueError(
            "shingle_words and root_blocks must be positive, and max_distance fit 64 bits"
        )
    hashed_docs = materialize(_compute_fingerprints(docs, shingle_words, with_wording))
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("document").alias("own"), F.count("*").alias("load")
    )
    fingerprints = materialize(fingerprints)
    groups = label_edge_components(
        link_fingerprints(fingerprints, max_distance, root_blocks)
    )
    grouped = fingerprints.join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = grouped.filter(F.col("group").isNotNull() | (F.col("load") > 1))
    duplicates = materialize(
        duplicates.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    representatives = with_group_totals(
        duplicates.drop("load"), ["group"], first=F.min("own")
    )
    representatives = materialize(representatives.select("fingerprint", "first"))
    labelled = salted_join(
        hashed_docs, representatives, ["fingerprint"], "left", load=duplicates
    )
    return labelled.withColumn("first", F.coalesce("first", "document"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, root_blocks: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (long) and ``component_id`` (its group's smallest id).

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than a shingle is treated
    as a single shingle. Null, empty and blank texts get fingerprint zero and are matched like any other.
    Duplicate rows are preserved. Rows with a null id are matched too, and ``component_id`` is null only
    if every id in the group is null. Other columns are ignored.

    Args:
        docs: The input documents.
        shingle_words: The number of words in a shingle.
        max_distance: The maximum Hamming distance at which two fingerprints match.
        root_blocks: The number of bit blocks shared within a tree. Does not affect results. Higher values
            give more, much smaller trees: use 2 for up to a billion documents and 3 beyond that.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance, root_blocks)
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def near_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, root_blocks: int = 2
) -> DataFrame:
    """Map each distinct ``document`` key to a ``cluster``, its ``component_id`` in `near_duplicate_groups`.

    Falls back to a hash if that id is null or non-numeric. Texts that differ only in whitespace and
    Unicode case have the same ``wording`` hash, which is null for texts with no words.
    """
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, root_blocks, with_wording=True
    )
    cluster = F.coalesce(F.col("first.doc_id").try_cast("long"), F.xxhash64("first"))
    return materialize(
        grouped.select("document", cluster.alias("cluster"), "wording").distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, root_blocks: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text,
    an arbitrary one is kept. Very little of the retained documents' text is shuffled.
    """
    key_col = temp_column_name("key")
    grouped = _with_group_representative(docs, shingle_words, max_distance, root_blocks)
    should_drop = F.col("document") != F.col("first")
    key_counts = grouped.groupBy(
        F.col("document").alias(key_col), should_drop.alias("goes")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(F.col("goes") | (F.col("count") > 1))
    )
    is_candidate = KeyFilter(duplicate_keys, key_col).passes(document_key())
    candidates = (
        docs.filter(is_candidate)
        .withColumn(key_col, document_key())
        .dropDuplicates([key_col])
    )
    retained = candidates.join(
        duplicate_keys.filter("goes").select(key_col), key_col, "left_anti"
    ).drop(key_col)
    return docs.filter(~is_candidate).unionByName(retained)
