import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df, collect_sorted
from threadtrail.llm import gray_index, simhash
from threadtrail.llm.span_hashes import span_hashes


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return (bits + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_span_hashes_match_xxhash_across_lengths(seed):
    data = random.Random(1).randbytes(200)
    spans = [
        (start, length) for length in range(150) for start in (0, 3, len(data) - length)
    ]
    expected = [
        xxhash.xxh64_intdigest(data[start : start + length], seed)
        for start, length in spans
    ]
    assert span_hashes(data, *np.array(spans).T, seed).tolist() == expected


def reference_components(fingerprints, edges) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(fingerprints, max_distance: int = 4) -> dict[int, frozenset]:
    close_pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, close_pairs)


def generate_clustered_fingerprints(seed: int, n: int) -> list[int]:
    """Generate up to `n` distinct fingerprints by flipping one to six bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < n:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


ORIGINAL = generate_text(1, 900)
ROWS = [
    *EDGE_CASE_ROWS,
    (5, ORIGINAL),
    (3, ORIGINAL.upper().replace(" ", "\t ")),
    (4, f"{ORIGINAL} more"),
    (None, ORIGINAL),
    (6, "a b c d e"),
    (7, "É"),
    (8, "é"),
    *((n, generate_text(n)) for n in range(10, 30)),
]


def test_near_duplicate_groups_match_brute_force(spark):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    groups = brute_force_groups({fingerprint for _, fingerprint in doc_fingerprints})

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, other in doc_fingerprints
                if other in groups[fingerprint] and i is not None
            ),
            default=None,
        )

    result = collect_sorted(simhash.near_duplicate_groups(documents(spark, ROWS)))
    assert_same_rows(
        result,
        [
            (doc_id, fingerprint, get_min_doc_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )
    assert [row[0] for row in result if row[2] == 3] == [3, 4, 5, None]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [-1, 3, 6, 7, 8, *range(10, 30), 900, 903, 904, 905, 906, 906, None]
    assert [
        doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")
    ] == expected


@pytest.mark.parametrize("crowded_pages", [16, 1000])
def test_multi_page_trees_preserve_connected_components(
    spark, as_if_large, monkeypatch, crowded_pages
):
    monkeypatch.setattr(simhash, "CROWDED_PAGES", crowded_pages)
    monkeypatch.setattr(simhash, "PAGE_SIZE", 3)
    monkeypatch.setattr(simhash, "UPPER_BITS", 2)
    fingerprints = generate_clustered_fingerprints(1, 400)
    edges = simhash.link_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert reference_components(fingerprints, edges) == brute_force_groups(fingerprints)


def test_dense_cluster_avoids_all_pairs_page_comparisons(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAGE_SIZE", 16)
    comparison_counts = []
    original_links = simhash._links

    def links_spy(comparisons_df, max_distance):
        comparison_counts.append(comparisons_df.count())
        return original_links(comparisons_df, max_distance)

    monkeypatch.setattr(simhash, "_links", links_spy)
    # A dense cluster plus two outliers: one with a single edge into the cluster and one isolated.
    fingerprints = [*range(1024), 0b1111 << 12 | 700, 0b11111 << 16]
    edges = simhash.link_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert set(reference_components(fingerprints, edges).values()) == {
        frozenset(fingerprints[:-1]),
        frozenset(fingerprints[-1:]),
    }
    # Each page is compared with itself, its neighbour and the outlier page, rather than up to 64 others.
    n_pages = len(simhash.root_masks(4, 2)) * len(fingerprints) // 16
    assert sum(comparison_counts) < 3 * n_pages


@pytest.mark.parametrize("max_distance", [0, 2, 4, 9])
def test_gray_forest_close_pairs_match_brute_force(max_distance, monkeypatch):
    monkeypatch.setattr(gray_index, "PAIRS_PER_STEP", 50)
    fingerprints = np.array(generate_clustered_fingerprints(max_distance, 300)).view(
        np.uint64
    )
    forest = gray_index.GrayForest(
        fingerprints, np.array([1, 70, len(fingerprints) - 71])
    )
    batches = forest.close_pairs(*np.triu_indices(3), max_distance)
    actual = sorted(pair for batch in batches for pair in zip(batch.left, batch.right))
    assert actual == list(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance
                )
            )
        )
    )


@pytest.mark.parametrize("n_neighbours", [0, gray_index.N_NEIGHBOURS])
@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_pruning_connected_nodes_preserves_components(
    max_distance, n_neighbours, monkeypatch
):
    monkeypatch.setattr(gray_index, "PAIRS_PER_STEP", 50)
    monkeypatch.setattr(gray_index, "N_NEIGHBOURS", n_neighbours)
    fingerprints = sorted(
        {
            *generate_clustered_fingerprints(max_distance, 400),
            *random.Random(0).sample(range(1 << 12), 500),
        }
    )
    page_sizes = np.array([1, 300, len(fingerprints) - 301])
    src, dst = gray_index.find_spanning_edges(
        np.array(fingerprints), page_sizes, *np.triu_indices(3), max_distance
    )
    assert reference_components(fingerprints, zip(src, dst)) == brute_force_groups(
        fingerprints, max_distance
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes_df = spark.range(64).select(F.shiftleft("id", 58).alias("code"))
    sorted_codes = [
        row.code for row in codes_df.orderBy(simhash.gray_rank(F.col("code"))).collect()
    ]
    assert sorted_codes[0] == 0
    assert {
        ((a ^ b) % 2**64).bit_count() for a, b in zip(sorted_codes, sorted_codes[1:])
    } == {1}


@pytest.mark.parametrize("root_blocks", [1, 2, 3])
def test_fingerprints_within_max_distance_share_a_root(root_blocks):
    rng = random.Random(0)
    masks = simhash.root_masks(4, root_blocks)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
