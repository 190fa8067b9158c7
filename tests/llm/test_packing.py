import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_same_rows, make_df
from threadtrail.llm import packing
from threadtrail.llm.queries import TOKENIZER, packed_sequences
from threadtrail.llm.tokenizer import TextTokenizer, resolve_tokenizer_path


def brute_force_best_fit(
    pieces: list[tuple], capacity: int, max_per_source: int
) -> list[tuple]:
    bins, last_updated, placements = [], {}, []
    for step, (length, source, cluster) in enumerate(pieces):
        candidates = [
            (-used, last_updated[bin_id], bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if (used := sum(piece[0] for piece in bin_pieces)) + length <= capacity
            and (
                source is None
                or [piece[1] for piece in bin_pieces].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [piece[2] for piece in bin_pieces])
        ]
        if not candidates:
            bins.append([])
        negated_offset, _, bin_id = min(candidates, default=(0, 0, len(bins) - 1))
        bins[bin_id].append((length, source, cluster))
        last_updated[bin_id] = step
        placements.append((bin_id, -negated_offset))
    return placements


PIECES = st.tuples(
    st.integers(0, 20), st.none() | st.integers(0, 3), st.none() | st.integers(60, 70)
)


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=60), st.integers(1, 3))
def test_best_fit_matches_brute_force(pieces, max_per_source):
    assert packing.best_fit(*zip(*pieces), 20, max_per_source) == brute_force_best_fit(
        pieces, 20, max_per_source
    )


def test_best_fit_does_not_rescan_bins_for_skewed_source(monkeypatch):
    accessed_attrs = []

    class SpyBin(packing.Bin):
        def __getattribute__(self, name):
            accessed_attrs.append(name)
            return super().__getattribute__(name)

    monkeypatch.setattr(packing, "Bin", SpyBin)
    rng = random.Random(6)
    sources = [0] * 300 + rng.choices([0, 0, 1, 1, 2, None], k=300)
    pieces = [
        (rng.randint(0, 300), source, rng.choice([None, 1, 2, 3])) for source in sources
    ]
    assert packing.best_fit(*zip(*pieces), 1000, 1) == brute_force_best_fit(
        pieces, 1000, 1
    )
    assert packing.best_fit(*zip(*pieces), 1000, 2) == brute_force_best_fit(
        pieces, 1000, 2
    )
    accessed_attrs.clear()
    packing.best_fit(*zip(*pieces[:300]), 1000, 1)
    assert accessed_attrs.count("sources") < 10 * 300


def pack_and_check_bins(pieces: list, capacity: int, max_per_source: int) -> list[list]:
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        assert piece.bin_offset + piece.n_tokens <= capacity
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                piece[column] for piece in bin_pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return list(bins.values())


def test_skewed_source_and_cluster_pack_tightly_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 300)
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.randint(1, 150),
            rng.choice(["hot", "hot", "a", "b", "c", None]),
            n if n % 3 else 0,
        )
        for n in range(1500)
    ]
    docs = make_df(spark, rows, "doc_id long, size int, origin string, copies long")
    columns = F.col("size"), F.col("origin"), F.col("copies")
    pieces, repartitioned_pieces = (
        packing.pack_documents(docs.repartition(n), *columns, 100, 2).collect()
        for n in (1, 4)
    )
    assert_same_rows(pieces, repartitioned_pieces)
    assert len({piece.bin_id >> 24 for piece in pieces}) > 5
    assert sum(row[1] for row in rows) > 0.95 * 100 * len(
        pack_and_check_bins(pieces, 100, 2)
    )


def test_every_token_is_packed_exactly_once(spark):
    rows = [*EDGE_CASE_ROWS, (1, "The same text"), (2, " the SAME\ntext")]
    length = packing.token_count(TextTokenizer(resolve_tokenizer_path(TOKENIZER)))
    null_source = F.lit(None).cast("string")
    cluster = packing.duplicate_cluster_key()
    pieces = packing.pack_documents(
        documents(spark, rows), length, null_source, cluster
    ).collect()
    pack_and_check_bins(pieces, 2048, 1)

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    lengths = [
        (doc_id, len(reference_tokenizer.encode(text or "").ids) + 1)
        for doc_id, text in rows
    ]
    expected = [
        (i, start, min(2048, n - start))
        for i, n in lengths
        for start in range(0, n, 2048)
    ]
    assert_same_rows(
        [(piece.doc_id, piece.token_start, piece.n_tokens) for piece in pieces],
        expected,
    )
    assert len({piece.bin_id for piece in pieces if piece.doc_id in (1, 2)}) == 2


def test_near_duplicates_from_different_sources_never_share_a_bin(
    spark, as_if_large, tmp_path
):
    def make_near_duplicates(text):
        variants = (f"{text} word{n}" for n in range(100))
        fingerprint = reference_simhash(text)
        return text, next(
            variant
            for variant in variants
            if (reference_simhash(variant) ^ fingerprint).bit_count() <= 4
        )

    cyrillic = generate_text(3, 8, "cc")
    texts = [
        *make_near_duplicates(generate_text(1, 100)),
        *make_near_duplicates(generate_text(2, 100)),
        cyrillic,
        cyrillic.upper(),
        "",
        None,
    ]
    rows = list(zip([1, 2, None, None, 5, 6, 7, 8], texts, "abcdefgh"))
    docs = make_df(spark, rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = packed_sequences(spark, str(tmp_path)).collect()
    bin_by_source = {piece.source: piece.bin_id for piece in pieces}
    assert all(
        bin_by_source[left] != bin_by_source[right]
        for left, right in ("ab", "cd", "ef")
    )
    assert len(pieces) == len(rows) and len(pack_and_check_bins(pieces, 2048, 1)) == 2
    cluster_by_source = {piece.source: piece.cluster for piece in pieces}
    assert [cluster_by_source[source] for source in "abgh"] == [1, 1, None, None]


def test_pack_documents_handles_null_or_non_positive_lengths_and_empty_input(spark):
    def pack_rows(rows):
        docs = make_df(spark, rows, "doc_id long, size int")
        return packing.pack_documents(
            docs, F.col("size"), F.lit("web"), F.col("doc_id")
        ).collect()

    assert [piece.n_tokens for piece in pack_rows([(1, None), (2, -4), (3, 0)])] == [
        0,
        0,
        0,
    ]
    assert pack_rows([]) == []


def test_duplicate_rows_are_distributed_across_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 50)
    docs = make_df(spark, [(None, 3)] * 501, "doc_id long, size int")
    null_col = F.lit(None).cast("long")
    pieces = packing.pack_documents(
        docs, F.col("size"), null_col, null_col, 30
    ).collect()
    pool_sizes = Counter(piece.bin_id >> 24 for piece in pieces)
    assert pool_sizes.total() == 501 and max(pool_sizes.values()) < 100


def test_sequence_token_ids_match_their_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 100)
    ids = packing.token_ids(TextTokenizer(resolve_tokenizer_path(TOKENIZER)), end_id=2)
    columns = ids, F.col("doc_id") % 3, packing.duplicate_cluster_key()
    actual = []
    for sequence in packing.pack_sequences(
        documents(spark, EDGE_CASE_ROWS), *columns, 256, 2
    ).collect():
        assert (
            len(sequence.ids) == sum(piece.n_tokens for piece in sequence.pieces) <= 256
        )
        clusters = [
            piece.cluster for piece in sequence.pieces if piece.cluster is not None
        ]
        assert len(clusters) == len(set(clusters))
        for piece in sequence.pieces:
            piece_tokens = sequence.ids[
                piece.bin_offset : piece.bin_offset + piece.n_tokens
            ]
            actual.append((piece.doc_id, piece.token_start, piece_tokens))

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    encoded = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (i, start, tokens[start : start + 256])
        for i, tokens in encoded
        for start in range(0, len(tokens), 256)
    ]
    assert_same_rows(actual, expected)


def test_pack_sequences_handles_missing_token_ids_and_empty_input(spark):
    def pack_rows(rows):
        docs = make_df(spark, rows, "doc_id long, tokens array<long>")
        return packing.pack_sequences(
            docs, F.col("tokens"), F.col("doc_id"), F.col("doc_id")
        ).collect()

    (sequence,) = pack_rows([(1, None), (2, []), (3, [7, 8])])
    assert sequence.ids == [7, 8] and [piece.doc_id for piece in sequence.pieces] == [
        3,
        1,
        2,
    ]
    assert pack_rows([]) == []
