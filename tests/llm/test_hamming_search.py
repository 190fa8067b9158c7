import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted
from threadtrail.llm import hamming_search, multi_index, queries
from threadtrail.llm.hamming_search import nearest_codes, sign_code


def brute_force_knn(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    def parse_valid_codes(pairs):
        return [
            (i, int.from_bytes(code, "little"))
            for i, code in set(pairs)
            if i is not None and code
        ]

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, query in parse_valid_codes(query_rows)
        for ranked in [
            sorted(
                ((query ^ code).bit_count(), i) for i, code in parse_valid_codes(rows)
            )
        ]
        for rank, (distance, neighbour_id) in enumerate(ranked[:k], 1)
    ]


@pytest.mark.parametrize(
    ("n_codes", "n_segments", "k"),
    [(1, 4, 3), (400, 1, 30), (2000, 4, 10), (50, 8, 50)],
)
def test_index_search_matches_full_scan(n_codes, n_segments, k, monkeypatch):
    monkeypatch.setattr(multi_index, "CANDIDATES_PER_STEP", 500)
    codes = np.random.default_rng(k).integers(
        0, 1 << 16, (n_codes, n_segments), np.uint16
    )
    codes[::3] = codes[0]
    query_codes = np.vstack([codes[:10], ~codes[:2]])
    indices, distances = multi_index.MultiIndex(codes).nearest(query_codes, k)
    all_distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    assert indices.tolist() == np.argsort(all_distances, kind="stable")[:, :k].tolist()
    assert distances.tolist() == np.sort(all_distances)[:, :k].tolist()


def test_search_terminates_early_once_top_k_is_exact():
    codes = np.random.default_rng(0).integers(0, 1 << 16, (50_000, 4), np.uint16)
    codes[1:5] = codes[0] ^ np.eye(4, dtype=np.uint16)
    index = multi_index.MultiIndex(codes)
    assert index.nearest(codes[:1], 5)[1].tolist() == [[0, 1, 1, 1, 1]]
    assert index.n_verified < 20


def test_sharded_search_matches_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_CODES", 60)
    rng = random.Random(6)
    rows = [(n, b"hot" if n % 3 == 0 else rng.randbytes(3)) for n in range(300)]
    rows += [rows[1], (2, b"\0"), (300, None), (301, b""), (None, b"hot")]
    query_rows = rows[:12] + rows[-5:]

    def make_codes_df(pairs):
        return make_df(spark, pairs, "key long, bits binary").withColumns(
            {"id": F.lit(0), "code": F.lit(0)}
        )

    neighbours_df = nearest_codes(
        make_codes_df(query_rows), make_codes_df(rows), 7, "key", "bits"
    )
    assert_same_rows(neighbours_df.collect(), brute_force_knn(query_rows, rows, 7))
    assert (
        nearest_codes(
            make_codes_df(query_rows), make_codes_df([]), 7, "key", "bits"
        ).collect()
        == []
    )
    assert (
        nearest_codes(
            make_codes_df([]), make_codes_df(rows), 7, "key", "bits"
        ).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0], [], None]
    codes_df = make_df(spark, enumerate(vectors), "id int, v array<float>").select(
        "id", sign_code(F.col("v"))
    )
    assert collect_sorted(codes_df) == [(0, b"\x84\x80"), (1, None), (2, None)]


def test_hamming_neighbours_query_matches_duckdb(spark, data_root):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_root}/sf0.01/embeddings.parquet'"
    )
    expected = connection.sql(queries.HAMMING_NEIGHBOURS_SQL).fetchall()
    assert_same_rows(
        queries.hamming_neighbours(spark, f"{data_root}/sf0.01").collect(), expected
    )
