import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows
from threadtrail.llm import bpe, piece_cache
from threadtrail.llm.byte_ranks import ByteRanks
from threadtrail.llm.queries import MULTILINGUAL_RANKS
from threadtrail.llm.tokenizer import resolve_tokenizer_path

FRAGMENTS = [*" \n\t'lsre!1é字😀 \x1c", "  ", "'ll", "'re", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return ByteRanks.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))


def make_reference_encoding(pattern: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(MULTILINGUAL_RANKS)).read_bytes().splitlines(),
    )
    rank_by_token = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=rank_by_token, special_tokens={}
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"chunk_chars": 13, "overlap_chars": 12}], ids=["usual", "tiny"]
)
def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, ranks, sizes):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 90))) for n in range(600)
    ]
    encoded_df = bpe.encode_documents(documents(spark, rows), ranks, **sizes)
    result = encoded_df.withColumn(
        "bytes", bpe.decode_ids(F.col("ids"), ranks)
    ).collect()
    encode = make_reference_encoding(bpe.SPLIT_PATTERN).encode_ordinary
    assert_same_rows(
        result,
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_short_and_long_pieces_match_tiktoken_when_cache_is_full(ranks, monkeypatch):
    monkeypatch.setattr(piece_cache, "MAX_PIECES", 100)
    rng = random.Random(3)
    encode = make_reference_encoding(r"[\s\S]+").encode_ordinary
    encoder = ranks.encoder()
    for _ in range(3):
        pieces = [
            "".join(rng.choices(["a", "aa", "th", "e", " ", "é"], k=n % 80 + 1))
            for n in range(800)
        ]
        assert encoder(pa.array(pieces, pa.binary())).to_pylist() == list(
            map(encode, pieces)
        )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids():
    byte_ranks = ByteRanks({bytes([byte]): byte for byte in range(256)} | {b"ab": 300})
    assert byte_ranks.decode(pa.array([[0xF0, 300], [], None])).to_pylist() == [
        b"\xf0ab",
        b"",
        b"",
    ]
    for unknown_id in (-1, 299, 301):
        with pytest.raises(IndexError):
            byte_ranks.decode(pa.array([[unknown_id]]))


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.encode_documents(documents(spark, []), ranks).collect() == []
