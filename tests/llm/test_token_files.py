import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted
from threadtrail.llm.queries import TOKENIZER
from threadtrail.llm.rans import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    FrequencyTable,
    normalize_frequencies,
)
from threadtrail.llm.token_files import TokenFiles, write_token_files
from threadtrail.llm.tokenizer import TextTokenizer, resolve_tokenizer_path
from threadtrail.session import overridden

FRAGMENTS = [*"   \n\t'a.1é字😀 \u0085 　\x1c", "'ll", "word", "<|endoftext|>"]


@pytest.mark.parametrize(
    ("name", "specials_as_text"),
    [(TOKENIZER, False), (TOKENIZER, True), ("word_bpe_49k.json", False)],
)
def test_encoder_matches_reference_token_ids(name, specials_as_text):
    rng = random.Random(4)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = specials_as_text
    encode = TextTokenizer(resolve_tokenizer_path(name), specials_as_text).encoder()
    for texts in (
        [""],
        ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(3000)],
    ):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "specials_as_text"),
    [(TOKENIZER, False), (TOKENIZER, True), ("word_bpe_49k.json", False)],
)
def test_counter_matches_reference_token_counts(name, specials_as_text, monkeypatch):
    monkeypatch.setattr("threadtrail.llm.tokenizer.MAX_PIECES", 500)
    rng = random.Random(4)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = specials_as_text
    count_tokens = TextTokenizer(
        resolve_tokenizer_path(name), specials_as_text
    ).counter()
    for n_texts in (1, 1000, 1000):
        texts = ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(n_texts)]
        expected = [
            len(reference_tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert (
            count_tokens(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=70), min_size=1, max_size=6),
    st.randoms(),
)
def test_blocks_decode_in_any_order(sequences, rng):
    table = FrequencyTable(
        normalize_frequencies(np.array([10**12, 1, 1, 500, 10**9, 3]))
    )
    blocks = table.encode(
        np.array(sum(sequences, []), np.int32),
        np.array([len(sequence) for sequence in sequences]),
    )
    order = rng.sample(range(len(sequences)), rng.randint(1, len(sequences)))
    token_ids, lengths = table.decode([blocks[i] for i in order])
    assert token_ids.tolist() == [token for i in order for token in sequences[i]]
    assert lengths.tolist() == [len(sequences[i]) for i in order]


def test_compressed_size_is_within_two_percent_of_entropy():
    token_ids = np.minimum(
        np.random.default_rng(0).zipf(1.2, 20 * MAX_BLOCK_IDS), 50_000
    )
    counts = np.bincount(token_ids)
    blocks = FrequencyTable(normalize_frequencies(counts)).encode(
        token_ids, np.full(20, MAX_BLOCK_IDS)
    )
    assert (
        8 * sum(map(len, blocks))
        < 1.02 * -np.log2(counts[token_ids] / len(token_ids)).sum()
    )


def test_decode_raises_on_corrupt_block_or_wrong_frequency_table():
    token_ids = np.random.default_rng(0).integers(0, 100, 500)
    table = FrequencyTable(normalize_frequencies(np.bincount(token_ids)))
    (block,) = table.encode(token_ids, np.array([500]))
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 0x10]) + block[offset + 1 :]
        for offset in range(0, 300, 7)
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:20], block[:200]]:
        with pytest.raises(CorruptBlockError):
            table.decode([corrupt_block])
    with pytest.raises(CorruptBlockError):
        FrequencyTable(normalize_frequencies(np.ones(100, int))).decode([block])


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(n * 37 % 101, generate_text(n, n)) for n in range(60)]
    path = str(tmp_path / "tokens")
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            documents(spark, rows),
            path,
            TextTokenizer(resolve_tokenizer_path(TOKENIZER)),
            70_000,
        )
    token_files = TokenFiles(spark, path)
    starts, doc_ids, token_ids = zip(
        *collect_sorted(token_files.documents(), "start", "doc_id", "ids")
    )

    expected = [
        (
            i,
            [
                *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
                70_000,
            ],
        )
        for i, text in rows
    ]
    assert_same_rows(zip(doc_ids, token_ids), expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [*starts, token_files.n_tokens] == list(
        accumulate(map(len, token_ids), initial=0)
    )
    part_files = sorted((tmp_path / "tokens" / "blocks").glob("*.parquet"))
    assert len(part_files) > 1
    assert [
        i
        for part_file in part_files
        for i in pq.read_table(part_file)["doc_id"].to_pylist()
    ] == list(doc_ids)

    token_stream = [token for doc_tokens in token_ids for token in doc_tokens]
    ((start, block),) = collect_sorted(
        token_files.blocks(30_000, 30_001), "start", "ids"
    )
    assert (
        start <= 30_000 < start + MAX_BLOCK_IDS
        and block == token_stream[start : start + MAX_BLOCK_IDS]
    )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        TextTokenizer(resolve_tokenizer_path(TOKENIZER)),
        2,
    )
    token_files = TokenFiles(spark, str(tmp_path))
    assert (token_files.n_tokens, token_files.documents().collect()) == (0, [])
