import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_bpe import make_reference_encoding
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_simhash
from tests.support import make_df, collect_sorted
from threadtrail.llm import queries
from threadtrail.llm.bpe import SPLIT_PATTERN
from threadtrail.llm.tokenizer import resolve_tokenizer_path
from threadtrail.scratch import materialize


def make_corpus_df(spark, rows):
    has_metadata = F.col("doc_id") != 906
    metadata_cols = {
        "lang": F.when(has_metadata, "aa"),
        "source": F.when(has_metadata, "web"),
    }
    return documents(spark, rows).withColumns(
        metadata_cols | {"n_chars": F.length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark):
    passage = "\n".join(generate_text(seed, 9) for seed in range(20, 34))
    # The email address is synthetic.
    rows = [
        (1, passage),
        (2, passage),
        (3, f"{generate_text(3)}\n{passage}"),
        (4, generate_text(4, 900)),
        (5, f"{generate_text(4, 900)} more"),
        (6, f"{generate_text(6)} ann@example.org"),
        (7, "1234 ..."),
    ]
    docs_df = materialize(make_corpus_df(spark, rows + EDGE_CASE_ROWS))
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        result = docs_df.collect()
        assert all(
            row.n_chars == len(row.text) and row.spans == row.score == "extra"
            for row in result
        )
        texts_by_stage[name] = {row.doc_id: row.text for row in result}

    assert texts_by_stage["language_id"].keys() == {
        1,
        2,
        3,
        4,
        5,
        6,
        903,
        904,
        905,
        906,
        None,
        -1,
    }
    assert texts_by_stage["language_id"].keys() - texts_by_stage[
        "line_dedup"
    ].keys() == {2}
    assert (
        texts_by_stage["line_dedup"][1] == passage
        and texts_by_stage["line_dedup"][3].count("\n") < 4
    )
    assert texts_by_stage["line_dedup"].keys() - texts_by_stage[
        "near_dedup"
    ].keys() == {5}
    assert texts_by_stage["pii"].keys() == texts_by_stage[
        "near_dedup"
    ].keys() and texts_by_stage["pii"][6].endswith(" [EMAIL]")
    assert {
        row.doc_id for row in corpus_pipeline.packing(spark, docs_df, "").collect()
    } == texts_by_stage["pii"].keys()


@pytest.mark.parametrize("taught", [["aa"], ["aa", "bb"]])
def test_language_id_drops_languages_not_in_training_data(spark, taught):
    rows = [
        (doc_id, generate_text(doc_id, 40, language), language)
        for doc_id, language in enumerate(taught * 40)
    ]
    true_languages = {100: "aa", 101: "bb", 102: "cc"}
    rows += [
        (doc_id, generate_text(doc_id, 40, language), None)
        for doc_id, language in true_languages.items()
    ]
    filtered_df = corpus_pipeline.language_id(
        spark, make_df(spark, rows, "doc_id long, text string, lang string"), ""
    )
    dropped_ids = {row[0] for row in rows} - {
        row.doc_id for row in filtered_df.collect()
    }
    assert dropped_ids == {
        doc_id for doc_id, language in true_languages.items() if language not in taught
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def sample(data_root) -> tuple[str, list[tuple]]:
    table = pq.read_table(f"{data_root}/sf0.001/documents.parquet").sort_by("doc_id")
    return f"{data_root}/sf0.001", list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pii_digests_match_reference(spark, sample):
    data_dir, rows = sample

    def summarize_pii(text):
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    result = collect_sorted(queries.sanitised_documents(spark, data_dir))
    assert [row[:6] for row in result] == [
        (doc_id, *summarize_pii(text)) for doc_id, text in rows
    ]
    assert any(row[6] for row in result)


def test_bpe_round_trip_digests_match_reference(spark, sample):
    data_dir, rows = sample
    encoded = make_reference_encoding(SPLIT_PATTERN).encode_ordinary_batch(
        [text for _, text in rows]
    )
    expected = [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for (doc_id, text), token_ids in zip(rows, encoded)
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == expected


def test_token_file_checksums_match_reference(spark, sample):
    data_dir, rows = sample
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(b"".join(i.to_bytes(4, "little") for i in token_ids)),
            )
        )
        offset += len(token_ids)
    assert collect_sorted(queries.token_file_round_trip(spark, data_dir)) == expected


def test_fingerprints_are_formatted_as_unsigned_hex(spark, sample):
    data_dir, rows = sample
    expected = [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}") for doc_id, text in rows
    ]
    assert (
        collect_sorted(queries.simhash_groups(spark, data_dir), "doc_id", "fingerprint")
        == expected
    )
