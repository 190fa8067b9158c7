"""Corpus operators exposed as named ``(spark, data_dir)`` queries, with equivalent SQL where possible.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding).
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.llm import bpe, pii, quality
from threadtrail.llm.arrays import map_column_slices, lengths_of
from threadtrail.llm.byte_ranks import ByteRanks
from threadtrail.llm.corpus import is_held_out, read_documents
from threadtrail.llm.hamming_search import nearest_codes, sign_code
from threadtrail.llm.language import fit_language_model, identify_languages
from threadtrail.llm.line_dedup import remove_repeated_chunks
from threadtrail.llm.packing import cluster_documents, pack_documents, token_count
from threadtrail.llm.pii_patterns import DETECTORS
from threadtrail.llm.simhash import near_duplicate_groups
from threadtrail.llm.token_files import TokenFiles, write_token_files
from threadtrail.llm.tokenizer import TextTokenizer, resolve_tokenizer_path
from threadtrail.llm.toxicity import fit_toxicity_model, score_toxicity
from threadtrail.scratch import materialize, new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
QUERY_ID_MODULUS = 50


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and mask PII, and the terms that reveal it, in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the ids and decoded text."""
    ranks = ByteRanks.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    ids = F.col("ids")
    return bpe.encode_documents(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(ids, ranks), 256).alias("decoded_sha256"),
    )


def _sizes_and_checksums(documents: pa.Array) -> pa.Array:
    checksums = np.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in documents]
    )
    return pa.StructArray.from_arrays(
        [lengths_of(documents), checksums], ["n_tokens", "ids_crc32"]
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write entropy-coded token files, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    tokenizer = TextTokenizer(resolve_tokenizer_path(TOKENIZER))
    write_token_files(read_documents(spark, data_dir), path, tokenizer, END_ID)
    digest = map_column_slices(
        F.col("ids"),
        "struct<n_tokens: long, ids_crc32: long>",
        lambda: _sizes_and_checksums,
    )
    reloaded_docs = TokenFiles(spark, path).documents()
    return reloaded_docs.withColumn("digest", digest).select(
        "doc_id", "start", "digest.*"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and list the rules it fails."""
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *quality.REPORTED_COUNTS, "base_failed", "kept", failed_rules
    )


QUALITY_VERDICTS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS gram
    FROM split
), repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, gram) > 1), range(5) AS steps(step)
    GROUP BY row_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([x FOR x IN words
                IF lower(x) IN {quality.STOP_WORDS} AND (x = upper(x) OR x[2:] = lower(x[2:]))]) AS n_stops,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([x FOR x IN lines IF regexp_matches(x, '^[\x20\x09-\x0D]*[-*•]')]) AS n_bullets,
           len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (row_id)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, concat_ws(',',
        if(n_words NOT BETWEEN 10 AND 1000000, 'n_words', NULL),
        if(n_words >= 20 AND word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'mean_word_length', NULL),
        if(5 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(2 * n_capitals > word_chars, 'capitals_per_character', NULL),
        if(n_words >= 50 AND 50 * n_stops < n_words, 'stop_words_per_word', NULL),
        if(2 * n_dup_lines > n_lines, 'duplicates_per_line', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullets_per_line', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipses_per_line', NULL)) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score every document."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_model(docs, labels.filter(~is_held_out()))
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, separating same-source documents and near duplicates."""
    length = token_count(TextTokenizer(resolve_tokenizer_path(TOKENIZER)))
    clustered = cluster_documents(
        read_documents(spark, data_dir), length, F.col("source")
    )
    return pack_documents(clustered, F.col("length"), F.col("source"), F.col("cluster"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document's text."""
    return remove_repeated_chunks(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.concat_ws(",", F.col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest embeddings by sign-bit Hamming distance for each id divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = materialize(
        embeddings.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    )
    return nearest_codes(
        codes.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        codes,
        k=10,
        id_col="vec_id",
    )


HAMMING_NEIGHBOURS_SQL = f"""
WITH codes AS (
    SELECT DISTINCT vec_id,
           [i FOR i IN generate_series(1, len(embedding)) IF nullif(embedding[i], 'NaN') > 0] AS ones
    FROM embeddings WHERE vec_id IS NOT NULL AND len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
           (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INT AS distance
    FROM codes q, codes c WHERE q.vec_id % {QUERY_ID_MODULUS} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INT AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier, excluding held-out documents, and predict every document's language."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    held_out = is_held_out().alias("held_out")
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )
