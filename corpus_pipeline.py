"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, recomputing ``n_chars`` where the text can change.
Handling of nulls, duplicate rows and extra columns follows each stage's underlying operator. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.llm.corpus import is_held_out, temp_column_name, read_documents
from threadtrail.llm.language import fit_language_model, keep_identified
from threadtrail.llm.line_dedup import remove_repeated_chunks
from threadtrail.llm.packing import duplicate_cluster_key, pack_documents, token_count
from threadtrail.llm.pii import sanitise
from threadtrail.llm.queries import TOKENIZER
from threadtrail.llm.simhash import drop_near_duplicates
from threadtrail.llm.tokenizer import TextTokenizer, resolve_tokenizer_path
from threadtrail.scratch import release_materialized, materialize


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose language is not among the ``lang`` training labels."""
    return keep_identified(
        docs, fit_language_model(docs.filter(~is_held_out()), reject_untaught=True)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and drop documents left blank as a result."""
    removed_col = temp_column_name("removed")
    deduped_df = remove_repeated_chunks(docs, removed_col=removed_col)
    is_fully_removed = (F.size(removed_col) > 0) & ~F.col("text").rlike(r"\S")
    return _recompute_n_chars(deduped_df.filter(~is_fully_removed).drop(removed_col))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. No rows are dropped."""
    spans_col = temp_column_name("spans")
    return _recompute_n_chars(sanitise(docs, spans_col=spans_col).drop(spans_col))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2048-token sequences, returning one row per document piece."""
    length = token_count(TextTokenizer(resolve_tokenizer_path(TOKENIZER)))
    return pack_documents(docs, length, F.col("source"), duplicate_cluster_key())


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release_materialized(previous_df)
    return docs
