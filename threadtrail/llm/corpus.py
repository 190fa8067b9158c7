"""Shared helpers for operators that process a table of documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.operators.membership import KeyFilter
from threadtrail.operators.sizing import repartition_if_few_splits, will_broadcast

N_FOLDS = 5
# The characters that separate words.
ASCII_WHITESPACE = " \t\n\v\f\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from `data_dir`, with enough partitions to use every core."""
    return repartition_if_few_splits(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def valid_utf8_text() -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{ASCII_WHITESPACE}]+"), "")


def is_held_out() -> Column:
    """Return whether a document is in the fold excluded from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(True)
    )


def document_key() -> Column:
    """Build a compact, non-null key from a document's id and text hash. It sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id,
        F.xxhash64("text").alias("text_hash"),
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def join_by_document_key(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left join `annotations` onto the documents as `output_col`, which is null for unmatched rows.

    `annotations` has two columns: a unique `document_key` and the value. If it is too large to
    broadcast, only the documents that may have a match are shuffled.
    """
    key_col = temp_column_name("key")
    annotations = annotations.toDF(key_col, output_col)

    def left_join(df: DataFrame) -> DataFrame:
        return df.join(annotations, document_key() == F.col(key_col), "left").drop(
            key_col
        )

    if will_broadcast(annotations):
        return left_join(docs)
    may_match = KeyFilter(annotations, key_col).passes(document_key())
    return left_join(docs.filter(may_match)).unionByName(
        docs.filter(~may_match), allowMissingColumns=True
    )
