"""Toxicity scoring with a subword classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.llm.arrays import map_column_slices
from threadtrail.llm.corpus import valid_utf8_text
from threadtrail.llm.subword_model import SubwordClassifier
from threadtrail.llm.training import build_labelled_sample


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_sample_bytes: int = 12 << 20,
    n_dimensions: int = 16,
    n_steps: int = 200,
) -> SubwordClassifier:
    """Train a toxicity classifier on the labelled documents.

    Class weights are balanced, however rare toxic texts are. Null labels and labels with no matching
    document are ignored. A text with both labels counts towards both classes. If only one class is
    present, every score is close to that label; with no labels, every score is close to 0.

    Args:
        docs: The input documents.
        labels: ``doc_id`` and `label_col` for a subset of the documents.
        label_col: A numeric or boolean column that is 0 or false for non-toxic documents.
        max_sample_bytes: The maximum size of the training sample.
        n_dimensions: The n-gram embedding dimension.
        n_steps: The number of training passes over the sample.
    """
    binary_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("is_toxic")
    )
    sample = build_labelled_sample(docs, "is_toxic", max_sample_bytes, binary_labels)
    if len(sample.labels) < 2:
        model = SubwordClassifier(np.zeros(0, np.int64), n_dimensions)
        model.bias[int(any(sample.labels))] = 10
        return model
    return SubwordClassifier.fit(sample.texts, sample.classes, n_dimensions, n_steps)


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least `threshold`).

    Texts are not truncated. A null or empty text scores the same as one with no informative n-grams.
    Each row is scored independently from its text alone, so null ids and duplicate rows are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    score = map_column_slices(valid_utf8_text(), "double", lambda: score_batch)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
