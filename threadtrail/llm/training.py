"""Training utilities shared by the two classifiers: size-limited sampling and the optimizer."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.llm.corpus import valid_utf8_text
from threadtrail.scratch import release_materialized, materialize

MAX_LABELS = 1000
# Per-row overhead added to the text size, so that the sample's byte limit also caps its row count.
ROW_BYTES = 64


class Sample(NamedTuple):
    """Training texts and their classes, stored as indices into the sorted `labels`."""

    texts: pa.Array
    classes: np.ndarray
    labels: list


def _sample_per_label(
    examples: DataFrame, label_totals: pa.Table, byte_budget: int
) -> DataFrame:
    """For each label, select the distinct examples with the lowest hashes that together fit in `byte_budget`."""
    hash_fraction = F.shiftrightunsigned("text_hash", 11) / (1 << 53)
    with_totals = examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(label_totals)), "label"
    )
    candidates = with_totals.filter(
        (F.col("size") <= byte_budget)
        & (hash_fraction * F.col("n_bytes") < byte_budget)
    )
    deduped = candidates.select("label", "text_hash", "size").distinct()
    running_size = F.sum("size").over(
        Window.partitionBy("label").orderBy(hash_fraction)
    )
    return (
        deduped.withColumn("filled", running_size)
        .filter(F.col("filled") <= byte_budget)
        .select("label", "text_hash")
    )


def build_labelled_sample(
    docs: DataFrame, label_col: str, max_bytes: int, labels: DataFrame | None = None
) -> Sample:
    """Build a stratified sample of distinct, untruncated texts, splitting `max_bytes` equally among labels.

    Labels come from `docs`, or from `labels` joined on ``doc_id``. Sampling is by text hash, so it is
    independent of ids, row order and partitioning, and only the sampled texts are shuffled. A text that
    exceeds its label's byte budget on its own is never sampled.
    """
    text = valid_utf8_text().alias("text")
    text_hash = F.xxhash64("text").alias("text_hash")
    size = (F.octet_length(text) + ROW_BYTES).alias("size")
    label = F.col(label_col).alias("label")
    if labels is None:
        examples = docs.select(text_hash, size, label)
    else:
        examples = docs.select("doc_id", text_hash, size).join(
            labels.select("doc_id", label), "doc_id"
        )
    examples = materialize(examples.select("text_hash", "size", "label").dropna())
    n_bytes = F.sum(F.least("size", F.lit(max_bytes))).alias("n_bytes")
    label_totals = (
        examples.groupBy("label").agg(n_bytes).limit(MAX_LABELS + 1).toArrow()
    )
    if len(label_totals) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")

    sampled_keys = _sample_per_label(
        examples, label_totals, max_bytes // max(1, len(label_totals))
    )
    sampled = (
        docs.select(text_hash, text)
        .join(F.broadcast(sampled_keys), "text_hash")
        .distinct()
        .toArrow()
    )
    sampled = sampled.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    release_materialized(examples)
    unique_labels, classes = np.unique(sampled["label"].to_numpy(), return_inverse=True)
    return Sample(sampled["text"].combine_chunks(), classes, unique_labels.tolist())


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero over `n_steps`."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, n_steps: int):
        self._parameters = parameters
        self._rate = rate
        self._n_steps = n_steps
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._n_done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._n_done / self._n_steps)
        self._n_done += 1
        step_size *= (1 - 0.99**self._n_done) ** 0.5 / (1 - 0.9**self._n_done)
        for param, exp_avg, exp_avg_sq, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-9)
