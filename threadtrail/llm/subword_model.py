"""A text classifier based on averaged subword embeddings.

Each text is represented as a bag of hashed character n-grams from its words. The n-gram embeddings are
averaged and fed to a linear softmax layer, and both are trained jointly. An unseen misspelling still
shares n-grams with the intended word (Joulin et al., "Bag of tricks for efficient text
classification", and Bojanowski et al., "Enriching word vectors with subword information", both 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtrail.llm.arrays import (
    as_binary,
    bounded_slices,
    concat_bytes,
    lengths_of,
    offsets,
    row_indices,
)
from threadtrail.llm.training import Adam, softmax

NGRAM_SIZES = range(3, 9)
BUCKET_BITS = 22
WORD_BYTES_PER_STEP = 1 << 16
# An n-gram gets an embedding only if it is at least MIN_LIFT times as frequent in positive texts as in
# negative ones, and its log-likelihood ratio reaches the significance threshold MIN_EVIDENCE.
MIN_LIFT = 8
MIN_EVIDENCE = 4
WEIGHT_DECAY = 1e-7

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_WORD_TO_SPACE = np.array(
    [byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.weights, self.shape[::-1])

    def only(self, mask: np.ndarray) -> "Sparse":
        return Sparse(
            self.rows[mask], self.columns[mask], self.weights[mask], self.shape
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        products = (
            self.weights * np.ascontiguousarray(column)[self.columns]
            for column in dense.T
        )
        return np.stack(
            [np.bincount(self.rows, product, self.shape[0]) for product in products],
            axis=1,
        )


def compute_word_frequencies(texts: pa.Array) -> tuple[Sparse, pa.Array]:
    """Return per-text word counts, normalized by the text's n-gram count, and the lowercase vocabulary."""
    texts = pc.utf8_lower(texts)
    cleaned = as_binary(
        _NON_WORD_TO_SPACE[concat_bytes(texts)], offsets(lengths_of(texts))
    )
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(cleaned.view(pa.string()))
    )
    words = word_lists.flatten().dictionary_encode()
    n_words = lengths_of(word_lists)
    pairs, counts = np.unique(
        row_indices(n_words) << 32 | words.indices.to_numpy(), return_counts=True
    )
    text_idx = pairs >> 32
    word_idx = pairs & 0xFFFFFFFF
    vocab = words.dictionary
    padded_lengths = pc.utf8_length(vocab).to_numpy() + len("<>")
    ngram_counts = sum(np.maximum(padded_lengths - size + 1, 0) for size in NGRAM_SIZES)
    bag_sizes = np.maximum(np.bincount(text_idx, counts * ngram_counts[word_idx]), 1)
    return (
        Sparse(
            text_idx, word_idx, counts / bag_sizes[text_idx], (len(texts), len(vocab))
        ),
        vocab,
    )


def _iter_hashed_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of every n-gram of ``<word>``, in size-limited batches."""
    for batch_slice in bounded_slices(lengths_of(words), WORD_BYTES_PER_STEP):
        padded = pc.binary_join_element_wise("<", words[batch_slice], ">", "")
        code_points = np.frombuffer(
            concat_bytes(padded).tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_idx = batch_slice.start + row_indices(pc.utf8_length(padded).to_numpy())
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, NGRAM_SIZES.stop):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 29 ^ code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                within_word = np.flatnonzero(
                    word_idx[: len(hashes)] == word_idx[size - 1 :]
                )
                yield word_idx[within_word], (
                    hashes[within_word] >> (64 - BUCKET_BITS)
                ).view(np.int64)


def _select_informative_buckets(
    word_freqs: Sparse, words: pa.Array, classes: np.ndarray
) -> np.ndarray:
    """Select the buckets that are predictive of class 1, to avoid overfitting on small samples."""
    doc_freqs = [
        np.bincount(word_freqs.columns, classes[word_freqs.rows] == label, len(words))
        for label in (0, 1)
    ]
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for word_idx, bucket_idx in _iter_hashed_ngrams(words):
        for label in (0, 1):
            np.add.at(
                counts[label], bucket_idx, doc_freqs[label][word_idx].astype(np.float32)
            )
    buckets = np.flatnonzero(counts[1] > 1)
    observed = counts[:, buckets]
    class_totals = np.sum(doc_freqs, axis=1, keepdims=True)
    lift = observed / (observed.sum(axis=0) * class_totals / class_totals.sum())
    log_likelihood_ratio = (observed * np.log(np.where(observed > 0, lift, 1))).sum(
        axis=0
    )
    return buckets[
        (lift[1] >= MIN_LIFT * lift[0]) & (log_likelihood_ratio >= MIN_EVIDENCE)
    ]


class SubwordClassifier:
    """A binary text classifier. Only n-grams in `buckets` have an embedding; all others map to zero."""

    def __init__(self, buckets: np.ndarray, n_dimensions: int):
        self.buckets = buckets
        self.vectors = np.zeros((len(buckets), n_dimensions))
        self.output = np.random.default_rng(0).normal(size=(n_dimensions, 2))
        self.bias = np.zeros(2)

    def _averages(self, word_freqs: Sparse, words: pa.Array) -> tuple[Sparse, Sparse]:
        """Build the matrices that average word vectors per text and sum n-gram vectors per word."""
        bucket_to_row = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        index_pairs = [np.zeros((2, 0), np.int64)]
        for word_idx, bucket_idx in _iter_hashed_ngrams(words):
            matched = np.flatnonzero(bucket_to_row[bucket_idx] >= 0)
            index_pairs.append(
                np.stack([word_idx[matched], bucket_to_row[bucket_idx[matched]]])
            )
        word_idx, vector_idx = np.hstack(index_pairs)
        word_ngrams = Sparse(
            word_idx,
            vector_idx,
            np.ones(len(word_idx)),
            (len(words), len(self.buckets)),
        )
        return word_freqs.only(np.isin(word_freqs.columns, word_idx)), word_ngrams

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        word_freqs, word_ngrams = self._averages(*compute_word_frequencies(texts))
        return softmax(
            word_freqs @ (word_ngrams @ self.vectors) @ self.output + self.bias
        )[:, 1]

    @classmethod
    def fit(
        cls, texts: pa.Array, classes: np.ndarray, n_dimensions: int, n_steps: int
    ) -> "SubwordClassifier":
        """Fit a classifier by minimizing full-batch cross-entropy with balanced class weights."""
        sample_weights = 0.5 / np.bincount(classes)[classes]
        word_freqs, words = compute_word_frequencies(texts)
        model = cls(
            _select_informative_buckets(word_freqs, words, classes), n_dimensions
        )
        word_freqs, word_ngrams = model._averages(word_freqs, words)
        optimizer = Adam([model.vectors, model.output, model.bias], 0.3, n_steps)
        for _ in range(n_steps):
            # Averaging is linear, so apply it after the output layer, where there are fewer dimensions.
            errors = softmax(
                word_freqs @ (word_ngrams @ (model.vectors @ model.output)) + model.bias
            )
            errors[np.arange(len(classes)), classes] -= 1
            errors *= sample_weights[:, None]
            ngram_errors = word_ngrams.transposed() @ (word_freqs.transposed() @ errors)
            grad_vectors = ngram_errors @ model.output.T + WEIGHT_DECAY * model.vectors
            grad_output = model.vectors.T @ ngram_errors + WEIGHT_DECAY * model.output
            optimizer.step([grad_vectors, grad_output, errors.sum(axis=0)])
        return model
