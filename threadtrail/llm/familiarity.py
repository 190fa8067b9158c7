"""Out-of-distribution detection for unknown languages, which a softmax over known ones can't provide.

A text's *familiarity* is the fraction of its byte 4-grams that are common in a known language. The
threshold is calibrated per language, on labelled texts held out from selecting the common n-grams.
"""

import numpy as np
import pyarrow as pa

from threadtrail.llm.arrays import offsets
from threadtrail.llm.byte_cnn import is_letter, split_into_windows
from threadtrail.llm.training import Sample

HASH_BITS = 22
# A language's most frequent n-grams count as common up to this coverage. The rest is mostly noise.
COMMON_NGRAM_COVERAGE = 0.99
# A text must reach this fraction of the median familiarity for its language.
THRESHOLD_RATIO = 2 / 3
# Pseudocount of common n-grams per text, since a few rare words are not evidence of another language.
SMOOTHING_NGRAMS = 32


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all 4-grams whose two middle bytes are letters, and the count per text."""
    windows, counts = split_into_windows(texts)
    letter_mask = is_letter(windows)
    in_word = letter_mask[:, 1:-2] & letter_mask[:, 2:-1]
    ngrams = np.zeros(in_word.shape, np.uint32)
    for shift in range(4):
        ngrams <<= 8
        ngrams |= windows[:, shift : shift + ngrams.shape[1]]
    hashes = ngrams[in_word] * np.uint32(2654435761) >> (32 - HASH_BITS)
    return hashes, np.add.reduceat(in_word.sum(axis=1), offsets(counts)[:-1])


def _find_common_ngrams(texts_by_language: list[pa.Array]) -> np.ndarray:
    def find_most_frequent(texts: pa.Array) -> np.ndarray:
        hashes, counts = np.unique(_hash_ngrams(texts)[0], return_counts=True)
        order = np.argsort(-counts, kind="stable")
        return hashes[order][
            offsets(counts[order])[:-1] < COMMON_NGRAM_COVERAGE * counts.sum()
        ]

    return np.unique(
        np.concatenate([find_most_frequent(texts) for texts in texts_by_language])
    )


def _score_familiarity(texts: pa.Array, common_ngrams: np.ndarray) -> np.ndarray:
    is_common = np.zeros(1 << HASH_BITS, bool)
    is_common[common_ngrams] = True
    hashes, counts = _hash_ngrams(texts)
    n_rare = np.diff(
        np.searchsorted(np.flatnonzero(~is_common[hashes]), offsets(counts))
    )
    return 1 - n_rare / (counts + SMOOTHING_NGRAMS)


class FamiliarityThresholds:
    """A sample's common n-grams and per-language thresholds (0 for a language with only one text)."""

    def __init__(self, sample: Sample):
        texts_by_language = [
            sample.texts.filter(sample.classes == n) for n in range(len(sample.labels))
        ]
        train_ngrams = _find_common_ngrams([texts[::2] for texts in texts_by_language])
        held_out = (texts[1::2] for texts in texts_by_language)
        medians = [
            np.median(_score_familiarity(texts, train_ngrams)) if len(texts) else 0
            for texts in held_out
        ]
        self._bars = THRESHOLD_RATIO * np.array(medians)
        self._usual = _find_common_ngrams(texts_by_language)

    def passes(self, texts: pa.Array, classes: np.ndarray) -> np.ndarray:
        """Return whether each text meets the familiarity threshold of its predicted language."""
        return _score_familiarity(texts, self._usual) >= self._bars[classes]
