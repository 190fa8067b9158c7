"""A Bloom filter for pre-filtering a wide table before a join shuffles it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is sent to every task, so cap it at this many 64-bit words (32 MB).
MAX_WORDS = 1 << 22


def _bits(key_hash: Column) -> Column:
    """Return a key's three-bit mask within its word. The low bits of the hash select the word."""
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


class KeyFilter:
    """A Bloom filter of bounded size over the keys of `df`. The constructor reads them eagerly.

    There are no false negatives, so an exact check can follow. The false positive rate is about 1%
    with 20 million keys and 15% with 60 million.
    """

    def __init__(self, df: DataFrame, *keys: Column | str):
        key_hash = F.xxhash64(*keys)
        word_masks = df.groupBy(key_hash.bitwiseAND(MAX_WORDS - 1)).agg(
            F.bit_or(_bits(key_hash))
        )
        word_indices, masks = (
            column.to_numpy() for column in word_masks.toArrow().columns
        )
        self._n_words = min(MAX_WORDS, 1 << len(word_indices).bit_length())
        words = np.zeros(self._n_words, np.int64)
        np.bitwise_or.at(words, word_indices % self._n_words, masks)
        # Use a scalar subquery instead of a literal to keep the bit array out of the query plan text.
        self._words = df.sparkSession.createDataFrame(
            pa.table({"words": [words]})
        ).scalar()

    def passes(self, *keys: Column | str) -> Column:
        """Return a predicate for whether the filter might contain `keys`.

        The key types must match those used to build the filter. Unlike a semi-join, this predicate
        is pushed down to the scan by the optimizer.
        """
        key_hash = F.xxhash64(*keys)
        word = self._words[key_hash.bitwiseAND(self._n_words - 1).cast("int")]
        return F.bitwise_not(word).bitwiseAND(_bits(key_hash)) == 0


def build_duplicate_key_filter(df: DataFrame, key: str) -> Column:
    """Return a predicate that matches every duplicate `key` in `df`, with few false positives."""
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1)
    return KeyFilter(duplicate_keys, key).passes(key)
