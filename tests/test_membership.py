"""Tests for the key Bloom filter."""

import pytest
from pyspark.sql import functions as F

from threadtrail.operators import membership
from threadtrail.operators.membership import KeyFilter


@pytest.mark.parametrize(
    ("max_words", "most_strays"), [(membership.MAX_WORDS, 100), (1024, 1500)]
)
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_words, most_strays
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    matched_df = spark.range(100_000).filter(
        KeyFilter(spark.range(5000), "id").passes("id")
    )
    n_true_positives, n_matched = matched_df.agg(
        F.count_if(F.col("id") < 5000), F.count("*")
    ).first()
    assert n_true_positives == 5000
    assert n_matched - n_true_positives <= most_strays


def test_empty_filter_rejects_all_keys(spark):
    assert (
        spark.range(1000).filter(KeyFilter(spark.range(0), "id").passes("id")).isEmpty()
    )
