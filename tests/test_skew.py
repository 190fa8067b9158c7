"""Check that the skew-resistant operators match native Spark results and split hot keys."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted
from threadtrail.operators import ordering
from threadtrail.operators.cooccurrence import count_cooccurrences
from threadtrail.operators.groups import join_by_target
from threadtrail.operators.skew import salted_join, with_group_totals
from threadtrail.session import overridden


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_large):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 8,
    }
    with overridden(spark, conf):
        yield


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    keys = [
        rng.choice(["hot", "hot", "hot", "warm", None, f"k{n}"]) for n in range(1200)
    ]
    return make_df(
        spark,
        [(key, n, f"t{n}") for n, key in enumerate(keys)],
        "k string, n int, t string",
    )


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, rows, how):
    right_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k7", 3), (None, 4), ("x", 5)],
        "k string, v int",
    )
    assert_same_rows(
        salted_join(rows, right_df, ["k"], how).collect(),
        rows.join(right_df, "k", how).collect(),
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="can't be salted"):
        salted_join(rows, rows.select("k"), ["k"], "full")


def test_group_totals_keep_hot_keys_distributed(rows):
    assert largest_task_share(with_group_totals(rows, ["k"], size=F.count("*"))) < 0.3


def test_small_component_with_many_targets_is_split_across_partitions(spark):
    links = [("c", n, f"target{n}") for n in range(4)]
    joined_df = join_by_target(
        make_df(spark, links, "component string, id int, match string")
    )
    assert largest_task_share(joined_df) < 1


def test_row_numbers_continue_across_slices(rows):
    rows, order = rows.dropna(), [F.desc("t")]
    expected_df = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("k").orderBy(order))
    )
    assert collect_sorted(
        ordering.with_row_number(rows, ["k"], order, "place")
    ) == collect_sorted(expected_df)


def test_previous_row_matches_lag_across_slices(rows):
    rows = rows.dropna()
    expected_df = rows.select(
        "n", F.lag("t").over(Window.partitionBy("k").orderBy("n"))
    )
    result_df = ordering.with_previous_row(rows, ["k"], ["n"], "t")
    assert collect_sorted(result_df, "n", "previous.t") == collect_sorted(expected_df)


@pytest.mark.parametrize("order", [[], ["n"]])
def test_text_is_concatenated_in_order_across_chunks(rows, monkeypatch, order):
    monkeypatch.setattr(ordering, "RUN_ROWS", 16)
    texts_by_key = {}
    for key, _, text in rows.dropna().orderBy(*order, "t").collect():
        texts_by_key.setdefault(key, []).append(text)

    result_df = ordering.concat_text_by_group(
        rows.dropna(), ["k"], "t", ",", order, size=F.lit(1)
    )
    assert_same_rows(
        result_df.collect(), [(k, len(t), ",".join(t)) for k, t in texts_by_key.items()]
    )


def test_cooccurrences_count_each_shared_group_once(spark):
    rng = random.Random(6)
    members = [sorted(rng.sample(range(30), size)) for size in (1, 2, 3, 4, 9, 30)]
    rows = [(group, item) for group, items in enumerate(members) for item in items]
    expected = Counter(pair for items in members for pair in combinations(items, 2))

    result_df = count_cooccurrences(
        make_df(spark, rows, "g int, item int"), ["g"], "item"
    )
    assert_same_rows(result_df.collect(), [(*pair, n) for pair, n in expected.items()])
