"""Tests comparing sketch estimates and samples with exact results."""

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_sorted
from threadtrail.operators import audiences, sketches
from threadtrail.operators.conversations import sample_conversations
from threadtrail.plans import communities, conversations
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_comment_history


@pytest.fixture(params=["sample tables", "odd rows"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "odd rows" else str(data_root / "sf0.1")


def select(data_dir, query):
    return connect_duckdb(data_dir).sql(f"{sql.WITH_CONVERSATIONS} {query}").fetchall()


def test_approx_target_reach_is_within_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT l.target, count(DISTINCT post_id), count(DISTINCT person)
        FROM (SELECT DISTINCT target, post_id FROM latest WHERE target IS NOT NULL) l
        JOIN latest USING (post_id) GROUP BY ALL ORDER BY ALL""",
    )
    result = collect_sorted(communities.approx_target_reach(spark, data_dir))

    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert [row[2] for row in result] == pytest.approx(
        [row[2] for row in exact], rel=0.03, abs=1
    )


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {(row.source, row.target): row for row in result_df.collect()}
    assert heavy_hitters.keys() >= {
        flow for flow, n in exact_counts.items() if n >= 0.001 * total
    }
    for flow, row in heavy_hitters.items():
        assert exact_counts[flow] >= 0.0005 * total
        assert row.estimate == pytest.approx(exact_counts[flow], abs=0.00025 * total)
        assert row.n_total == total


def test_approx_heavy_flows_are_within_error_bounds(spark, data_dir):
    exact = select(
        data_dir, "SELECT subreddit, target, count(*) FROM latest GROUP BY ALL"
    )
    exact_counts = {
        (source, target): n
        for source, target, n in exact
        if None not in (source, target)
    }
    assert_heavy_hitters(communities.approx_heavy_flows(spark, data_dir), exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    target = F.when(row_id % 4 == 0, -F.floor(F.sqrt(row_id / 4))).otherwise(row_id)
    links_df = spark.range(0, 400_000, numPartitions=3).select(
        F.lit("home").alias("source"), target.cast("string").alias("target")
    )
    exact_counts = {
        row[:2]: row[2]
        for row in links_df.groupBy("source", "target").count().collect()
    }
    assert_heavy_hitters(sketches.find_heavy_hitter_flows(links_df), exact_counts)


def test_approx_time_to_link_quantiles_are_within_rank_error(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT c.match, list(c.time - root.time ORDER BY c.time - root.time)
        FROM rooted c JOIN comments root ON root.id = c.root_id
        WHERE c.match <> '' AND c.depth > 0 AND c.time >= root.time GROUP BY ALL ORDER BY ALL""",
    )
    result = collect_sorted(conversations.approx_time_to_link(spark, data_dir))

    assert [row[:2] for row in result] == [
        (target, len(delays)) for target, delays in exact
    ]
    for (_, n, *estimates), (_, delays) in zip(result, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_approx_similar_audiences_meet_recall_and_error_bounds(spark, data_dir):
    any_overlap_sql = communities.AUDIENCE_OVERLAP_SQL.replace(
        "count(*) >= 5", "least(a.n, b.n) >= 5"
    )
    exact = {
        row[:2]: row[-1]
        for row in connect_duckdb(data_dir).sql(any_overlap_sql).fetchall()
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(communities.approx_similar_audiences(spark, data_dir))
    }

    similar_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.3}
    assert len(similar_pairs & estimates.keys()) >= 0.95 * len(similar_pairs) > 0
    assert estimates == pytest.approx(
        {pair: exact[pair] for pair in estimates}, abs=0.03
    )
    assert min(exact[pair] for pair in estimates) >= 0.15


def test_finds_similar_audiences_exceeding_sketch_capacity(spark):
    def make_audience_df(subreddit, start, end):
        author = F.col("id").cast("string").alias("author")
        return spark.range(start, end).select(
            F.lit(subreddit).alias("subreddit"), author
        )

    comments_df = make_audience_df("a", 0, 30_000).union(
        make_audience_df("b", 10_000, 40_000)
    )
    result = collect_sorted(
        audiences.find_similar_audiences(
            comments_df.union(make_audience_df("c", 35_000, 70_000))
        )
    )
    assert result == [("a", "b", pytest.approx(0.5, abs=0.03))]


def test_sampling_is_unbiased_and_keeps_complete_conversations(spark, data_dir):
    population = defaultdict(dict)
    population_sql = "SELECT match_group, component, list(id) FROM groups GROUP BY ALL"
    for target, component, comment_ids in select(data_dir, population_sql):
        population[target][component] = sorted(comment_ids)
    sampled = defaultdict(lambda: defaultdict(list))
    result_df = conversations.sample_conversations_per_target(spark, data_dir)
    for target, comment_id, component, n_conversations in collect_sorted(result_df):
        assert n_conversations == len(population[target])
        sampled[target][component].append(comment_id)

    id_percentiles, size_percentiles = [], []
    for target, components in population.items():
        assert len(sampled[target]) == min(3, len(components))
        assert all(
            comment_ids == components[component]
            for component, comment_ids in sampled[target].items()
        )
        sorted_by_id = sorted(components)
        sorted_by_size = sorted(components, key=lambda c: (len(components[c]), c))
        for component in sampled[target] if len(components) > 3 else []:
            id_percentiles.append(
                (sorted_by_id.index(component) + 0.5) / len(components)
            )
            size_percentiles.append(
                (sorted_by_size.index(component) + 0.5) / len(components)
            )
    for percentiles in (id_percentiles, size_percentiles):
        assert mean(percentiles) == pytest.approx(
            0.5, abs=1 / math.sqrt(len(percentiles))
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    comments_df = load_comment_history(spark, awkward_dir)
    sample = collect_sorted(sample_conversations(comments_df, size=2, seed=1))
    assert sample == collect_sorted(
        sample_conversations(comments_df.repartition(3, "body"), size=2, seed=1)
    )
    assert sample != collect_sorted(sample_conversations(comments_df, size=2, seed=2))
