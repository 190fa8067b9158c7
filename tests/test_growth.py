"""Test how the rows a job reads and writes scale with input size. All input is synthetic."""

import json
import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_comment,
    make_df,
    make_raw_comments_df,
    collect_sorted,
    write_data_dir,
)
from threadtrail.functions.links import MENTION
from threadtrail.jobs import ingest
from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.models import link_targets, suggestions
from threadtrail.network import graph, reachability
from threadtrail.operators import threads
from threadtrail.operators.comments import get_current_comments, get_thread_comments
from threadtrail.operators.names import match_closest_names
from threadtrail.plans import archives
from threadtrail.scratch import scratch_scope
from threadtrail.sources.stores import CommentTable
from threadtrail.streaming.links import LinkBurstStore


@contextmanager
def rows_moved(
    spark, measure=lambda stage: (stage.inputRecords(), stage.outputRecords())
):
    """Yield a list that is populated on exit with per-stage metrics (rows read and written by default)."""
    sc, stage_metrics = spark.sparkContext, []
    group = f"measured-{id(stage_metrics)}-{sc._jsc.sc().dagScheduler().numTotalJobs()}"
    sc.setJobGroup(group, "")
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = (
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    )
    stage_metrics += map(measure, attempts)


def make_comment_history(n_threads):
    comments = []
    for n in range(n_threads):
        metadata = {
            "created_utc": str(1_300_000_000 + 60 * n),
            "author": f"user{n % 500}",
        }
        comments.append(make_comment(f"{n:05d}a", "t3_p", **metadata))
        comments.append(make_comment(f"{n:05d}b", f"{n:05d}a", "r/pics", **metadata))
    return comments


@pytest.mark.parametrize(
    "apply",
    [
        pytest.param(
            lambda spark, path, df: ingest.upsert_comments(df, path), id="merge"
        ),
        pytest.param(
            lambda spark, path, df: IncrementalGroups(spark, path).apply(df),
            id="groups",
        ),
        pytest.param(
            lambda spark, path, df: LinkBurstStore(spark, path).apply(df), id="bursts"
        ),
    ],
)
def test_batch_io_stays_bounded_when_table_grows_tenfold(spark, tmp_path, apply):
    edited = make_comment_history(400)[-1] | {"body": "r/maps", "retrieved_on": 1}
    batch = [
        edited,
        make_comment(
            "00007c", "00007a", "r/pics", created_utc="1300000500", author="user7"
        ),
    ]
    io_totals = []
    for n_threads in (3_000, 30_000):
        path = str(tmp_path / str(n_threads))
        apply(spark, path, make_raw_comments_df(spark, make_comment_history(n_threads)))
        with rows_moved(spark) as stage_metrics:
            apply(spark, path, make_raw_comments_df(spark, batch))
        io_totals.append([sum(counts) for counts in zip(*stage_metrics)])
    (small_reads, small_writes), (large_reads, large_writes) = io_totals
    assert 0 < large_reads <= 2 * small_reads
    assert large_writes == small_writes < 100


def bytes_shuffled(spark):
    return rows_moved(spark, lambda stage: stage.shuffleWriteBytes())


def write_text_heavy_data_dir(data_dir):
    """Write comments with 1 MB of incompressible text, plus an archive with an edit and a new link."""
    rng = random.Random(1)
    comments = [
        make_comment(f"c{n}", "t3_p", rng.randbytes(1000).hex()) for n in range(500)
    ]
    updates = [
        make_comment("c1", "t3_p", "edited", retrieved_on=1),
        make_comment("d", "c2", "r/pics"),
    ]
    lines = [
        (n, "RC_2011-01.bz2", json.dumps(comment)) for n, comment in enumerate(updates)
    ]
    return write_data_dir(
        data_dir, raw_comments=[*comments, comments[0]], archive_lines=lines
    )


def test_load_and_merge_shuffle_comment_bodies_once(spark, tmp_path, as_if_large):
    with bytes_shuffled(spark) as shuffle_bytes:
        merged = archives.merge_archives_into_comments(
            spark, write_text_heavy_data_dir(tmp_path)
        ).collect()
    assert len(merged) == 501
    changed = {row.id: row.action for row in merged if row.action != "kept"}
    assert changed == {"c1": "updated", "d": "inserted"}
    assert sum(shuffle_bytes) < 1_500_000


def test_group_and_refresh_shuffle_comment_bodies_once(spark, tmp_path):
    with bytes_shuffled(spark) as shuffle_bytes:
        changes = archives.refresh_groups_incrementally(
            spark, write_text_heavy_data_dir(tmp_path)
        )
    assert collect_sorted(changes, "id", "change") == [("c2", "added"), ("d", "added")]
    assert sum(shuffle_bytes) < 1_500_000


def test_bucket_lookup_for_many_keys_does_not_shuffle_keys(spark, tmp_path):
    table = CommentTable(spark, str(tmp_path))
    table.overwrite(make_df(spark, [("0",), ("19999",)], "id string"))
    keys_df = spark.range(20_000).select(F.col("id").cast("string"))
    with rows_moved(
        spark, lambda stage: stage.shuffleWriteRecords()
    ) as shuffle_records:
        assert table.read_near(keys_df).count() == 2
    assert sum(shuffle_records) < 100
    skewed_keys_df = keys_df.select(
        F.when(F.col("id") == "19999", F.col("id")).otherwise("0").alias("id")
    )
    assert table.read_near(skewed_keys_df).count() == 2


def make_reply_chain(length):
    parents = ["t3_p", *(f"c{n}" for n in range(length))]
    return [
        make_comment(
            f"c{n}",
            parents[n],
            f"r/name{n % 2}",
            author=f"user{n % 50}",
            created_utc=str(n),
        )
        for n in range(length)
    ]


def test_reply_summary_writes_scale_linearly_for_nested_links(spark):
    with rows_moved(spark) as stage_metrics:
        result = threads.recommendation_follow_ups(
            get_thread_comments(make_raw_comments_df(spark, make_reply_chain(500)))
        )
    assert max(rows_written for _, rows_written in stage_metrics) <= 2 * 500
    expected = [(f"c{499 - n}", min(n, 1), n, n, n, min(n, 50)) for n in range(500)]
    assert collect_sorted(result.drop("target")) == sorted(expected)


def test_target_prediction_writes_scale_linearly_for_nested_links(spark):
    with rows_moved(spark) as stage_metrics:
        predictions = link_targets.predict_targets(
            get_current_comments(
                make_raw_comments_df(spark, make_reply_chain(500)), MENTION
            ),
            400,
        )
    assert max(rows_written for _, rows_written in stage_metrics) <= 2 * 500
    assert predictions.count() == 100


def test_recommendation_writes_scale_linearly_with_communities_per_author(spark):
    peak_rows_written = []
    for n_communities in (40, 80):
        comments = [
            make_comment(
                f"{user}-{n}",
                "t3_p",
                author=str(user),
                subreddit=str(user * n % 211),
                created_utc=str(n),
            )
            for user in range(1, 101)
            for n in range(1, n_communities + 1)
        ]
        with rows_moved(spark) as stage_metrics:
            suggestions.recommend_communities(
                get_current_comments(make_raw_comments_df(spark, comments)), cutoff=1000
            )
        peak_rows_written.append(max(rows_written for _, rows_written in stage_metrics))
    assert peak_rows_written[1] <= 2.5 * peak_rows_written[0]


def make_path_edges(length):
    return [(f"n{n:03d}", f"n{n + 1:03d}", 1) for n in range(length)]


def test_propagation_sends_one_message_per_edge_and_deletes_intermediate_results(
    spark, tmp_path
):
    n_messages = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def increment_hops(hops, is_own):
        n_messages.add(not is_own)
        return hops + 1

    edges = make_df(
        spark, make_path_edges(12), "community string, receiver string, weight long"
    ).drop("weight")
    initial_distances = make_df(spark, [("n000", 0)], "community string, value int")
    with scratch_scope(spark, str(tmp_path)):
        distances = graph.propagate_minimum(
            edges, initial_distances, increment_hops("value", "is_own")
        )
        assert [hops for _, hops in collect_sorted(distances)] == list(range(13))
        assert len(list(tmp_path.glob("*/rows-*"))) == 1
    assert n_messages.value == 12


def test_long_cycle_converges_in_far_fewer_iterations_than_nodes(spark, monkeypatch):
    queries = []
    materialize = graph.materialize_measured
    monkeypatch.setattr(
        graph,
        "materialize_measured",
        lambda *a, **k: queries.append(1) or materialize(*a, **k),
    )
    edges = make_df(
        spark,
        [*make_path_edges(299), ("n299", "n000", 1)],
        "source string, target string, weight long",
    )
    assert set(
        collect_sorted(
            reachability.find_strongly_connected_components(edges),
            "circle",
            "n_members",
        )
    ) == {("n000", 300)}
    assert len(queries) * graph.STEPS_PER_QUERY <= 60


def test_fuzzy_matching_handles_very_long_names(spark):
    name = "".join(chr(ord("a") + n * n % 23) for n in range(9000))
    names_df = make_df(
        spark, [(name[:4000] + name[4001:],), (name[2:],)], "asked string"
    )
    matches = match_closest_names(
        names_df,
        "asked",
        make_df(spark, [(name, 1)], "name string, weight int"),
        "meant",
    )
    assert collect_sorted(matches, "status", "meant") == [
        ("typo", name),
        ("unknown", None),
    ]
