"""Check that streams match the batch result after restarting from a failure between commits."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    make_comment,
    make_df,
    make_raw_comments_df,
    collect_sorted,
    stopping_at_commit,
    write_archive,
)
from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.operators.bursts import detect_link_bursts
from threadtrail.plans import streams
from threadtrail.plans.inputs import create_populated_store
from threadtrail.schema import COMMENT_SCHEMA, REQUEST_SCHEMA, STORED_GROUP_SCHEMA
from threadtrail.sources import tables
from threadtrail.sources.stores import GroupStore
from threadtrail.streaming import comments, feeds, links, requests


def run_with_injected_failure(
    spark, start_query, table_path: str, schema, work_dir: Path, failing_commit: int
):
    """Stream a table in two halves, injecting a commit failure in the second and then restarting."""
    rows = pq.read_table(table_path)
    input_dir = work_dir / "inbox"
    input_dir.mkdir()

    def run_stream():
        stream_df = feeds.read_parquet_stream(spark, str(input_dir), schema)
        start_query(
            stream_df, feeds.StreamJob(f"{work_dir}/progress")
        ).awaitTermination()

    pq.write_table(rows[: len(rows) // 2], input_dir / "first.parquet")
    run_stream()
    pq.write_table(rows[len(rows) // 2 :], input_dir / "second.parquet")
    with stopping_at_commit(failing_commit):
        run_stream()
    run_stream()


@pytest.mark.parametrize(
    ("maintain", "open_table", "last_commit", "sql"),
    [
        pytest.param(
            comments.maintain_groups,
            lambda spark, path: IncrementalGroups(spark, path).groups,
            3,
            streams.STREAM_CONVERSATIONS_BY_TARGET_SQL,
            id="groups",
        ),
        pytest.param(
            links.maintain_daily_counts,
            links.daily_counts_table,
            1,
            streams.STREAM_DAILY_LINK_COUNTS_SQL,
            id="daily counts",
        ),
        pytest.param(
            links.maintain_reply_pairs,
            lambda spark, path: links.ReplyPairStore(spark, path).pairs,
            2,
            streams.STREAM_LINK_REPLY_PAIRS_SQL,
            id="reply pairs",
        ),
        pytest.param(
            links.maintain_bursts,
            lambda spark, path: links.LinkBurstStore(spark, path).bursts,
            2,
            streams.STREAM_LINK_BURSTS_SQL,
            id="bursts",
        ),
    ],
)
def test_comment_streams_match_sql_after_restart(
    spark, awkward_dir, tmp_path, maintain, open_table, last_commit, sql
):
    def start_query(stream_df, job):
        return maintain(stream_df, f"{tmp_path}/out", job)

    table_path = f"{awkward_dir}/raw_comments.parquet"
    run_with_injected_failure(
        spark, start_query, table_path, COMMENT_SCHEMA, tmp_path, last_commit
    )
    assert_matches_sql(open_table(spark, f"{tmp_path}/out").read(), sql, awkward_dir)


def test_requests_are_served_and_graphs_written_exactly_once(
    spark, awkward_dir, tmp_path
):
    paths = (create_populated_store(spark, awkward_dir).path, f"{tmp_path}/out")

    def start_query(stream_df, job):
        return requests.serve_request_stream(stream_df, *paths, job)

    table_path = f"{awkward_dir}/graph_requests.parquet"
    run_with_injected_failure(
        spark, start_query, table_path, REQUEST_SCHEMA, tmp_path, failing_commit=1
    )
    processor = requests.GraphRequestProcessor(spark, *paths)
    assert_matches_sql(
        processor.outcomes.read(), streams.STREAM_GRAPH_REQUESTS_SQL, awkward_dir
    )
    served_df = (
        processor.outcomes.read()
        .filter("status = 'served'")
        .select("target_name")
        .distinct()
    )
    assert collect_sorted(
        processor.graphs.read().filter("kind = 'hub'"), "match_group"
    ) == collect_sorted(served_df)


def test_request_after_republish_returns_updated_graph(spark, tmp_path):
    store = GroupStore(spark, f"{tmp_path}/store")

    def publish(*ids):
        replies = ({"id": id_, "parent_id": "top", "match": "pics"} for id_ in ids)
        lines = map(json.dumps, [{"id": "top", "parent_id": "t3_p"}, *replies])
        store.load(make_df(spark, [("pics", "\n".join(lines))], STORED_GROUP_SCHEMA))

    def submit_request(request_id):
        processor = requests.GraphRequestProcessor(spark, store.path, f"{tmp_path}/out")
        processor.serve(make_df(spark, [(request_id, None, "pics")], REQUEST_SCHEMA))
        return processor

    publish("a")
    assert (
        submit_request(1).graphs.files.version == submit_request(2).graphs.files.version
    )
    publish("a", "b")
    assert collect_sorted(
        submit_request(3).outcomes.read(), "request_id", "n_edges"
    ) == [(1, 2), (2, 2), (3, 3)]


def test_upsert_ignores_stale_records_in_later_archive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = f"{tmp_path}/out"

    def ingest_archive(name, *records):
        write_archive(input_dir, name, *records)
        stream_df = feeds.read_archive_stream(spark, str(input_dir))
        job = feeds.StreamJob(f"{tmp_path}/progress")
        comments.upsert_comment_stream(stream_df, table_path, job).awaitTermination()
        return collect_sorted(comments.read_comments(spark, table_path), "id", "match")

    newer = [
        make_comment("a", "t3_p", "r/new", retrieved_on=2),
        make_comment("b", "t5_x", retrieved_on=2),
    ]
    older = [make_comment(id_, "t3_p", "r/old", retrieved_on=1) for id_ in "abc"]
    assert ingest_archive("RC_2011-02.bz2.1", make_comment("stray", "t3_p")) == []
    assert ingest_archive("RC_2011-02.bz2", *newer) == [("a", "new")]
    assert ingest_archive("RC_2011-01.bz2", *older) == [("a", "new"), ("c", "old")]


def test_comment_with_multiple_timestamps_counts_once_per_burst(spark):
    times_by_id = {
        "a": [0, 1800, 9000],
        "b": [3600],
        "c": [5400],
        "d": [7201],
        "e": [7201, 7202],
    }
    events = [
        ("ann", "pics", id_, time)
        for id_, times in times_by_id.items()
        for time in times
    ]
    events_df = make_df(
        spark, events, "author string, target string, id string, time long"
    )
    actual = collect_sorted(
        detect_link_bursts(events_df), "first_time", "last_time", "n_links"
    )
    assert actual == [(0, 5400, 3), (7201, 9000, 3)]


def test_late_link_merges_two_multi_day_bursts(spark, tmp_path):
    def apply_batch(indices):
        records = [
            make_comment(f"c{n}", "t3_p", "r/pics", created_utc=str(1800 * n))
            for n in indices
        ]
        links.LinkBurstStore(spark, str(tmp_path)).apply(
            make_raw_comments_df(spark, records)
        )
        return collect_sorted(
            links.LinkBurstStore(spark, str(tmp_path)).bursts.read(),
            "first_time",
            "n_links",
        )

    assert apply_batch(n for n in range(500) if n != 300) == [
        (0, 300),
        (1800 * 301, 199),
    ]
    assert apply_batch([300]) == [(0, 500)]


def test_daily_counts_use_rocksdb_state_store(spark, awkward_dir, tmp_path):
    stream_df = feeds.replay_as_stream(
        tables.raw_comments(spark, awkward_dir), f"{tmp_path}/inbox", 1
    )
    job = feeds.StreamJob(f"{tmp_path}/progress")
    links.maintain_daily_counts(stream_df, f"{tmp_path}/out", job).awaitTermination()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
