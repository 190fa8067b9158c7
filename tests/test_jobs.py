"""Tests for job output and recovery from interrupted runs. All input is synthetic."""

import itertools
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_comment,
    make_df,
    json_lines,
    make_raw_comments_df,
    collect_sorted,
    stopping_at_commit,
    write_archive,
)
from threadtrail.functions.links import LinkRule
from threadtrail.jobs import ingest, layout, publish, serve
from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.operators import display, payloads
from threadtrail.operators.comments import get_thread_comments
from threadtrail.operators.conversations import group_conversations_by_target
from threadtrail.schema import ARCHIVE_LINE_SCHEMA, REQUEST_SCHEMA, STORED_GROUP_SCHEMA
from threadtrail.sources import archives, tables
from threadtrail.sources.key_value import FileStore, PageWriter, write_payloads
from threadtrail.sources.stores import CommentTable, GraphStore, GroupStore


def make_question_and_answer(id_prefix, target):
    """Build a top-level comment and a reply that links to `target`."""
    return [
        make_comment(f"{id_prefix}1", "t3_p"),
        make_comment(f"{id_prefix}2", f"{id_prefix}1", f"r/{target}"),
    ]


def create_store(spark, base_dir, **payloads_by_key):
    store = GroupStore(spark, str(base_dir / "store"))
    store.load(make_df(spark, payloads_by_key.items(), STORED_GROUP_SCHEMA))
    return store.path


def read_stored_payloads(spark, path):
    return dict(payloads.assemble_payloads(GroupStore(spark, path).read()).collect())


def extract_ids(payload):
    return [json.loads(line)["id"] for line in payload.split("\n")]


def make_requests_df(spark, *names):
    return make_df(
        spark,
        [(request_id, None, name) for request_id, name in enumerate(names)],
        REQUEST_SCHEMA,
    )


def test_month_ranges():
    assert archives.month_range("2005-11", "2006-02") == [
        "2005-11",
        "2005-12",
        "2006-01",
    ]
    assert archives.month_range("2005-11", "2005-11") == []
    for bounds in [
        ("2006-01", "2005-12"),
        ("2005-13", "2006-01"),
        ("2005-1", "2006-01"),
    ]:
        with pytest.raises(ValueError):
            archives.month_range(*bounds)


def test_ingest_reads_and_overwrites_only_requested_months(spark, tmp_path):
    source = tmp_path / "in"
    table_path = str(tmp_path / "out")
    write_archive(source, "RC_2005-12.bz2", {"id": "a"}, " ", "cut")
    write_archive(source, "RC_2006-02.bz2", {"id": "b"})
    for corrupt_file in ("RC_2006-03.bz2", "RC_2006-02.bz2.1"):
        (source / corrupt_file).write_text("not bzip2")

    def run_ingest(start_month, end_month):
        table = ingest.ingest_archives(
            spark, str(source), table_path, start_month, end_month
        )
        return collect_sorted(table.read(), "month", "id")

    assert run_ingest("2005-12", "2005-12") == []
    with stopping_at_commit(1):
        run_ingest("2005-12", "2006-03")
    assert run_ingest("2005-12", "2006-03") == [
        ("2005-12", "a"),
        ("2005-12", None),
        ("2006-02", "b"),
    ]
    write_archive(source, "RC_2006-02.bz2", {"id": "c"})
    assert run_ingest("2006-01", "2006-03") == [
        ("2005-12", "a"),
        ("2005-12", None),
        ("2006-02", "c"),
    ]


def test_lines_are_accepted_or_quarantined_with_raw_text(spark, tmp_path):
    invalid_line = '{"id": "b", "parent_id": "t3_p", "ups": "1", "gilded": 0.5}'
    lines = [json.dumps(make_comment("a", "t3_p")), invalid_line, " "]
    df = make_df(
        spark,
        [(n, "RC_2006-01.bz2", line) for n, line in enumerate(lines)],
        ARCHIVE_LINE_SCHEMA,
    )
    quarantine = ingest.quarantine_lines(df, f"{tmp_path}/good", f"{tmp_path}/bad")

    rejected = collect_sorted(quarantine.read(), "line", "reason", "bad_fields")
    assert rejected == [(invalid_line, "bad_type", "gilded,ups")]
    accepted = ingest.monthly_table(spark, f"{tmp_path}/good").read()
    assert collect_sorted(accepted, "month", "id", "score") == [("2006-01", "a", 1)]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def make_batch(body, **retrieval_times):
        rows = [
            make_comment(id_, "t3_p", body, retrieved_on=time)
            for id_, time in retrieval_times.items()
        ]
        return make_raw_comments_df(spark, rows)

    def read_stored_bodies():
        return dict(
            collect_sorted(CommentTable(spark, str(tmp_path)).read(), "id", "body")
        )

    ingest.load_comments(make_batch("old", a=None, b=5, c=5), str(tmp_path))
    incoming = make_batch(None, a=1, b=5, c=None, d=None)
    with stopping_at_commit(1):
        ingest.upsert_comments(incoming, str(tmp_path))
    assert read_stored_bodies() == dict.fromkeys("abc", "old")

    actions = ingest.upsert_comments(incoming, str(tmp_path))
    assert collect_sorted(actions) == [("a", "updated"), ("d", "inserted")]
    assert collect_sorted(ingest.upsert_comments(incoming, str(tmp_path))) == []
    assert read_stored_bodies() == {"a": None, "b": "old", "c": "old", "d": None}


def test_output_is_sorted_and_posts_do_not_span_files(spark, awkward_dir, tmp_path):
    layout.write_by_post(
        get_thread_comments(tables.raw_comments(spark, awkward_dir)), str(tmp_path)
    )
    files = [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]

    keys = [
        (row["post_id"] is not None, row["post_id"], row["id"])
        for file in files
        for row in file
    ]
    assert len(files) > 1
    assert keys == sorted(keys)
    posts = [
        post for file in files for post in {row["post_id"] for row in file} - {None}
    ]
    assert len(posts) == len(set(posts))


def test_rerun_overwrites_group_table(spark, tmp_path):
    for target in ("old", "pics"):
        comments_df = get_thread_comments(
            make_raw_comments_df(
                spark,
                make_question_and_answer("a", target)
                + make_question_and_answer("b", "maps"),
            )
        )
        table = publish.write_group_table(comments_df, str(tmp_path))
    assert table.read().count() == 4
    assert collect_sorted(table.read_target("pics"), "id") == [("a1",), ("a2",)]


def test_publish_replaces_payloads_atomically(spark, tmp_path):
    before = {"007": "old", "7": "other\n\n"}
    store = create_store(spark, tmp_path, **before)
    dump = tmp_path / "dump"
    dump.write_text(
        json_lines(
            *make_question_and_answer("a", "007"),
            *make_question_and_answer("b", "new"),
            "cut",
        )
    )

    with stopping_at_commit(1):
        publish.publish_dump(spark, str(dump), store)
    assert read_stored_payloads(spark, store) == before

    publish.publish_dump(spark, str(dump), store, checkpoint_dir=f"{tmp_path}/scratch")
    after = read_stored_payloads(spark, store)
    assert (extract_ids(after["007"]), extract_ids(after["new"])) == (
        ["a1", "a2"],
        ["b1", "b2"],
    )
    assert after["7"] == before["7"]
    publish.publish_dump(spark, str(dump), store)
    assert read_stored_payloads(spark, store) == after


def test_publish_with_custom_writer(spark, tmp_path):
    def write_files(pairs):
        for key, payload in pairs:
            Path(tmp_path, key).write_text(payload)

    comments_df = get_thread_comments(
        make_raw_comments_df(
            spark,
            make_question_and_answer("b", "pics")
            + make_question_and_answer("a", "pics"),
        )
    )
    publish.publish_groups(group_conversations_by_target(comments_df), write_files)
    assert extract_ids((tmp_path / "pics").read_text()) == ["a1", "a2", "b1", "b2"]


def make_deep_and_shallow_links(id_prefix):
    """Build a thread with custom-format links two hops and one hop below the root comment."""
    replies = [
        make_comment(f"{id_prefix}2", f"{id_prefix}1"),
        make_comment(f"{id_prefix}3", f"{id_prefix}2", "see +deep"),
    ]
    return [
        make_comment(f"{id_prefix}1", "t3_p"),
        *replies,
        make_comment(f"{id_prefix}4", f"{id_prefix}1", "see +shallow"),
    ]


def test_all_publish_jobs_support_custom_rule_and_min_hops(spark, tmp_path):
    source = tmp_path / "in"
    options = {"rule": LinkRule(r"(\+)(\w+)", 2), "min_hops": 2}
    write_archive(source, "RC_2011-01.bz2", *make_deep_and_shallow_links("a"))
    raw_df = make_raw_comments_df(spark, make_deep_and_shallow_links("a"))
    file_store = FileStore(spark, f"{tmp_path}/files")

    publish.publish_dump(
        spark, f"{source}/RC_2011-01.bz2", file_store.writer(), **options
    )
    publish.Backfill(
        spark, str(source), f"{tmp_path}/filled", f"{tmp_path}/ledger", **options
    ).run()
    serve.archives_to_graphs(
        spark, str(source), "2011-01", "2011-02", f"{tmp_path}/flow", **options
    )
    requests_df = make_requests_df(spark, "deep", "shallow")
    on_demand_store = create_store(spark, tmp_path)
    publish.fill_missing_groups(
        get_thread_comments(raw_df, options["rule"]),
        requests_df,
        on_demand_store,
        options["min_hops"],
    )
    changes = IncrementalGroups(spark, f"{tmp_path}/kept", **options).apply(raw_df)

    published = dict(file_store.read().collect())
    assert {key: extract_ids(payload) for key, payload in published.items()} == {
        "deep": ["a1", "a2", "a3"]
    }
    for store in (f"{tmp_path}/filled", f"{tmp_path}/flow/store", on_demand_store):
        assert read_stored_payloads(spark, store) == published
    assert collect_sorted(changes, "match_group", "id") == [
        ("deep", f"a{n}") for n in (1, 2, 3)
    ]


def test_last_dump_takes_precedence_even_after_failed_write(spark, tmp_path):
    dumps = {
        "z": make_question_and_answer("a", "pics")
        + make_question_and_answer("b", "Pics"),
        "y": make_question_and_answer("c", "pics"),
    }
    for name, comments in dumps.items():
        (tmp_path / name).write_text(json_lines(*comments))
    paths = [str(tmp_path / name) for name in dumps]
    file_store = FileStore(spark, f"{tmp_path}/files")
    write = file_store.writer()

    def write_and_fail(pairs):
        write(itertools.islice(pairs, 1))
        raise OSError("failed on purpose")

    with pytest.raises(Exception, match="on purpose"):
        publish.publish_dumps(spark, paths, write_and_fail)
    assert collect_sorted(publish.publish_dumps(spark, paths, write)) == [
        ("Pics", 0),
        ("pics", 1),
    ]
    assert [
        extract_ids(payload) for _, payload in collect_sorted(file_store.read())
    ] == [["b1", "b2"], ["c1", "c2"]]


@pytest.mark.parametrize("max_bytes", [1, 7])
def test_hot_key_payload_is_written_in_bounded_pages(
    spark, tmp_path, as_if_large, max_bytes
):
    def write_pages(pages):
        for key, page, n_pages, data in pages:
            Path(tmp_path, f"{key}-{page:03d}-of-{n_pages}").write_bytes(data)

    lines = {
        "hot": [f"é{'x' * (n % 9)}{n}" for n in range(30)],
        "empty": [""],
        "whole": ["seven\nb"],
    }
    chunks_df = make_df(
        spark,
        [(key, line) for key in lines for line in lines[key]],
        STORED_GROUP_SCHEMA,
    )
    write_payloads(chunks_df, PageWriter(write_pages, max_bytes))
    for key in lines:
        payload = "\n".join(sorted(lines[key])).encode()
        pages = [
            payload[start : start + max_bytes]
            for start in range(0, len(payload), max_bytes)
        ] or [b""]
        expected = {
            f"{key}-{page:03d}-of-{len(pages)}": data
            for page, data in enumerate(pages, 1)
        }
        assert {
            path.name: path.read_bytes() for path in tmp_path.glob(f"{key}-*")
        } == expected


def test_backfill_resumes_and_older_months_never_overwrite_newer(spark, tmp_path):
    source = tmp_path / "in"
    store = create_store(spark, tmp_path, kept="x\n\ny", pics="old")
    write_archive(
        source,
        "RC_2006-02.bz2",
        *make_question_and_answer("feb", "pics"),
        make_comment("open", "t3_p"),
    )
    write_archive(
        source,
        "RC_2006-03.bz2",
        *make_question_and_answer("mar", "pics"),
        make_comment("x", "open", "r/no"),
    )

    def make_backfill():
        return publish.Backfill(spark, str(source), store, f"{tmp_path}/ledger")

    with stopping_at_commit(4):
        make_backfill().run(months_per_commit=1)
    assert make_backfill().run() == ["2006-03"]
    write_archive(
        source,
        "RC_2006-01.bz2",
        *make_question_and_answer("jan", "pics"),
        *make_question_and_answer("early", "maps"),
    )
    assert make_backfill().run() == ["2006-01"]
    assert make_backfill().run() == []

    assert extract_ids(read_stored_payloads(spark, store)["pics"]) == ["mar1", "mar2"]
    assert collect_sorted(make_backfill().summary()) == [
        ("kept", None, 0, 2),
        ("maps", "2006-01", 1, 2),
        ("pics", "2006-03", 3, 2),
    ]


def test_missing_groups_are_inserted_once(spark, tmp_path):
    store = create_store(spark, tmp_path, empty="")
    history = (
        make_question_and_answer("a", "pics")
        + make_question_and_answer("b", "empty")
        + make_question_and_answer("c", "unasked")
    )
    comments_df = get_thread_comments(make_raw_comments_df(spark, history))
    requests_df = make_requests_df(spark, "pics", "empty", "nowhere", "pics\n")

    first_run = publish.fill_missing_groups(comments_df, requests_df, store)
    assert collect_sorted(first_run, "match_group", "inserted") == [
        ("nowhere", False),
        ("pics", True),
    ]
    second_run = publish.fill_missing_groups(comments_df, requests_df, store)
    assert collect_sorted(second_run, "match_group", "inserted") == [("nowhere", False)]
    after = read_stored_payloads(spark, store)
    assert extract_ids(after.pop("pics")) == ["a1", "a2"]
    assert after == {"empty": ""}


def test_graphs_are_rendered_only_once(spark, tmp_path):
    store = create_store(spark, tmp_path, a="", b="", **{"../c": ""})
    graphs_path = f"{tmp_path}/graphs"
    served = serve.serve_requests(
        store, make_requests_df(spark, "a", "a", "../c", None, "d"), graphs_path
    )
    assert collect_sorted(served, "match_group", "n_requests") == [("a", 2)]
    initial_files = set(GraphStore(spark, graphs_path).read().inputFiles())

    served = serve.serve_requests(store, make_requests_df(spark, "a", "b"), graphs_path)
    assert collect_sorted(served, "match_group", "n_nodes") == [("a", 1), ("b", 1)]
    assert initial_files < set(GraphStore(spark, graphs_path).read().inputFiles())
    assert GraphStore(spark, graphs_path).document("b").startswith('digraph "b"')
    assert GraphStore(spark, graphs_path).document("../c") is None


def test_only_republished_targets_are_rerendered(spark, tmp_path):
    store = create_store(spark, tmp_path, other="")
    graphs_path = f"{tmp_path}/graphs"

    def publish_comments(*comments):
        groups = group_conversations_by_target(
            get_thread_comments(make_raw_comments_df(spark, comments))
        )
        publish.publish_groups(groups, GroupStore(spark, store))

    def request_edge_counts():
        return collect_sorted(
            serve.serve_requests(store, make_requests_df(spark, "pics"), graphs_path),
            "n_edges",
        )

    publish_comments(
        *make_question_and_answer("a", "pics"), *make_question_and_answer("m", "maps")
    )
    assert request_edge_counts() == [(2,)]
    publish_comments(
        *make_question_and_answer("a", "pics"), *make_question_and_answer("b", "pics")
    )
    assert request_edge_counts() == [(4,)]
    assert collect_sorted(serve.update_graphs(spark, store, graphs_path)) == [
        ("maps", "added"),
        ("other", "added"),
    ]

    stored_payloads = read_stored_payloads(spark, store)
    create_store(
        spark,
        tmp_path,
        **stored_payloads
        | {"maps": "\n".join(stored_payloads["maps"].split("\n")[::-1])},
    )
    with stopping_at_commit(1):
        serve.update_graphs(spark, store, graphs_path)
    assert collect_sorted(serve.update_graphs(spark, store, graphs_path)) == [
        ("maps", "redrawn")
    ]
    assert collect_sorted(serve.update_graphs(spark, store, graphs_path)) == []


def test_exports_dot_documents_as_files(spark, awkward_dir, tmp_path):
    graphs = serve.export_graphs(
        tables.stored_groups(spark, awkward_dir), f"{tmp_path}/graphs"
    )
    graphs.write_files(f"{tmp_path}/files")

    for name, dot in collect_sorted(
        display.documents(graphs.read()), "match_group", "dot"
    ):
        parts = sorted(
            (tmp_path / "files" / graphs.document_folder(name)).glob("part-*")
        )
        assert b"".join(part.read_bytes() for part in parts).decode() == dot + "\n"


def test_catalog_is_written_as_single_json_array(spark, tmp_path):
    groups = make_df(
        spark, [(key, "") for key in ("b", "B", "007", "c")], STORED_GROUP_SCHEMA
    )
    serve.write_catalog(groups, f"{tmp_path}/catalog", size=3)
    (catalog_file,) = tmp_path.glob("catalog/part-*")
    entries = [{"id": i, "text": key} for i, key in enumerate(["007", "B", "b"])]
    assert json.loads(catalog_file.read_text()) == entries


def test_pipeline_joins_across_months_and_recovers_from_interruption(spark, tmp_path):
    source = tmp_path / "in"
    output = f"{tmp_path}/out"
    write_archive(source, "RC_2010-12.bz2", make_comment("a", "t3_p", "r/top"))
    write_archive(source, "RC_2011-01.bz2", make_comment("b", "a", "r/pics"))

    with stopping_at_commit(3):
        serve.archives_to_graphs(spark, str(source), "2010-12", "2011-02", output)
    edges = serve.archives_to_graphs(spark, str(source), "2010-12", "2011-02", output)

    assert collect_sorted(edges, "match_group", "src", "dst") == [
        ("pics", "a", "b"),
        ("pics", "t3_p", "a"),
    ]
    assert extract_ids(read_stored_payloads(spark, f"{output}/store")["top"]) == [
        "a",
        "b",
    ]
    assert "->" not in GraphStore(spark, f"{output}/graphs").document("top")


def test_refresh_handles_missing_parents_cycles_and_deletions(spark, tmp_path):
    def apply_batch(*comments):
        changes = IncrementalGroups(spark, str(tmp_path)).apply(
            make_raw_comments_df(spark, comments)
        )
        return collect_sorted(changes, "id", "change")

    orphans = [make_comment("c", "b", "r/pics"), make_comment("b", "a")]
    assert apply_batch(*orphans, *make_question_and_answer("z", "maps")) == [
        ("z1", "added"),
        ("z2", "added"),
    ]
    assert apply_batch(make_comment("a", "c")) == []
    assert apply_batch(make_comment("a", "t3_p", retrieved_on=1)) == [
        (id_, "added") for id_ in "abc"
    ]

    deleted = make_comment("c", "b", "[deleted]", retrieved_on=2)
    with stopping_at_commit(2):
        apply_batch(deleted)
    apply_batch(deleted)
    assert apply_batch(*orphans) == []
    remaining_df = IncrementalGroups(spark, str(tmp_path)).groups.read()
    assert collect_sorted(remaining_df, "match_group", "id") == [
        ("maps", "z1"),
        ("maps", "z2"),
    ]


def test_refresh_interrupted_before_comment_commit_resumes_with_additional_rows(
    spark, tmp_path
):
    def apply_batch(*comments):
        groups = IncrementalGroups(spark, str(tmp_path))
        groups.apply(make_raw_comments_df(spark, comments))
        return collect_sorted(groups.groups.read(), "id", "component", "count")

    initial_batch = [
        make_comment("a", "t3_p"),
        make_comment("z", "t3_p"),
        make_comment("b", "a"),
        make_comment("c", "b", "r/pics"),
    ]
    with stopping_at_commit(4):
        apply_batch(*initial_batch)
    assert apply_batch(*initial_batch) == [(id_, "a", 3) for id_ in "abc"]

    next_batch = [
        make_comment("b", "z", retrieved_on=1),
        make_comment("d", "a", "r/pics"),
    ]
    with stopping_at_commit(4):
        apply_batch(*next_batch)
    assert apply_batch(
        *next_batch, make_comment("d", "c", "r/pics", retrieved_on=1)
    ) == [(id_, "z", 4) for id_ in "bcdz"]


def test_refresh_reuses_anchors_stored_in_comment_table(spark, tmp_path):
    groups = IncrementalGroups(spark, str(tmp_path))
    existing_df = get_thread_comments(
        make_raw_comments_df(spark, [make_comment("a", "t3_p")])
    ).selectExpr("*", "id AS anchor")
    groups.comments.overwrite(existing_df)
    groups._anchored.overwrite(existing_df.select("anchor", "id"))

    changes = groups.apply(
        make_raw_comments_df(spark, [make_comment("b", "a", "r/pics")])
    )
    assert collect_sorted(changes, "id", "change") == [("a", "added"), ("b", "added")]
