"""Test versioned tables, keyed stores and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import make_df, collect_sorted, stopping_at_commit
from threadtrail import scratch
from threadtrail.schema import STORED_GROUP_SCHEMA
from threadtrail.sources import versioned
from threadtrail.sources.stores import CommentTable, GroupStore
from threadtrail.sources.versioned import VersionedTable


def make_monthly_df(spark, *rows):
    return make_df(spark, rows, "month string, n int")


def make_stored_groups_df(spark, **payloads):
    return make_df(spark, payloads.items(), STORED_GROUP_SCHEMA)


def test_overwrite_partitions_replaces_or_clears_only_listed_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "month")
    table.overwrite(
        make_monthly_df(spark, ("01", 1), ("02", 2), ("03", 3)), source="first"
    )
    table.overwrite_partitions(make_monthly_df(spark, ("01", 10)), ["01", "02"])

    reopened = VersionedTable(spark, str(tmp_path), "month")
    assert collect_sorted(reopened.read()) == [("01", 10), ("03", 3)]
    assert collect_sorted(reopened.read(["02"])) == []
    assert reopened.notes == {"source": "first"}
    assert [folder[-8:] for folder in reopened.unused_folders()] == [
        "month=01",
        "month=02",
    ]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).overwrite(make_monthly_df(spark, ("01", 1)))
    with stopping_at_commit(1):
        VersionedTable(spark, str(tmp_path)).overwrite(
            make_monthly_df(spark, ("02", 2))
        )
    assert collect_sorted(VersionedTable(spark, str(tmp_path)).read()) == [("01", 1)]


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first, second = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    first.append(make_monthly_df(spark, ("01", 1)))
    with pytest.raises(FileExistsError):
        second.append(make_monthly_df(spark, ("02", 2)))


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for n in range(2):
        VersionedTable(spark, str(tmp_path)).overwrite(
            make_monthly_df(spark, ("01", n))
        )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_keys_are_matched_as_exact_strings(spark, tmp_path):
    payloads = {
        "007": "a",
        "7": "b",
        "Pics": "c",
        "pics": "d",
        "x" * 300: "",
        "../up": "e\n\nb",
    }
    store = GroupStore(spark, str(tmp_path))
    store.load(make_stored_groups_df(spark, **payloads))
    store.load(make_stored_groups_df(spark, pics="new"))

    keys_df = make_stored_groups_df(spark, **payloads, absent="")
    assert dict(store.payloads(keys_df).collect()) == payloads | {"pics": "new"}


def test_single_key_read_and_upsert_touch_one_bucket(spark, tmp_path):
    GroupStore(spark, str(tmp_path), 5).load(
        make_stored_groups_df(spark, **{f"k{n}": "" for n in range(99)})
    )
    store = GroupStore(spark, str(tmp_path))
    initial_files = set(store.read().inputFiles())
    store.load(make_stored_groups_df(spark, k3="new"))

    assert len(initial_files) == 5
    added_files = set(store.read().inputFiles()) - initial_files
    assert store.files.unused_folders() == []
    assert collect_sorted(
        spark.read.parquet(*added_files), "match_group", "payload"
    ) == [("k3", "new"), ("k3", None)]
    assert len(set(store.read_target("k3").inputFiles()) - added_files) == 1
    assert collect_sorted(store.read_target("k3"), "payload") == [("new",)]


def test_deletes_persist_after_compaction_and_rebucketing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FRAGMENTS", 3)
    store, expected = GroupStore(spark, str(tmp_path), n_buckets=1), {}
    for step, (deleted_keys, upserted_keys) in enumerate(
        [("", "abc"), ("ab", "a"), ("a", ""), ("c", "bc"), ("b", "a")]
    ):
        upserts = dict.fromkeys(upserted_keys, str(step))
        store.upsert(
            make_stored_groups_df(spark, **upserts),
            make_stored_groups_df(spark, **dict.fromkeys(deleted_keys)),
        )
        expected = {
            key: expected[key] for key in expected.keys() - set(deleted_keys)
        } | upserts
        assert dict(versioned.read_table(spark, str(tmp_path)).collect()) == expected
    assert store.files.notes["n_buckets"] == 1

    monkeypatch.setattr(versioned, "BUCKET_BYTES", store.files.n_bytes // 3)
    store.append(make_stored_groups_df(spark, d="5"))
    assert store.files.notes["n_buckets"] > 2
    result_df = store.lookup(make_stored_groups_df(spark, a="", b="", c="", d=""))
    assert collect_sorted(result_df) == [("a", "4"), ("c", "3"), ("d", "5")]


def test_many_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FRAGMENTS", 2)
    store = GroupStore(spark, str(tmp_path), n_buckets=1)
    for key in "abc":
        store.insert(make_stored_groups_df(spark, **{key: key, "a": key}))

    assert len(store.read().inputFiles()) == 1
    assert collect_sorted(store.read()) == [("a", "a"), ("b", "b"), ("c", "c")]


def test_merge_actions_remain_correct_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FRAGMENTS", 1)
    table = CommentTable(spark, str(tmp_path), n_buckets=1)
    schema = "id string, retrieved_on long"
    table.overwrite(make_df(spark, [("a", 1), ("b", 1)], schema))
    actions_df = table.merge(
        make_df(spark, [("a", 1), ("b", 3), ("b", 2), ("c", None), ("c", None)], schema)
    )

    assert table.files.version == 3
    expected = [("a", 1, "kept"), ("b", 3, "updated"), ("c", None, "inserted")]
    assert (
        collect_sorted(table.read_with_actions(actions_df, version_before=1))
        == expected
    )


def test_intermediate_results_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        file_path = Path(
            urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
        )
        assert file_path.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
    assert not file_path.exists()


def test_scratch_scope_deletes_only_its_own_folder(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with scratch.scratch_scope(spark, str(tmp_path)):
        scratch.materialize(spark.range(1))
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
