"""End-to-end tests that chain CLI commands on synthetic input."""

import pytest

from tests.support import make_comment, collect_sorted, write_archive
from threadtrail.cli import main
from threadtrail.sources.stores import GroupTable


@pytest.fixture
def source(tmp_path):
    comments = [
        make_comment("a", "t3_p"),
        make_comment("b", "a", "try r/Pics"),
        make_comment("c", "a", "r/maps"),
    ]
    write_archive(tmp_path / "in", "RC_2011-01.bz2", *comments, "cut")
    return f"{tmp_path}/in"


def test_builds_group_table_from_archives(spark, source, tmp_path):
    main(["ingest-months", source, f"{tmp_path}/raw", "2011-01", "2011-02"])
    main(
        ["group", f"{tmp_path}/raw", f"{tmp_path}/groups", "--rule", "mention-any-case"]
    )

    pics_df = GroupTable(spark, f"{tmp_path}/groups").read_target("pics")
    assert collect_sorted(pics_df, "id") == [("a",), ("b",), ("c",)]


def test_builds_and_prints_graph_from_dump(spark, source, tmp_path, capsys):
    main(["publish-dump", f"{source}/RC_2011-01.bz2", f"{tmp_path}/store"])
    main(["draw", f"{tmp_path}/store", f"{tmp_path}/graphs"])
    main(["show-graph", f"{tmp_path}/graphs", "maps"])

    assert '"a" -> "c";' in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no graph"):
        main(["show-graph", f"{tmp_path}/graphs", "Pics"])


def test_lists_and_runs_named_query(spark, awkward_dir, tmp_path, capsys):
    main(["list-queries"])
    assert "target_catalog: " in capsys.readouterr().out

    main(["run-query", "target_catalog", awkward_dir, "--output", f"{tmp_path}/out"])
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"))[0] == (
        0,
        "007",
        "/r/007",
    )
