"""End-to-end test that chains the CLI commands as a user would."""

from tests.support import collect_sorted
from threadtrail.llm.cli import main
from threadtrail.llm.queries import TOKENIZER
from threadtrail.llm.token_files import TokenFiles
from threadtrail.llm.tokenizer import resolve_tokenizer_path


def test_cli_converts_raw_documents_to_training_data(spark, data_root, tmp_path):
    raw_path, labels_path = (
        f"{data_root}/sf0.01/{table}.parquet" for table in ("documents", "labels")
    )
    steps = {
        "drop-toxic": [labels_path],
        "keep-languages": [raw_path, "--languages", "en, de"],
        "keep-good": [],
        "dedup-documents": [],
        "dedup-lines": [],
        "mask": [],
    }
    paths = [raw_path]
    for command, extra_args in steps.items():
        paths.append(f"{tmp_path}/{command}")
        main([command, *paths[-2:], *extra_args])

    dfs = [spark.read.parquet(path) for path in paths]
    counts = [df.count() for df in dfs]
    assert all(df.dtypes == dfs[0].dtypes for df in dfs)
    assert (
        counts[0]
        > counts[1]
        > counts[2]
        > counts[3]
        > counts[4]
        == counts[5]
        == counts[6]
        > counts[0] / 3
    )
    assert dfs[-1].filter("lang NOT IN ('en', 'de')").count() < 0.02 * counts[-1]
    assert dfs[-1].filter("contains(text, '[EMAIL]')").count() > 0

    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    main(["write-tokens", paths[-1], f"{tmp_path}/tokens", tokenizer_path, "2"])
    main(
        [
            "pack",
            paths[-1],
            f"{tmp_path}/packed",
            tokenizer_path,
            "2",
            "--source-column",
            "source",
        ]
    )
    token_rows = collect_sorted(
        TokenFiles(spark, f"{tmp_path}/tokens").documents(), "ids"
    )
    packed_rows = collect_sorted(spark.read.parquet(f"{tmp_path}/packed"), "ids")
    assert sorted(id_ for (ids,) in packed_rows for id_ in ids) == sorted(
        id_ for (ids,) in token_rows for id_ in ids
    )
    assert 0.95 * 2048 * len(packed_rows) < sum(len(ids) for (ids,) in packed_rows)
