"""Helpers for building small test inputs and comparing results."""

import bz2
import itertools
import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtrail.schema import (
    ARCHIVE_LINE_SCHEMA,
    COMMENT_SCHEMA,
    REQUEST_SCHEMA,
    STORED_GROUP_SCHEMA,
)
from threadtrail.sources.files import Folder

TABLES = {
    "raw_comments": COMMENT_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "stored_groups": STORED_GROUP_SCHEMA,
    "graph_requests": REQUEST_SCHEMA,
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: Path | str):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def non_float_sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, spark_types)), (
        df.dtypes,
        expected.types,
    )
    assert_same_rows(df.collect(), expected.fetchall())


def make_comment(
    comment_id: str, parent_id: str | None, body: str | None = "text", **fields
) -> dict:
    """Build a raw comment record. An unprefixed `parent_id` is treated as a comment ID."""
    if parent_id and "_" not in parent_id:
        parent_id = f"t1_{parent_id}"
    defaults = {"author": "ann", "score": 1, "subreddit": "home", "link_id": "t3_p"}
    return defaults | {"id": comment_id, "parent_id": parent_id, "body": body} | fields


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
):
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_raw_comments_df(spark: SparkSession, comments: Iterable[dict]) -> DataFrame:
    return make_df(spark, comments, COMMENT_SCHEMA)


def _to_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_data_dir(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write each input table to `data_dir` as Parquet and return the path. Omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def json_lines(*lines: dict | str) -> str:
    return "\n".join(
        json.dumps(line) if isinstance(line, dict) else line for line in lines
    )


def write_archive(archive_dir: Path, filename: str, *lines: dict | str) -> None:
    archive_dir.mkdir(exist_ok=True)
    (archive_dir / filename).write_bytes(bz2.compress(json_lines(*lines).encode()))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Crash the enclosed job at commit `number` (1-based), after that commit's data files are written."""
    original_create_text = Folder.create_text
    commit_counter = itertools.count(1)

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "create_text", create_text_or_crash)
        yield
