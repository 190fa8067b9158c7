"""Materialize intermediate results on shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. The resulting table survives
executor loss, supports column pruning downstream, and gives the planner an accurate size for
broadcast decisions.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from threadtrail.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir := checkpoint_dir or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, get_shared_folder(spark))
    return _application_folders[app_id]


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    return f"{_get_scratch_folder(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, parent: str | None = None) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they don't accumulate in long-running jobs.

    Results are written to a new folder under `parent`, which defaults to the session's shared folder.
    """
    folder = TemporaryFolder(spark, parent or get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate their lineage."""
    spark = rows.sparkSession
    folder = _get_scratch_folder(spark)
    name = f"rows-{uuid.uuid4().hex}"
    path = f"{folder.path}/{name}"
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = folder, name
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete `materialize` results early. No pending computation may depend on them."""
    for df in dfs:
        folder, name = _materialized_paths.pop(df)
        folder.remove_entry(name)


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates over the result.

    An ``Observation`` would avoid the extra scan, but in Spark 4.1 it makes the session unserializable,
    which then breaks every MLlib model that has a training summary.
    """
    materialized_df = materialize(rows)
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()
