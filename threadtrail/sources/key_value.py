"""Publish payloads to an external key-value store.

Writers run on the executors, once per partition. A retried task resends its entries, so writers
should be idempotent: set keys rather than append to them.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from threadtrail.operators import payloads
from threadtrail.schema import STORED_GROUP_SCHEMA
from threadtrail.sources.files import Folder
from threadtrail.sources.versioned import create_empty_df

# Receives ``(target, payload)`` pairs. Each payload must fit in a single task and cannot exceed 2 GB.
PairWriter = Callable[[Iterator[tuple[str, str]]], None]


@dataclass(frozen=True)
class PageWriter:
    """A writer for payloads of any size that receives ``(target, page, n_pages, data)`` tuples.

    A target's pages are numbered from 1 and hold at most `max_bytes` each. Concatenated in order, they
    form its UTF-8 encoded payload. They may be written by different tasks.
    """

    write: Callable[[Iterator[tuple[str, int, int, bytes]]], None]
    max_bytes: int = 1 << 20


KeyValueWriter = PairWriter | PageWriter


def write_payloads(chunks_df: DataFrame, writer: KeyValueWriter) -> None:
    """Send each target's payload to `writer`, either fully assembled or paginated."""
    if isinstance(writer, PageWriter):
        entries_df, write_fn = (
            payloads.paginate_by_bytes(chunks_df, writer.max_bytes),
            writer.write,
        )
    else:
        entries_df, write_fn = payloads.assemble_payloads(chunks_df), writer
    entries_df.foreachPartition(lambda rows: write_fn(tuple(row) for row in rows))


class FileStore:
    """A key-value store with one directly servable JSON file per key, named by the key's SHA-256.

    The folder must be on a file system supported by pyarrow.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def writer(self) -> PairWriter:
        """Return a writer that upserts keys, using a temp file and rename to avoid partial payloads."""
        uri = self._folder.uri

        def write_partition(pairs: Iterator[tuple[str, str]]) -> None:
            fs, folder = FileSystem.from_uri(uri)
            fs.create_dir(folder)
            for key, payload in pairs:
                temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(
                        json.dumps({"match_group": key, "payload": payload}).encode()
                    )
                fs.move(
                    temp_path,
                    f"{folder}/{hashlib.sha256(key.encode()).hexdigest()}.json",
                )

        return write_partition

    def read(self) -> DataFrame:
        """Read every key (``match_group``) and its ``payload``."""
        if not self._folder.exists:
            return create_empty_df(self._spark, STORED_GROUP_SCHEMA)
        return self._spark.read.schema(STORED_GROUP_SCHEMA).json(
            self._folder.path, mode="FAILFAST"
        )
