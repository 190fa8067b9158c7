"""Small-file operations on any Hadoop-compatible file system (HDFS, S3A, local, ...)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def exists(self) -> bool:
        return self._fs.exists(self._root)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that doesn't share Spark's configuration."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order (non-recursive)."""
        if not self.exists:
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes (recursive)."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temp file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination exists.

        Concurrent renames to the same destination are safe only if the file system's own rename
        refuses to overwrite, as on HDFS. On local disks and S3, both may succeed.
        """
        if self._fs.exists(self._child(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/threadtrail-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove_entry(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
