"""Directory listings and marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match ``pattern``."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path, self._hadoop.fs.GlobFilter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield each file's name, size and modification time from a paginated directory listing."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def try_read_text(self) -> str | None:
        """Return the file's text, or None if it is missing or unreadable (e.g. mid-rewrite)."""
        try:
            return self.read_text() if self.exists() else None
        except Py4JJavaError:
            return None

    def write_text(self, text: str) -> None:
        self._write(self._path, text)

    def create(self, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        self._write(temp_path, text)
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self._path.toString()}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def _write(self, path, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
