"""Lightweight file operations on any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of ``name`` for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def qualified_root(self) -> str:
        """Return the absolute root path with its scheme, which prefixes the paths Spark reports."""
        return self._files.makeQualified(self._new_path(self.root)).toString()

    def uri(self, name: str) -> str:
        """Return the percent-encoded URI of ``name``, as required by non-Spark libraries."""
        return self._files.makeQualified(self._locate(name)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def total_bytes(self) -> int:
        """Return the recursive size of the directory in bytes, or 0 if it does not exist."""
        root = self._new_path(self.root)
        return (
            self._files.getContentSummary(root).getLength()
            if self._files.exists(root)
            else 0
        )

    def children(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or ``[]`` if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        target_path = self._locate(name)
        temp_path = self._new_path(target_path.getParent(), f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))

    def create_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        name = self._create_subfolder(prefix)
        self._files.deleteOnExit(self._locate(name))
        return self.path(name)

    def disposable(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a subdirectory and return its path and a callback that deletes it."""
        name = self._create_subfolder(prefix)
        return self.path(name), lambda: self._files.delete(self._locate(name), True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subdirectory that is deleted when the context exits."""
        path, cleanup = self.disposable(prefix)
        try:
            yield path
        finally:
            cleanup()

    def _create_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        return name

    def _locate(self, name: str):
        return self._new_path(self.path(name))
