"""Basic file operations on whichever Hadoop file system Spark resolves for a path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """A thin wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return `path` qualified with its scheme and authority, as it appears in listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def extent(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under `path` and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match `pattern`."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching file name in sort order, without fetching every match into Python."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def change_suffix(self, pattern: str, old_suffix: str, new_suffix: str) -> None:
        """Rename the files that match `pattern`, replacing the last occurrence of `old_suffix` with `new_suffix`."""
        for path in self.glob(pattern):
            if not self._fs.rename(
                self._path(path),
                self._path(new_suffix.join(path.rsplit(old_suffix, 1))),
            ):
                raise OSError(f"Could not rename {path}.")

    def passed_over(
        self, directory: str, is_parent_hidden: bool = False
    ) -> Iterator[tuple[str, int]]:
        """Yield (path, modification time in ms) for files under `directory` that Spark skips: empty or '_'-prefixed."""
        for status in self._fs.listStatus(self._path(directory)):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if name.startswith("."):
                continue
            is_hidden = is_parent_hidden or name.startswith("_") and "=" not in name
            if status.isDirectory():
                yield from self.passed_over(path, is_hidden)
            elif is_hidden or not status.getLen():
                yield path, status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a file containing `text`. Return False if `path` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._fs.rename(temp_path, self._path(path)):
            return True
        if not self.exists(path):
            raise OSError(f"Could not create {path}.")
        return False
