"""File system operations that Spark's readers and writers do not provide. None of them deletes anything."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

from quayline.errors import StorageError

# On object stores, each rename costs a round trip and a copy.
_MAX_CONCURRENT_RENAMES = 16


class FileSystem:
    """Wrapper around the Hadoop file system for a path, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        self._hadoop.mkdirs(target_path.getParent())
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            self._path(source), target_path
        ):
            raise StorageError(f"Could not move {source} to {target}.")

    def move_into(self, source: str, target: str) -> None:
        """Move the contents of one directory into another, creating the target if needed."""
        if not self.exists(target):
            self.move(source, target)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda name: self.move(f"{source}/{name}", f"{target}/{name}"),
                    self.children(source),
                )
            )

    def read_bytes(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()


class StateFile:
    """A small, crash-safe JSON state document.

    Writes alternate between two files. If a write is interrupted, the truncated file fails to parse and the other
    still holds the previous state. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._files = FileSystem(spark, directory)
        self._paths = [f"{directory}/state-{slot}.json" for slot in (0, 1)]

    def load(self) -> dict[str, Any]:
        """Return the latest saved state, or an empty dict if there is none."""
        return self._newest()["state"]

    def save(self, state: dict[str, Any]) -> None:
        version = self._newest()["version"] + 1
        self._files.write_bytes(
            self._paths[version % 2],
            json.dumps({"version": version, "state": state}).encode(),
        )

    def _newest(self) -> dict[str, Any]:
        documents = [{"version": -1, "state": {}}]
        for path in filter(self._files.exists, self._paths):
            try:
                documents.append(json.loads(self._files.read_bytes(path)))
            except json.JSONDecodeError:
                continue
        return max(documents, key=lambda document: document["version"])
