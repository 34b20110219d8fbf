"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import json
from contextlib import suppress
from copy import copy
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._path_of(path))
        self.uri: str = self._root.toString()

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        subfolder = copy(self)
        subfolder._root, subfolder.uri = (
            self._path_of(self._root, name),
            f"{self.uri}/{name}",
        )
        return subfolder

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def read_note(self, name: str) -> Any:
        """Return the metadata value from the last successful :meth:`write_note`, or None."""
        return self._latest(name)[1]

    def write_note(self, name: str, value: Any) -> None:
        """Persist a small JSON metadata value.

        Writes alternate between two versioned files, so an interrupted write leaves the previous value intact.
        """
        version = self._latest(name)[0] + 1
        stream = self._files.create(
            self._path_of(self._root, f"{name}-{version % 2}.json"), True
        )
        try:
            stream.write(json.dumps([version, value]).encode())
        finally:
            stream.close()

    def _latest(self, name: str) -> tuple[int, Any]:
        candidates = [(-1, None)]
        for path in (self._path_of(self._root, f"{name}-{i}.json") for i in (0, 1)):
            if self._files.exists(path):
                stream = self._files.open(path)
                try:
                    with suppress(json.JSONDecodeError):
                        candidates.append(
                            tuple(json.loads(bytes(stream.readAllBytes())))
                        )
                finally:
                    stream.close()
        return max(candidates, key=lambda candidate: candidate[0])


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. It is the only kind of folder that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/starloom-{uuid4().hex}")
        self._files.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._root)
