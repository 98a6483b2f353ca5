"""Metadata file I/O and folder listings, using the Hadoop FileSystem API so that any URI scheme works."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Folders created by this process. Only these may be deleted.
_created_in_this_run: set[str] = set()


class Folder:
    """A folder on any Hadoop file system. Supports listing and adding files; existing files are never overwritten."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.uri).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_uri(self) -> str:
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._path(""))

    def entries(self, name: str = "", folders_only: bool = False) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._path(name))
        names = (
            status.getPath().getName()
            for status in statuses
            if not folders_only or status.isDirectory()
        )
        return sorted(entry for entry in names if not _is_hidden(entry))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob, without fetching the others from the JVM."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str = "") -> int:
        """Return the total size of a subfolder in bytes, including nested folders."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        payload = json.dumps(content, indent=1).encode()
        target_path = self._path(name)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(payload)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def new_subfolder(self, prefix: str) -> str:
        """Return a unique name (``prefix`` plus a random id) for a subfolder that the caller is about to write."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _created_in_this_run.add(f"{self.absolute_uri()}/{name}")
        return name

    def discard(self, name: str) -> bool:
        """Delete a subfolder created by this process, or a path inside one. Otherwise do nothing and return False."""
        root = self.absolute_uri()
        segments = name.split("/")
        path_prefixes = (
            "/".join([root, *segments[:depth]]) for depth in range(1, len(segments) + 1)
        )
        if ".." in segments or _created_in_this_run.isdisjoint(path_prefixes):
            return False
        return self._system.delete(self._path(name), True)

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
