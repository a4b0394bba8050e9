"""Helpers for folder listings and small JSON files on any file system that Spark can write to."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Renames on remote file systems are latency-bound, so run them concurrently.
_MAX_CONCURRENT_RENAMES = 8


class Location:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob, matches any file or folder."""
        return bool(self._files.globStatus(self._path))

    def change_suffixes(self, suffix: str) -> None:
        """Replace the extension of every file matching this glob with ``suffix``."""
        path_cls = self._jvm.org.apache.hadoop.fs.Path

        def rename_file(status: Any) -> None:
            source_path = status.getPath()
            target_path = source_path.toString().rpartition(".")[0] + suffix
            if not self._files.rename(source_path, path_cls(target_path)):
                raise OSError(f"Cannot make {target_path}.")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename_file, self._files.globStatus(self._path) or ()))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves the same on every executor."""
        return self._files.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_json(self) -> Any:
        """Read this JSON file; return ``None`` if missing or left empty by an interrupted write."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) if text else None

    def write_json(self, document: Any) -> None:
        """Write ``document`` to this path as JSON, overwriting any existing file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the folder name that Spark uses for this partition column and value."""
    catalog = spark._jvm.org.apache.spark.sql.catalyst.catalog
    return catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


class ManagedFolder(Location):
    """A newly created, randomly named folder. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
