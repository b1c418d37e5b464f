"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Prices are stored as 12-byte decimals, which compress poorly with Parquet's default codec.
COMPRESSION = "zstd"


class Folder:
    """A folder identified by a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path refers to a single file."""
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the folder doesn't exist."""
        matches = self._files.globStatus(self._entry(pattern)) or []
        return sorted(entry.getPath().getName() for entry in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, target_name: str) -> None:
        """Rename a newly written file or folder to its final name, which must not already exist."""
        if self.has(target_name) or not self._files.rename(
            self._entry(source_name), self._entry(target_name)
        ):
            raise FileExistsError(self._entry(target_name).toString())

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and delete it on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
