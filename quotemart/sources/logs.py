"""Append-only logs stored as plain Parquet folders, for both batch and streaming readers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemart.sources.files import Folder


class ParquetLog:
    """An append-only log of the Parquet files in ``location/NAME`` and any ``location/NAME.parquet``.

    Each batch is written to a staging folder and renamed to a ``batch=...`` subfolder, so commits
    are atomic and the folder name marks the batch as loaded. Replacing the log deletes nothing: it
    starts a new generation (``NAME.v2`` and so on) that supersedes the earlier ones. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.spark = spark
        self.name = name
        self._root = Folder(spark, location)

    def generation(self) -> int:
        """Return the current generation, which starts at 1 and increments on each replacement."""
        matches = (
            re.search(r"\.v(\d+)$", name)
            for name in self._root.names(f"{self.name}.v*")
        )
        return max((int(match[1]) for match in matches if match), default=1)

    def pattern(self) -> str:
        """Return a glob for the log's folders, including those the first load has yet to create."""
        return f"{self._root.uri()}/{{{','.join(self._entries())}}}"

    def paths(self) -> list[str]:
        return [
            f"{self._root.uri()}/{name}"
            for name in self._entries()
            if self._root.has(name)
        ]

    def batches(self) -> dict[str, str]:
        """Map each escaped batch name to its folder, oldest first."""
        folder = f"{self._root.uri()}/{self._entries()[-1]}"
        names = Folder(self.spark, folder).names("batch=*")
        return {name.partition("-")[2]: f"{folder}/{name}" for name in names}

    def has(self, batch: str) -> bool:
        return _escape_batch_name(batch) in self.batches()

    def schema(self) -> StructType:
        """Return the merged schema. Batches include all earlier columns, so only the last is read."""
        batch_paths = list(self.batches().values())
        return self._schema_of(
            [batch_paths[-1], *self.paths()[:-1]] if batch_paths else self.paths()
        )

    def read(
        self, schema: StructType | None = None, paths: list[str] | None = None
    ) -> DataFrame:
        """Read the whole log or the given paths. Columns missing from a file are read as null."""
        reader = self.spark.read.schema(schema or self.schema())
        return reader.parquet(
            *(self.paths() if paths is None else paths), recursiveFileLookup=True
        )

    def read_batch(self, batch: str, schema: StructType | None = None) -> DataFrame:
        return self.read(schema, [self.batches()[_escape_batch_name(batch)]])

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append a batch, adding any new columns. Does nothing if the batch is already committed."""
        self.write(rows, batch)()

    def write(
        self, rows: DataFrame, batch: str, replace: bool = False
    ) -> Callable[[], None]:
        """Write a batch to a staging folder and return a callback that commits it to the log."""
        if replace:
            folder, batch_number = f"{self.name}.v{self.generation() + 1}", 1
        elif self.has(batch):
            return lambda: None
        else:
            batch_paths = list(self.batches().values())
            folder, batch_number = self._entries()[-1], len(batch_paths) + 1
            rows = rows.to(
                _merge_schemas(
                    self._schema_of(batch_paths[-1:] or self.paths()), rows.schema
                )
            )
        staging_dir = f"_incoming/{uuid.uuid4().hex}"
        batch_dir = f"batch={batch_number:08}-{_escape_batch_name(batch)}"
        if self._root.has(folder):
            rows.write.parquet(f"{self._root.uri()}/{staging_dir}")
            return lambda: self._root.rename(staging_dir, f"{folder}/{batch_dir}")
        # Commit a new folder together with its first batch, or readers would see an empty log.
        rows.write.parquet(f"{self._root.uri()}/{staging_dir}/{batch_dir}")
        return lambda: self._root.rename(staging_dir, folder)

    def _schema_of(self, paths: list[str]) -> StructType:
        non_empty_paths = (
            path for path in paths if list_data_files(self.spark, [path]).inputFiles()
        )
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return _merge_schemas(
            *(reader.parquet(path).schema for path in non_empty_paths)
        )

    def _entries(self) -> list[str]:
        """Return the names of the log's top-level entries. New batches go in the last one."""
        if (generation := self.generation()) > 1:
            return [f"{self.name}.v{generation}"]
        return [f"{self.name}.parquet", self.name]


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the ``path``, ``length`` and modification time (``changed``) of files under ``paths``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS changed"
    )


def _escape_batch_name(batch: str) -> str:
    return quote(batch, safe="").replace("%", "+")


def _merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas by case-insensitive column name, keeping the first spelling of each."""
    fields_by_name = {}
    for field in (field for schema in schemas for field in schema.toNullable()):
        existing = fields_by_name.setdefault(field.name.lower(), field)
        if existing.dataType != field.dataType:
            raise TypeError(
                f"{existing.name} is stored as {existing.dataType}, not {field.dataType}"
            )
    return StructType(list(fields_by_name.values()))
