"""Metadata stored as small JSON files, written without a Spark job and committed atomically by rename."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterbook.session import create_literal_df
from meterbook.sources.files import HadoopFileSystem


def _write_json_atomically(
    fs: HadoopFileSystem,
    directory: str,
    name: str,
    records: Iterable[Mapping[str, Any]],
) -> None:
    staging_path = f"{directory}-drafts/{uuid.uuid4().hex}.json"
    fs.write_text(
        staging_path, "".join(json.dumps(record) + "\n" for record in records)
    )
    fs.rename(staging_path, f"{directory}/{name}.json")


def _read_all(
    spark: SparkSession, fs: HadoopFileSystem, directory: str, schema: StructType
) -> DataFrame:
    if not fs.exists(directory):
        return create_literal_df(spark, [], schema)
    return spark.read.json(directory, schema=schema, mode="FAILFAST")


class Journal:
    """A sequence of JSON entries numbered from 1. The latest entry describes the current state."""

    def __init__(self, fs: HadoopFileSystem, directory: str) -> None:
        self._files = fs
        self._folder = directory
        self._known = 0

    def __len__(self) -> int:
        """Count entries by exponential search from the last known entry, avoiding a directory listing."""
        step = 1
        while step:
            if self._files.exists(self._path(self._known + step)):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self._known

    def _path(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:08d}.json"

    def read(self, sequence_number: int) -> dict[str, Any]:
        """Read the entry with the given sequence number."""
        return json.loads(self._files.read_text(self._path(sequence_number)))

    def write(self, sequence_number: int, entry: Mapping[str, Any]) -> None:
        """Write an entry. Fails if another writer has already used the sequence number."""
        _write_json_atomically(
            self._files, self._folder, f"{sequence_number:08d}", [entry]
        )

    def as_table(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a DataFrame with one row per entry, containing the fields in ``schema``."""
        return _read_all(spark, self._files, self._folder, schema)


class AppendOnlyLog:
    """An append-only table for small batches of rows, such as one row per check or per file."""

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        directory: str,
        schema: StructType,
    ) -> None:
        self._spark = spark
        self._files = fs
        self._folder = directory
        self._schema = schema

    def append(self, rows: Iterable[Mapping[str, Any]]) -> None:
        """Append rows to the log."""
        _write_json_atomically(self._files, self._folder, uuid.uuid4().hex, rows)

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return _read_all(self._spark, self._files, self._folder, self._schema)
