"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails midway, and retrying an
append creates duplicates. Instead, Spark writes each change to a new folder, and a small numbered
JSON manifest then lists the folders that make up the table. Until that manifest exists, readers
see the previous version. A table has one writer at a time, and files are never deleted:
:meth:`Table.unused_folders` tells a retention job what it may remove.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook.functions.times import date_of
from meterbook.schemas import FLEETS, STRING, schema
from meterbook.session import create_literal_df, session_settings, write_partitioned
from meterbook.sources.files import HadoopFileSystem
from meterbook.sources.records import Journal

_PERIOD_COLUMN = "period"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Batch(NamedTuple):
    """A batch identifier for idempotent writes. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot after one commit. Version 0 is a table that has never been written."""

    number: int = 0
    # Size in bytes of each of the table's folders.
    sizes: dict[str, int] = field(default_factory=dict)
    # Last committed batch number per writer.
    batches: dict[str, int] = field(default_factory=dict)
    # Writer-defined lineage metadata.
    built_from: dict[str, Any] = field(default_factory=dict)
    # Date partitions overwritten by this commit; None if it was not limited to specific dates.
    changed_days: list[str] | None = None

    @property
    def folders(self) -> list[str]:
        """The folders that make up the table."""
        return list(self.sizes)

    @property
    def size(self) -> int:
        """The total table size in bytes."""
        return sum(self.sizes.values())


class Table:
    """A versioned table that supports atomic appends and overwrites."""

    def __init__(
        self, spark: SparkSession, fs: HadoopFileSystem, path: str, schema: StructType
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = fs
        self._versions = Journal(fs, f"{path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the current one by default."""
        number = len(self._versions) if number is None else number
        if not number:
            return TableVersion()
        manifest = self._versions.read(number)
        sizes = {
            name if ":" in name else f"{self.path}/{name}": size
            for name, size in manifest["sizes"].items()
        }
        return TableVersion(**manifest | {"sizes": sizes})

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.scan(self.version().folders)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given table folders."""
        if not folders:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return self._read(folders, self.schema, recursiveFileLookup=True)

    def stored_schema(self) -> StructType:
        """Return the schema and column metadata of the last written files, or the declared schema if there are none."""
        managed_folders = [
            folder
            for folder in self.version().folders
            if folder.startswith(f"{self.path}/")
        ]
        return (
            self.spark.read.parquet(
                managed_folders[-1], recursiveFileLookup=True
            ).schema
            if managed_folders
            else self.schema
        )

    def contains(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed, in which case a retry must skip it."""
        return (
            batch is not None
            and self.version().batches.get(batch.writer, -1) >= batch.number
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without deduplication, skipping the write if the batch is already committed."""
        if not self.contains(batch):
            base = self.version()
            self.commit(base, base.folders + self.stage(rows), batch)

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, **built_from: Any
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        if not self.contains(batch):
            self.commit(self.version(), self.stage(rows), batch, **built_from)

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the affected folders."""
        base = self.version()
        if (
            files := self.scan(base.folders)
            .filter(condition)
            .select(F.input_file_name())
            .distinct()
            .collect()
        ):
            paths = [_strip_scheme(unquote(file)) for (file,) in files]
            affected_paths = {
                prefix for path in paths for prefix in (path, *path.parents)
            }
            affected_folders = [
                folder
                for folder in base.folders
                if _strip_scheme(folder) in affected_paths
            ]
            rewritten_folders = self.stage(
                self.scan(affected_folders).filter(~condition.eqNullSafe(True))
            )
            self.commit(
                base,
                sorted(set(base.folders) - set(affected_folders)) + rewritten_folders,
            )

    def attach(self, path: str) -> None:
        """Register existing, unpartitioned Parquet data with the table in place, without copying it."""
        base = self.version()
        self.commit(
            base, [*base.folders, HadoopFileSystem(self.spark, path).qualified(path)]
        )

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows to new, uncommitted folders and return their paths."""
        folder = self._new_folder()
        rows.select(*self._columns()).write.parquet(folder)
        return [folder]

    def commit(
        self,
        base: TableVersion,
        folders: list[str],
        batch: Batch | None = None,
        changed_days: list[str] | None = None,
        **built_from: Any,
    ) -> None:
        """Commit ``folders`` as the version after ``base``; fails if ``base`` is no longer current."""
        batches = (
            {**base.batches, batch.writer: batch.number} if batch else base.batches
        )
        # Managed folders use paths relative to the table root, so a store can be moved or copied.
        sizes = {
            folder.removeprefix(f"{self.path}/"): base.sizes.get(folder)
            or self._files.size(folder)
            for folder in folders
        }
        version = TableVersion(
            base.number + 1, sizes, batches, base.built_from | built_from, changed_days
        )
        self._versions.write(version.number, asdict(version))

    def appended_since(self, number: int) -> list[str] | None:
        """Return the folders added after a version, or None if rows have been overwritten since."""
        previous_folders = set(self.version(number).folders)
        current_folders = self.version().folders
        return (
            [folder for folder in current_folders if folder not in previous_folders]
            if previous_folders.issubset(current_folders)
            else None
        )

    def unused_folders(self) -> list[str]:
        """List folders of superseded or interrupted writes, for a retention job to remove between runs."""
        current_folders = set(self.version().folders)
        write_folders = [
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
        ]
        folders = [
            folder
            for root in write_folders
            for folder in self._partitions(root) or [root]
        ]
        return [folder for folder in folders if folder not in current_folders]

    def _new_folder(self) -> str:
        return f"{self.path}/data/write={uuid.uuid4().hex}"

    def _partitions(self, folder: str) -> list[str]:
        """List the data folders produced by one write."""
        return [folder]

    def _subfolders(self, folder: str, key: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names(folder)
            if name.startswith(f"{key}=")
        ]

    def _columns(self, **source_names: str) -> list[Column]:
        """Return the table's columns with their metadata; ``source_names`` maps target to source column names."""
        return [
            F.col(source_names.get(column.name, column.name)).alias(
                column.name, metadata=column.metadata
            )
            for column in self.schema
        ]

    def _read(
        self, folders: Sequence[str], read_schema: StructType, **options: str | bool
    ) -> DataFrame:
        # By default Spark would start one task to list each folder.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with session_settings(self.spark, listing_conf):
            return (
                self.spark.read.schema(read_schema).options(**options).parquet(*folders)
            )


class IngestedTable(Table):
    """A table partitioned by fleet and source month, enabling partition pruning on either.

    Both columns are also stored in the data files. Those copies are used for attached data and for
    rows whose values would not round-trip through a partition path.
    """

    def stage(self, rows: DataFrame) -> list[str]:
        """Write one new partition folder per fleet and month, without a shuffle."""
        folder = self._new_folder()
        fleet = F.col("taxi_type")
        month = F.col("source_month")
        partition_keys = F.when(fleet.isin(*FLEETS), fleet), F.when(
            F.octet_length(month) == len("YYYY-MM"), month
        )
        output_df = rows.select(
            *self._columns(),
            partition_keys[0].alias("fleet"),
            partition_keys[1].alias("month"),
        )
        write_partitioned(output_df, folder, "fleet", "month")
        return self._partitions(folder)

    def _partitions(self, folder: str) -> list[str]:
        return [
            month
            for fleet in self._subfolders(folder, "fleet")
            for month in self._subfolders(fleet, "month")
        ]

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given table folders."""
        base_path = f"{self.path}/data"
        partition_folders = [
            folder
            for folder in folders
            if folder.startswith(f"{base_path}/write=")
            and _HIVE_DEFAULT_PARTITION not in folder
        ]
        other_folders = sorted(set(folders) - set(partition_folders))
        if not partition_folders:
            return super().scan(other_folders)
        read_schema = schema(self.schema, write=STRING, fleet=STRING, month=STRING)
        rows = self._read(partition_folders, read_schema, basePath=base_path).select(
            *self._columns(taxi_type="fleet", source_month="month")
        )
        return rows.union(super().scan(other_folders)) if other_folders else rows


class DatePartitionedTable(Table):
    """A table partitioned by the date of one column, so individual dates can be read and overwritten.

    Dates are ISO-formatted strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        path: str,
        schema: StructType,
        date_column: str,
    ) -> None:
        super().__init__(spark, fs, path, schema)
        self._dated_by = date_column

    def stage(self, rows: DataFrame) -> list[str]:
        """Write one new partition folder per date. Each task writes a file per date it holds: see :meth:`gather`."""
        folder = self._new_folder()
        output_df = rows.select(
            *self._columns(), date_of(self._dated_by).alias(_PERIOD_COLUMN)
        )
        # Coalescing small partitions would not reduce the file count, and one task would have to open every file.
        with session_settings(
            rows.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        ):
            output_df.write.partitionBy(_PERIOD_COLUMN).parquet(folder)
        return self._partitions(folder)

    def _partitions(self, folder: str) -> list[str]:
        return self._subfolders(folder, _PERIOD_COLUMN)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by date before writing; adaptive query execution splits skewed partitions."""
        return (
            rows.withColumn(_PERIOD_COLUMN, date_of(self._dated_by))
            .hint("rebalance", _PERIOD_COLUMN)
            .drop(_PERIOD_COLUMN)
        )

    def read_days(
        self, dates: Collection[str], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given date partitions without listing the others."""
        return self.scan(_split_partitions_by_date(version or self.version(), dates)[0])

    def read_other_days(self, dates: Collection[str]) -> DataFrame:
        """Read all partitions except those for the given dates."""
        return self.scan(_split_partitions_by_date(self.version(), dates)[1])

    def bytes_per_day(self) -> Counter[str]:
        """Return the size in bytes of each non-empty date partition."""
        sizes: Counter[str] = Counter()
        for folder, size in self.version().sizes.items():
            sizes[_parse_partition_date(folder)] += size
        return sizes

    def replace_days(
        self,
        rows: DataFrame,
        dates: Collection[str],
        batch: Batch | None = None,
        **built_from: Any,
    ) -> None:
        """Overwrite the given date partitions with ``rows``; a date with no new rows is emptied."""
        if not self.contains(batch):
            base = self.version()
            folders = _split_partitions_by_date(base, dates)[1] + (
                self.stage(rows) if dates else []
            )
            self.commit(base, folders, batch, sorted(dates), **built_from)

    def days_changed_since(self, number: int) -> list[str] | None:
        """Return the dates overwritten after a version, or None if the table changed in another way."""
        dates: set[str] = set()
        for version_number in range(number + 1, len(self._versions) + 1):
            changed_dates = self.version(version_number).changed_days
            if changed_dates is None:
                return None
            dates.update(changed_dates)
        return sorted(dates)


def _parse_partition_date(folder: str) -> str:
    partition_value = folder.rpartition("=")[2]
    if len(partition_value) == len("YYYY-MM"):
        raise ValueError(
            f"{folder} holds a whole month; rebuild the table to get a folder per day."
        )
    return partition_value


def _split_partitions_by_date(
    version: TableVersion, dates: Collection[str]
) -> tuple[list[str], list[str]]:
    """Split a version's partition folders into those matching ``dates`` and the rest."""
    target_dates = set(dates)
    folders = version.folders
    return [
        folder for folder in folders if _parse_partition_date(folder) in target_dates
    ], [
        folder
        for folder in folders
        if _parse_partition_date(folder) not in target_dates
    ]


def _strip_scheme(uri: str) -> PurePosixPath:
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri))


def collect_distinct_dates(rows: DataFrame, time_column: str) -> list[str]:
    """Collect a column's distinct dates as ISO strings. The result is bounded by the date range, not the row count."""
    dates_df = rows.select(date_of(time_column).alias("day")).distinct().dropna()
    return sorted(
        row.day for row in dates_df.select(F.col("day").cast("string")).collect()
    )


def is_on_dates(time_column: str, dates: Collection[str]) -> Column:
    """Return a predicate that tests whether a date or timestamp column falls on one of ``dates``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return (
        F.expr(f"CAST(`{time_column}` AS DATE) IN ({date_literals})")
        if dates
        else F.lit(False)
    )
