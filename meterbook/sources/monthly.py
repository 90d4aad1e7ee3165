"""Naming, validation and scanning of the monthly trip source files.

A monthly file is either a single Parquet file or a directory of part files. Schemas drift from month
to month, so the schema is inferred per file, and files with the same schema share one scan.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook.arguments import DateWindow
from meterbook.operators.ingest import (
    MissingColumnError,
    normalize_schema,
    union_sources,
)
from meterbook.session import run_concurrently
from meterbook.sources.files import HadoopFileSystem

MISSING = "missing"
UNREADABLE = "unreadable"
EMPTY = "empty"
NO_USABLE_ROWS = "no_usable_rows"
LOADED = "loaded"

READ_SETTINGS = {
    # A file may have two vendor columns whose names differ only in case.
    "spark.sql.caseSensitive": "true",
    # Spark otherwise rejects nanosecond-precision timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # If enabled, Spark keeps the rows read before the corruption, but a corrupt file must be skipped entirely.
    "spark.sql.files.ignoreCorruptFiles": "false",
}

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Files are named {fleet}_tripdata_{YYYY-MM}.parquet.
_INFIX = "_tripdata_"
_SUFFIX = ".parquet"

# Spark error conditions for a failed read, whether caused by the file or by the storage layer.
_READ_FAILURE_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA"
)

# Root causes that can only come from the file's contents: its format, encoding, compression or types.
_CORRUPTION_PATTERN = re.compile(
    "is not a Parquet file|corrupted file|UNABLE_TO_INFER_SCHEMA|TProtocolException|ParquetDecodingException"
    "|InvalidParquetMetadata|SchemaColumnConvertNotSupported|IndexOutOfBounds|NegativeArraySize|BufferUnderflow"
    "|FAILED_TO_UNCOMPRESS|PARSING_ERROR|Zstd(IO)?Exception|ZipException"
)


def file_name(fleet: str, month: str) -> str:
    """Return the source file name for a fleet and month."""
    return f"{fleet}{_INFIX}{month}{_SUFFIX}"


def source_file_name_col() -> Column:
    """Return :func:`file_name` as a column expression over ``taxi_type`` and ``source_month``."""
    return F.concat("taxi_type", F.lit(_INFIX), "source_month", F.lit(_SUFFIX))


def source_url_col(source: str) -> Column:
    """Build the URL of each row's source file under the ``source`` directory."""
    return F.concat(F.lit(f"{str(source).rstrip('/')}/"), source_file_name_col())


def source_month_col(spark: SparkSession, source: str) -> Column:
    """Extract the month from the name of each row's monthly file or part-file directory under ``source``."""
    path_depth = (
        HadoopFileSystem(spark, source).qualified(f"{source}/file").count("/") + 1
    )
    monthly_file_path = F.substring_index("_metadata.file_path", "/", path_depth)
    return F.substring(monthly_file_path, -len(f"YYYY-MM{_SUFFIX}"), len("YYYY-MM"))


def get_corruption_reason(error: Exception) -> str | None:
    """Return the root cause message if a Spark job failed because of a corrupt file, otherwise None.

    Timeouts, permission errors and lost executors do not indicate corruption and must not cause a file to be skipped.
    """
    causes = []
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        causes.append(cause.toString())
        cause = cause.getCause()
    if any(map(_READ_FAILURE_PATTERN.search, causes)) and _CORRUPTION_PATTERN.search(
        root_cause := causes[-1].partition("\n")[0]
    ):
        return root_cause
    return None


@dataclass(frozen=True)
class SourceFile:
    """A source file to load. After inspection, holds its schema or the reason it cannot be used."""

    fleet: str
    month: str
    url: str
    # Specific part files to read; empty means the whole file.
    parts: tuple[str, ...] = ()
    layout: StructType | None = None
    fault: str | None = None
    error: str | None = None

    @property
    def source(self) -> str:
        """The file's parent directory."""
        return self.url.rpartition("/")[0]

    @property
    def paths(self) -> tuple[str, ...]:
        """The paths to pass to the Parquet reader."""
        return self.parts or (self.url,)


def plan_files(
    source: str, window: DateWindow, fleets: Sequence[str]
) -> list[SourceFile]:
    """List the expected file for each fleet and each month overlapping the window, whether or not it exists."""
    return [
        SourceFile(fleet, month, f"{str(source).rstrip('/')}/{file_name(fleet, month)}")
        for fleet in fleets
        for month in window.months
    ]


def _mark_unreadable_or_raise(file: SourceFile, error: Exception) -> SourceFile:
    if corruption_reason := get_corruption_reason(error):
        return replace(file, fault=UNREADABLE, error=corruption_reason)
    raise error


def with_layout(spark: SparkSession, file: SourceFile) -> SourceFile:
    """Return a copy of ``file`` with ``layout`` set to the schema in its Parquet footer."""
    return replace(file, layout=spark.read.parquet(*file.paths).schema)


def inspect_footers(
    spark: SparkSession, planned: Sequence[SourceFile]
) -> list[SourceFile]:
    """Infer each file's schema, or mark it as missing or unreadable, without reading its rows."""
    fs = HadoopFileSystem(spark, planned[0].url)

    def inspect_file(file: SourceFile) -> SourceFile:
        if not fs.exists(file.url):
            return replace(file, fault=MISSING, error=f"There is no file {file.url}.")
        # Spark silently skips zero-byte part files, which would hide data loss.
        if empty_parts := [
            name for name in fs.empty_files(file.url) if not name.startswith(("_", "."))
        ]:
            return replace(
                file, fault=UNREADABLE, error=f"{empty_parts[0]} has no bytes."
            )
        try:
            return with_layout(spark, file)
        except SPARK_ERRORS as error:
            return _mark_unreadable_or_raise(file, error)

    return run_concurrently(spark, inspect_file, planned)


def inspect_pages(
    spark: SparkSession, inspected: Sequence[SourceFile]
) -> list[SourceFile]:
    """Fully scan each file separately to detect corrupt data pages in files with a valid footer."""

    def inspect_file(file: SourceFile) -> SourceFile:
        if file.fault:
            return file
        try:
            scan_files(spark, [file]).write.format("noop").mode("append").save()
            return file
        except SPARK_ERRORS as error:
            return _mark_unreadable_or_raise(file, error)

    return run_concurrently(spark, inspect_file, inspected)


def scan_files(spark: SparkSession, readable: Sequence[SourceFile]) -> DataFrame:
    """Read and union inspected files from one directory, normalizing their schemas and adding ``source_month``."""
    paths_by_schema = defaultdict(list)
    for file in readable:
        paths_by_schema[file.fleet, file.layout] += file.paths
    month_col = source_month_col(spark, readable[0].source)
    source_dfs = []
    for (fleet, file_schema), paths in paths_by_schema.items():
        try:
            source_dfs.append(
                normalize_schema(
                    spark.read.schema(file_schema).parquet(*paths),
                    fleet,
                    source_month=month_col,
                )
            )
        except MissingColumnError as error:
            raise MissingColumnError(f"{error} See {', '.join(paths)}.") from None
    return union_sources(source_dfs)
