"""Spark session configuration, scratch storage and other utilities shared across jobs."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from meterbook.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Sorting a few trip columns takes about 4x the full row's Parquet size in memory, so this is 1 GB per task.
PARQUET_BYTES_PER_PARTITION = 256 * 2**20

# A full trip row takes up to 400 bytes of sort memory regardless of compression, so this is 100 MB per task.
ROWS_PER_TASK = 250_000

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_PARTITIONS = 100_000

# Concurrent output writers per task. Small pages and row groups limit each writer's buffer size.
_OPEN_FILES_PER_TASK = 64
_PARQUET_WRITER_OPTIONS = {
    "parquet.page.size": 128 * 2**10,
    "parquet.block.size": 8 * 2**20,
}

# Parquet input size per write task. Limits how much the task sorts for a shuffle or after hitting the writer limit.
_BYTES_PER_WRITING_TASK = 32 * 2**20

_SESSION_DEFAULTS = {
    # Jobs rely on adaptive query execution (AQE) both to size shuffles and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default codegen cache holds, and streaming queries reuse all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active override.
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running jobs. Any other session also works: results are time zone independent."""
    builder = SparkSession.builder.appName("meterbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    Contexts may overlap across threads: the most recent active override of a setting takes precedence.
    """
    override_id = object()
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            _ACTIVE_CONF_OVERRIDES.setdefault(
                (spark, key), {None: spark.conf.get(key)}
            )[override_id] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in settings:
                overrides = _ACTIVE_CONF_OVERRIDES[spark, key]
                del overrides[override_id]
                if (restored_value := next(reversed(overrides.values()))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, restored_value)
                if len(overrides) == 1:
                    del _ACTIVE_CONF_OVERRIDES[spark, key]


def scale_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to sort ``input_bytes`` of Parquet in memory.

    Never lowers the session's configured value.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        input_bytes // PARQUET_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    return session_settings(
        spark,
        {key: str(num_partitions)} if num_partitions > int(spark.conf.get(key)) else {},
    )


def scale_parallelism(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily raise scan and shuffle parallelism so that each task's share of ``rows`` fits in memory.

    Never lowers the session's configured values.
    """
    num_partitions = min(rows // ROWS_PER_TASK, MAX_SHUFFLE_PARTITIONS)
    cores = spark.sparkContext.defaultParallelism
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    settings = {
        key: str(num_partitions)
        for key in conf_keys
        if num_partitions > int(spark.conf.get(key) or cores)
    }
    if num_partitions > cores:
        # AQE coalesces by compressed size, which would produce partitions with millions of rows again.
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    return session_settings(spark, settings)


def _small_split_conf(spark: SparkSession) -> dict[str, str]:
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _BYTES_PER_WRITING_TASK,
    )
    return {"spark.sql.files.maxPartitionBytes": str(split_bytes)}


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the result of ``read`` with input splits that fit in task memory, regardless of when it is scanned.

    A streaming query plans each micro-batch on its own thread using the config of the session that opened
    the files, so temporary overrides do not apply. The files are therefore opened in a cloned session and
    exposed to the original session through a global temp view.
    """
    reader_session = spark.newSession()
    view_name = f"meterbook_{uuid.uuid4().hex}"
    for key, value in (
        spark.conf.getAll | _small_split_conf(spark)
    ).items() - reader_session.conf.getAll.items():
        # Repeated getOrCreate calls can leave application-level configs in a session; Spark rejects setting those.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    read(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_partitioned(rows: DataFrame, path: str, *keys: str) -> None:
    """Write Parquet partitioned by ``keys``, using concurrent output writers to avoid a sort.

    By default each task first sorts all its rows, which takes ten times the size of its Parquet input
    in memory. Here a task sorts its remaining rows only if it sees more partition values than the writer
    limit, and input splits are small enough for that sort to fit in memory.
    """
    spark = rows.sparkSession
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK),
        **_small_split_conf(spark),
    }
    with session_settings(spark, settings):
        rows.write.options(**_PARQUET_WRITER_OPTIONS).partitionBy(*keys).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If unset, local mode falls back to a directory under the warehouse that is deleted on application exit.
    On a cluster it must be configured, because the warehouse may be local to one node.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = _create_temp_dir(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "shared"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the shared directory, deleted on application exit."""
    return _create_temp_dir(spark, shared_folder(spark), purpose)


def _create_temp_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    temp_dir = f"{parent.rstrip('/')}/meterbook-{purpose}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, temp_dir).make_temporary_folder(temp_dir)
    return temp_dir


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a reused DataFrame to Parquet in the shared directory and read it back.

    Unlike a cache, the result survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics, so it is broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to truncate the lineage of an iterative computation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without starting Python workers."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(list(rows))), ArrayType(schema), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed_rows))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
