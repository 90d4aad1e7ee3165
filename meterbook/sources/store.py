"""Storage for pipeline tables, check results and run state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterbook import schemas
from meterbook.operators.clean import drop_outliers
from meterbook.operators.report import sort_report
from meterbook.schemas import BIGINT, STRING, schema
from meterbook.session import create_scratch_dir
from meterbook.sources.files import HadoopFileSystem
from meterbook.sources.records import Journal, AppendOnlyLog
from meterbook.sources.tables import DatePartitionedTable, IngestedTable, Table

_CHECK_LOG_SCHEMA = schema(schemas.CHECK_RESULTS, run_id=STRING, checked_at=STRING)
_FILE_LOG_SCHEMA = schema(
    schemas.FILE_OUTCOMES,
    **dict.fromkeys(
        ["source_url", "loaded_at", "reason", "error", "window_start", "window_end"],
        STRING,
    ),
    load_number=BIGINT,
)


class Store:
    """A collection of tables under one root directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(root))
        self.root = self._files.qualified(str(root))
        self.runs = self.journal("runs")
        self.loads = self.journal("loads")
        self.lookup = self.table("payment_lookup", schemas.PAYMENT_LOOKUP)
        self.ingested = IngestedTable(
            spark, self._files, f"{self.root}/trip_history", schemas.INGESTED
        )
        self.clean = self.dated_table("clean_trips", schemas.CLEAN_STORED, "trip_date")
        self.report = self.table("daily_report", schemas.DAILY_REPORT)
        self.check_results = AppendOnlyLog(
            spark, self._files, f"{self.root}/check_results", _CHECK_LOG_SCHEMA
        )
        self.file_outcomes = AppendOnlyLog(
            spark, self._files, f"{self.root}/file_outcomes", _FILE_LOG_SCHEMA
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Store:
        """Open the store at ``root``. If omitted, create a temporary store that is deleted on application exit."""
        return cls(spark, root or create_scratch_dir(spark, "store"))

    def journal(self, name: str) -> Journal:
        """Return the named metadata journal."""
        return Journal(self._files, f"{self.root}/{name}")

    def table(self, name: str, table_schema: StructType) -> Table:
        """Return the named table, which is empty until first written."""
        return Table(self.spark, self._files, f"{self.root}/{name}", table_schema)

    def dated_table(
        self, name: str, table_schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        """Return the named table, partitioned by the date in ``date_column``."""
        return DatePartitionedTable(
            self.spark, self._files, f"{self.root}/{name}", table_schema, date_column
        )

    def clean_trips(self) -> DataFrame:
        """Return the clean trips, excluding the outliers and internal columns kept only for incremental merges."""
        return drop_outliers(self.clean.read()).select(*schemas.CLEAN_TRIPS.names)

    def daily_report(self) -> DataFrame:
        """Return the daily report, sorted by date and fleet."""
        return sort_report(self.report.read())

    def frames(self) -> dict[str, DataFrame]:
        """Return current snapshots of the four main tables by name, for ``spark.sql`` and user-defined checks."""
        return {
            "payment_lookup": self.lookup.read(),
            "trip_history": self.ingested.read(),
            "clean_trips": self.clean_trips(),
            "daily_report": self.report.read(),
        }
