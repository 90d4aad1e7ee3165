"""Input tables for the built-in jobs, each stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook import schemas
from meterbook.arguments import DateWindow
from meterbook.functions.times import format_utc_now
from meterbook.operators import clean, ingest
from meterbook.operators.projection import add_pushdown_barrier
from meterbook.sources.monthly import source_url_col
from meterbook.sources.store import Store

# Defaults for the built-in jobs: the year to ingest, and the cutoff date that splits the history
# into earlier and later loads, or into training and test sets.
DELIVERY_WINDOW = DateWindow.year(2025)
HISTORY_CUTOFF = "2024-10-01"


@dataclass(frozen=True)
class DataCatalog:
    """Catalog of the tables under ``path``. Schemas are explicit, so opening a table triggers no Spark job."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{str(self.path).rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_path(name))

    def history(self) -> DataFrame:
        """Read ``trip_history``, a table of previously ingested trips."""
        return self._read("trip_history", schemas.INGESTED)

    def lookup(self) -> DataFrame:
        """Read ``payment_lookup``, the payment type lookup table."""
        return self._read("payment_lookup", schemas.PAYMENT_LOOKUP)

    def requests(self) -> DataFrame:
        """Read ``run_requests``, the raw arguments passed to each run."""
        return self._read("run_requests", schemas.RUN_REQUESTS)

    def delivered(self, fleet: str) -> DataFrame:
        """Read a fleet's source rows, including ``file_month``, from ``yellow_trips`` or ``green_trips``."""
        return self._read(
            f"{fleet}_trips",
            schemas.schema(schemas.TRIP_FILE_SCHEMAS[fleet], file_month=schemas.STRING),
        )

    def delivered_text(self) -> DataFrame:
        """Read ``text_trips``, yellow source rows with every column stored as a string."""
        return self.spark.read.parquet(self.table_path("text_trips"))

    def raw_deliveries(self) -> DataFrame:
        """Union both fleets' source rows, preserving raw values and column names and adding ``taxi_type``."""
        yellow, green = (
            self.delivered(fleet).withColumn("taxi_type", F.lit(fleet))
            for fleet in schemas.FLEETS
        )
        return yellow.unionByName(green, allowMissingColumns=True)

    def deliveries(self, **extra_columns: Column) -> DataFrame:
        """Union both fleets' source rows in the normalized schema, with the file month as ``source_month``."""
        return ingest.union_sources(
            ingest.normalize_schema(
                self.delivered(fleet),
                fleet,
                source_month=F.col("file_month"),
                **extra_columns,
            )
            for fleet in schemas.FLEETS
        )

    def usable_deliveries(self, window: DateWindow = DELIVERY_WINDOW) -> DataFrame:
        """Return the normalized rows that are eligible for loading in the date window."""
        return ingest.filter_loadable_rows(
            self.deliveries().filter(window.touches(F.col("source_month"))), window
        )

    def ingested_deliveries(self, window: DateWindow = DELIVERY_WINDOW) -> DataFrame:
        """Return the rows that loading the date window would append to the ingested table."""
        df = ingest.to_ingested(
            self.usable_deliveries(window),
            source_url_col(self.path),
            F.lit(format_utc_now()),
        )
        # Merging the cleaning filters into the ingestion filters generates code too large for the JVM to compile.
        return add_pushdown_barrier(
            df,
            "taxi_type",
            "passenger_count",
            *ingest.TIMESTAMP_COLUMNS,
            *ingest.FLOAT_COLUMNS,
        )

    def trips(self) -> DataFrame:
        """Return the cleaned trip history with trip keys and without payment labels."""
        return clean.build_unlabelled_trips(self.history())

    def labelled_trips(self) -> DataFrame:
        """Return the cleaned trip history with trip keys and payment labels."""
        return clean.label_payments(self.trips(), self.lookup())

    def new_store(
        self, store_dir: str | None = None, with_history: bool = True
    ) -> Store:
        """Create a store and attach the lookup table and, optionally, the history without copying them."""
        store = Store.open(self.spark, store_dir)
        if store.lookup.version().number or store.ingested.version().number:
            raise FileExistsError(f"There is a store in {store.root} already.")
        store.lookup.attach(self.table_path("payment_lookup"))
        if with_history:
            store.ingested.attach(self.table_path("trip_history"))
        return store
