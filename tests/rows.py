"""Builders for small synthetic test inputs. Each trip row starts from valid defaults that tests can override."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from meterbook.schemas import (
    INGESTED,
    PAYMENT_LOOKUP,
    RUN_REQUESTS,
    STRING,
    TIME_COLUMNS,
    TRIP_FILE_SCHEMAS,
)
from meterbook.sources.monthly import file_name

DEFAULT_PICKUP = "2024-01-15 10:00:00"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def ingested_row(
    pickup: str | datetime = DEFAULT_PICKUP, seconds: int = 900, **changes
) -> dict:
    """Build a row in the ingested schema, defaulting to a 3-mile yellow taxi trip paid by card."""
    start = at(str(pickup))
    return {
        "trip_id": 1,
        "taxi_type": "yellow",
        "vendor_id": 1,
        "pickup_datetime": str(start),
        "dropoff_datetime": str(start + timedelta(seconds=seconds)),
        "pickup_location_id": 100,
        "dropoff_location_id": 200,
        "passenger_count": 2,
        "trip_distance_miles": 3.0,
        "payment_type_id": 2,
        "fare_amount": 20.0,
        "tip_amount": 4.0,
        "tolls_amount": 0.0,
        "total_amount": 24.0,
        "source_month": str(start)[:7],
        "source_url": "first.parquet",
        "loaded_at": "2024-02-01 03:00:00",
    } | changes


def history(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, INGESTED)


def source_row(
    pickup: str | datetime = DEFAULT_PICKUP,
    seconds: float = 900,
    fleet: str = "yellow",
    **changes,
) -> dict:
    """Build a row in the fleet's monthly file schema, with the same default trip as ``ingested_row``."""
    start = at(str(pickup))
    return {
        TRIP_FILE_SCHEMAS[fleet].names[0]: 1,
        **dict(zip(TIME_COLUMNS[fleet], (start, start + timedelta(seconds=seconds)))),
        "pu_location_id": 100,
        "do_location_id": 200,
        "passenger_count": 2,
        "trip_distance": 3.0,
        "payment_type": 2,
        "fare_amount": 20.0,
        "tip_amount": 4.0,
        "tolls_amount": 0.0,
        "surcharge_amount": 0.0,
        "total_amount": 24.0,
        "rate_code": 1,
    } | changes


def make_source_table(*rows: Mapping, fleet: str = "yellow") -> pa.Table:
    return make_arrow_table(rows, TRIP_FILE_SCHEMAS[fleet])


def write_monthly_file(
    folder: str, month: str, table: pa.Table, fleet: str = "yellow"
) -> Path:
    """Write a fleet's monthly Parquet file and return its path."""
    path = Path(folder, file_name(fleet, month))
    pq.write_table(table, path)
    return path


def write_dataset(
    folder: Path,
    ingested: Iterable[Mapping] = (),
    yellow: Iterable[Mapping] = (),
    green: Iterable[Mapping] = (),
    requests: Iterable[Mapping] = (),
) -> str:
    """Write the input tables. Payment code 1 is cash and 2 is card; ``file_month`` defaults to the pickup month."""
    payment_types = (
        {"payment_type_id": code, "payment_type_name": name}
        for code, name in enumerate(["Cash", "Credit card"], 1)
    )
    tables = {
        "trip_history": make_arrow_table(ingested, INGESTED),
        "payment_lookup": make_arrow_table(payment_types, PAYMENT_LOOKUP),
        "run_requests": make_arrow_table(requests, RUN_REQUESTS),
    }
    for fleet, rows in {"yellow": yellow, "green": green}.items():
        rows_with_month = (
            {"file_month": str(row[TIME_COLUMNS[fleet][0]])[:7], **row} for row in rows
        )
        tables[f"{fleet}_trips"] = make_arrow_table(
            rows_with_month,
            StructType([*TRIP_FILE_SCHEMAS[fleet], StructField("file_month", STRING)]),
        )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
