"""Schemas for the source files and stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

FLEETS = ("yellow", "green")
DEFAULT_FLEETS = ("yellow",)

# Pickup and dropoff timestamp columns in each fleet's source files.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

# Payment labels that have dedicated report metrics.
CASH = "Cash"
CARD = "Credit card"


class ColumnSpec(NamedTuple):
    """A column's data type, description, and whether it is part of the table's key."""

    kind: DataType
    description: str
    is_key: bool = False


def _to_struct_field(name: str, column: DataType | ColumnSpec) -> StructField:
    if isinstance(column, ColumnSpec):
        return StructField(
            name,
            column.kind,
            metadata={"comment": column.description, "is_key": column.is_key},
        )
    return StructField(name, column)


def schema(*base_schemas: StructType, **columns: DataType | ColumnSpec) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [_to_struct_field(name, column) for name, column in columns.items()]
    )


def _trip_file_schema(
    fleet: str, vendor_column: str, passenger_count_type: DataType
) -> StructType:
    return schema(
        **{vendor_column: BIGINT},
        **dict.fromkeys(TIME_COLUMNS[fleet], TIMESTAMP_NTZ),
        pu_location_id=BIGINT,
        do_location_id=BIGINT,
        passenger_count=passenger_count_type,
        trip_distance=DOUBLE,
        payment_type=BIGINT,
        fare_amount=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        surcharge_amount=DOUBLE,
        total_amount=DOUBLE,
        rate_code=BIGINT,
        meter_note=STRING,
    )


# Default source schema per fleet. Streaming reads need an explicit schema; batch loads infer it per file.
TRIP_FILE_SCHEMAS = {
    "yellow": _trip_file_schema("yellow", "vendorid", DOUBLE),
    "green": _trip_file_schema("green", "vendor_id", BIGINT),
}

PAYMENT_LOOKUP = schema(
    payment_type_id=ColumnSpec(
        BIGINT, "Code that meters record for a way of paying", is_key=True
    ),
    payment_type_name=ColumnSpec(STRING, "Label under which reports know the code"),
)

INGESTED = schema(
    trip_id=ColumnSpec(
        BIGINT,
        "Hash of fleet, vendor, times, locations, fare and total; trips can share one",
    ),
    taxi_type=ColumnSpec(STRING, "Fleet whose file held the row"),
    vendor_id=ColumnSpec(BIGINT, "Meter vendor that reported the trip"),
    pickup_datetime=ColumnSpec(
        STRING, "Clock time at which the meter started, as YYYY-MM-DD HH:MM:SS"
    ),
    dropoff_datetime=ColumnSpec(
        STRING, "Clock time at which the meter stopped, as YYYY-MM-DD HH:MM:SS"
    ),
    pickup_location_id=ColumnSpec(BIGINT, "Where the trip began; 0 if not reported"),
    dropoff_location_id=ColumnSpec(BIGINT, "Where the trip ended; 0 if not reported"),
    passenger_count=ColumnSpec(
        BIGINT, "Riders as entered in the cab, without any fraction"
    ),
    trip_distance_miles=ColumnSpec(DOUBLE, "Metered distance in miles, unrounded"),
    payment_type_id=ColumnSpec(BIGINT, "Code of the way of paying; 0 if not reported"),
    fare_amount=ColumnSpec(
        DOUBLE, "Charge for time and distance in dollars, unrounded"
    ),
    tip_amount=ColumnSpec(DOUBLE, "Recorded tip in dollars, unrounded"),
    tolls_amount=ColumnSpec(
        DOUBLE, "Tolls passed on to the rider in dollars, unrounded"
    ),
    total_amount=ColumnSpec(
        DOUBLE, "All that the rider paid in dollars, surcharges included, unrounded"
    ),
    source_month=ColumnSpec(
        STRING,
        "Month in the name of the row's file, as YYYY-MM; not always the pickup's",
    ),
    source_url=ColumnSpec(STRING, "Address from which the row's file was read"),
    loaded_at=ColumnSpec(
        STRING, "When the row was loaded, in UTC, as YYYY-MM-DD HH:MM:SS"
    ),
)

CLEAN_TRIPS = schema(
    trip_id=ColumnSpec(BIGINT, "Id of the copy that stands for the trip"),
    trip_date=ColumnSpec(
        DATE, "Day that the trip counts for, which is that of its pickup"
    ),
    taxi_type=ColumnSpec(STRING, "Fleet of the cab, in lower case"),
    pickup_datetime=ColumnSpec(
        TIMESTAMP_NTZ, "Clock time at which the meter started, in whole seconds"
    ),
    dropoff_datetime=ColumnSpec(
        TIMESTAMP_NTZ, "Clock time at which the meter stopped, in whole seconds"
    ),
    passenger_count=ColumnSpec(INT, "Riders as entered in the cab"),
    trip_distance_miles=ColumnSpec(
        DOUBLE, "Metered distance in miles, to two decimals"
    ),
    trip_duration_minutes=ColumnSpec(
        BIGINT, "Minutes under way, counted as minute boundaries crossed"
    ),
    avg_speed_mph=ColumnSpec(DOUBLE, "Distance over duration in miles per hour"),
    payment_type_name=ColumnSpec(
        STRING, "Label of the way of paying; null if the code list lacks the code"
    ),
    fare_amount=ColumnSpec(
        DOUBLE, "Charge for time and distance in dollars, to the cent"
    ),
    tip_amount=ColumnSpec(DOUBLE, "Recorded tip in dollars, to the cent"),
    total_amount=ColumnSpec(DOUBLE, "All that the rider paid in dollars, to the cent"),
    tip_rate_pct=ColumnSpec(DOUBLE, "Tip in percent of the fare; 0 for a free ride"),
)

# Storage schema of the clean table. Incremental merges rank new duplicates of a trip against the stored
# record, so it also retains the remaining trip key columns, the unrounded values and deduplicated outliers.
CLEAN_STORED = schema(
    CLEAN_TRIPS,
    pickup_location_id=BIGINT,
    dropoff_location_id=BIGINT,
    total_cents=BIGINT,
    payment_type_id=BIGINT,
    reported_distance=DOUBLE,
    reported_fare=DOUBLE,
    reported_tip=DOUBLE,
    is_outlier=BOOLEAN,
)

DAILY_REPORT = schema(
    trip_date=ColumnSpec(
        DATE, "Day on which the row's trips were picked up", is_key=True
    ),
    taxi_type=ColumnSpec(STRING, "Fleet that made the row's trips", is_key=True),
    trip_count=ColumnSpec(BIGINT, "How many clean trips there were"),
    total_passengers=ColumnSpec(BIGINT, "Riders of all trips together"),
    total_distance_miles=ColumnSpec(DOUBLE, "Miles of all trips together"),
    avg_trip_duration_minutes=ColumnSpec(DOUBLE, "Minutes that a trip took on average"),
    avg_speed_mph=ColumnSpec(
        DOUBLE, "All miles over all hours under way, in miles per hour"
    ),
    gross_fare_amount=ColumnSpec(DOUBLE, "Fares of all trips in dollars"),
    total_tip_amount=ColumnSpec(DOUBLE, "Recorded tips of all trips in dollars"),
    tip_rate_pct_card=ColumnSpec(
        DOUBLE, "Card tips in percent of card fares; 0 without card fares"
    ),
    total_revenue_amount=ColumnSpec(DOUBLE, "All that riders paid in dollars"),
    cash_trip_count=ColumnSpec(BIGINT, "How many trips carry the label Cash"),
    card_trip_count=ColumnSpec(BIGINT, "How many trips carry the label Credit card"),
    card_trip_share_pct=ColumnSpec(DOUBLE, "Card trips in percent of all trips"),
)

RUN_REQUESTS = schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    start_date=STRING,
    end_date=STRING,
    taxi_types=ArrayType(STRING),
    full_refresh=BOOLEAN,
)

CHECK_RESULTS = schema(
    table_name=STRING,
    column_name=STRING,
    check_name=STRING,
    rows_checked=BIGINT,
    observed=BIGINT,
    expected=BIGINT,
    passed=BOOLEAN,
)

FILE_OUTCOMES = schema(
    taxi_type=STRING,
    source_month=STRING,
    status=STRING,
    rows_in_file=BIGINT,
    rows_loaded=BIGINT,
)

STAGE_OUTCOME = schema(status=STRING, row_count=BIGINT, failed_checks=BIGINT)
