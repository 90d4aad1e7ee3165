"""Normalization and validation of source file rows for the ingested table.

Every step is a projection or a filter, so ingestion never shuffles trips.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterbook.arguments import DateWindow
from meterbook.functions.numbers import coerce_numeric, whole_number
from meterbook.functions.times import (
    coerce_timestamp,
    format_seconds,
    nullify_out_of_range_timestamp,
)
from meterbook.functions.trips import trip_id
from meterbook.operators.projection import add_pushdown_barrier
from meterbook.schemas import INGESTED, TIME_COLUMNS

# Known names of each numeric column in published files, in order of preference.
NUMERIC_COLUMN_ALIASES = {
    "vendor_id": ("VendorID", "vendorid", "vendor_id"),
    "pickup_location_id": ("PULocationID", "pu_location_id"),
    "dropoff_location_id": ("DOLocationID", "do_location_id"),
    "passenger_count": ("passenger_count",),
    "trip_distance_miles": ("trip_distance",),
    "payment_type_id": ("payment_type",),
    "fare_amount": ("fare_amount",),
    "tip_amount": ("tip_amount",),
    "tolls_amount": ("tolls_amount",),
    "total_amount": ("total_amount",),
}

TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")
FLOAT_COLUMNS = ("trip_distance_miles", *AMOUNT_COLUMNS)
INTEGER_COLUMNS = tuple(
    name for name in NUMERIC_COLUMN_ALIASES if name not in FLOAT_COLUMNS
)
LINEAGE_COLUMNS = ("loaded_at", "source_month", "source_url")


class MissingColumnError(ValueError):
    """Raised when a source file is missing a required column that has no default."""


def resolve_column(layout: StructType, aliases: Sequence[str]) -> StructField | None:
    """Return the schema field for the first matching alias (case-sensitive), or None.

    The column is resolved once per file: its nulls are not filled from later aliases.
    """
    return next((layout[name] for name in aliases if name in layout.names), None)


@lru_cache
def _common_columns(layout: StructType, fleet: str) -> dict[str, Column]:
    """Build expressions that map a source schema to the columns shared by all fleets.

    Unparseable values become null. Missing numeric columns default to 0.
    """
    missing_columns = [name for name in TIME_COLUMNS[fleet] if name not in layout.names]
    if missing_columns:
        raise MissingColumnError(
            f"A {fleet} file lacks {' and '.join(missing_columns)}."
        )
    columns = {"taxi_type": F.lit(fleet)}
    for target, name in zip(TIMESTAMP_COLUMNS, TIME_COLUMNS[fleet]):
        columns[target] = coerce_timestamp(F.col(name), layout[name].dataType)
    # The date window already bounds the pickup, which must stay a plain column for predicate pushdown.
    columns["dropoff_datetime"] = nullify_out_of_range_timestamp(
        columns["dropoff_datetime"]
    )
    for target, aliases in NUMERIC_COLUMN_ALIASES.items():
        if field := resolve_column(layout, aliases):
            columns[target] = coerce_numeric(F.col(field.name), field.dataType)
        else:
            columns[target] = F.lit(0).cast(INGESTED[target].dataType)
    return columns


def normalize_schema(
    raw_df: DataFrame, fleet: str, **extra_columns: Column
) -> DataFrame:
    """Project one fleet's source rows to the common schema, followed by ``extra_columns``."""
    columns = _common_columns(raw_df.schema, fleet) | extra_columns
    normalized = raw_df.select(*columns.values()).toDF(*columns)
    # Strings are expensive to parse. Typed timestamps skip the barrier so the date filter is pushed down.
    if isinstance(raw_df.schema[TIME_COLUMNS[fleet][0]].dataType, StringType):
        return add_pushdown_barrier(
            normalized, *TIMESTAMP_COLUMNS, *NUMERIC_COLUMN_ALIASES
        )
    return normalized


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union normalized sources by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def has_both_timestamps() -> Column:
    """Check whether a normalized row has non-null pickup and dropoff timestamps."""
    return F.isnotnull("pickup_datetime") & F.isnotnull("dropoff_datetime")


def timestamp_rules(window: DateWindow) -> dict[str, Column]:
    """Return the timestamp rules for a normalized row to belong to ``window``, keyed by rejection reason."""
    return {
        "missing_time": has_both_timestamps(),
        "pickup_outside_window": window.holds(F.col("pickup_datetime")),
    }


@cache
def validity_tests() -> dict[str, Column]:
    """Return the validation rules that apply in any date window, keyed by rejection reason. Nulls fail."""
    return {
        "bad_time_order": F.col("dropoff_datetime") > F.col("pickup_datetime"),
        "bad_vendor": F.col("vendor_id") > 0,
        "bad_passengers": F.col("passenger_count") > 0,
        "bad_distance": F.col("trip_distance_miles") >= 0,
        "bad_amount": reduce(and_, (F.col(amount) >= 0 for amount in AMOUNT_COLUMNS)),
    }


def ingestion_rules(window: DateWindow) -> dict[str, Column]:
    """Return all ingestion rules for a normalized row with ``source_month``, in order of precedence."""
    return {
        "file_outside_window": window.touches(F.col("source_month")),
        **timestamp_rules(window),
        **validity_tests(),
    }


def passes(rules: Mapping[str, Column]) -> Column:
    """Return true if all rules pass, and false or null otherwise."""
    return reduce(and_, rules.values())


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first failed rule, or null if all pass."""
    return F.coalesce(
        *(F.when(rule, None).otherwise(name) for name, rule in rules.items())
    )


def filter_loadable_rows(df: DataFrame, window: DateWindow) -> DataFrame:
    """Keep valid normalized rows with a pickup inside ``window``."""
    return df.filter(passes({**timestamp_rules(window), **validity_tests()}))


@cache
def _fill_default_exprs() -> dict[str, Column]:
    integer_exprs = {name: whole_number(F.col(name)) for name in INTEGER_COLUMNS}
    return integer_exprs | {
        name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        for name in FLOAT_COLUMNS
    }


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0 and truncate IDs and counts to integers."""
    return df.withColumns(_fill_default_exprs())


def to_ingested(
    valid_df: DataFrame, source_url: Column, loaded_at: Column
) -> DataFrame:
    """Convert valid rows, which must include ``source_month``, to the ingested table schema."""
    return (
        fill_defaults(valid_df)
        .withColumns({name: format_seconds(F.col(name)) for name in TIMESTAMP_COLUMNS})
        .withColumns(
            {"trip_id": trip_id(), "source_url": source_url, "loaded_at": loaded_at}
        )
        .select(*INGESTED.names)
    )
