"""Plan source files for, dry-run and replay a log of run requests.

The whole log is processed with joins in one job, regardless of the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.arguments import DATE_ARGUMENT_PATTERN
from meterbook.functions.times import date_of, format_seconds, month_start, format_month
from meterbook.operators.ingest import passes, to_ingested, validity_tests
from meterbook.operators.joins import join_summary
from meterbook.schemas import DEFAULT_FLEETS, FLEETS
from meterbook.session import materialize
from meterbook.sources.monthly import source_file_name_col, source_url_col
from meterbook.sources.store import Store

FILE_KEY = ["taxi_type", "source_month"]

_WHITESPACE_PATTERN = r"(?U:\s*)"


def _parse_request_date(column: str) -> Column:
    return F.regexp_extract(
        column,
        rf"\A{_WHITESPACE_PATTERN}{DATE_ARGUMENT_PATTERN}{_WHITESPACE_PATTERN}\z",
        1,
    ).try_cast("date")


def _includes_fleet(fleet: str) -> Column:
    taxi_types = F.coalesce("taxi_types", F.lit(list(DEFAULT_FLEETS)))
    return F.exists(
        taxi_types,
        lambda name: name.rlike(
            rf"\A{_WHITESPACE_PATTERN}(?i:{fleet}){_WHITESPACE_PATTERN}\z"
        ),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add each request's date window, recognized fleets and validation error (``fault``, null if valid)."""
    start = F.col("window_start")
    end = F.col("window_end")
    validation_error = (
        F.when(start.isNull() | end.isNull(), "bad_date")
        .when(end < start, "end_before_start")
        .when(F.size("fleets") == 0, "no_fleet")
    )
    parsed_columns = {
        "window_start": _parse_request_date("start_date"),
        "window_end": _parse_request_date("end_date"),
        "fleets": F.array_compact(
            F.array(*(F.when(_includes_fleet(fleet), fleet) for fleet in FLEETS))
        ),
    }
    return requests.withColumns(parsed_columns).withColumn("fault", validation_error)


def build_source_manifest(requests: DataFrame) -> DataFrame:
    """Return one row per valid request, fleet and month in its window, whether or not the file exists."""
    months = F.sequence(
        month_start("window_start"),
        month_start("window_end"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        parse_requests(requests)
        .filter(F.col("fault").isNull())
        .withColumn("taxi_type", F.explode("fleets"))
        .withColumn("month", F.explode(months))
        .withColumn("source_month", format_month("month"))
        .select(
            "request_id",
            *FILE_KEY,
            source_file_name_col().alias("file_name"),
            "window_start",
            "window_end",
        )
    )


def _filter_valid_rows(source_df: DataFrame) -> DataFrame:
    return source_df.filter(passes(validity_tests())).withColumn(
        "pickup_date", date_of("pickup_datetime")
    )


def _in_window() -> Column:
    return F.col("pickup_date").between(F.col("window_start"), F.col("window_end"))


def _count_rows_per_day(source_df: DataFrame) -> DataFrame:
    """Pre-aggregate valid trips by file and day, so joining requests fans out daily counts rather than trips."""
    return _filter_valid_rows(source_df).groupBy(*FILE_KEY, "pickup_date").count()


def _count_rows_per_planned_file(
    requests: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    return (
        build_source_manifest(requests)
        .join(daily_counts, FILE_KEY, "left")
        .groupBy("request_id", *FILE_KEY, "window_start", "window_end")
        .agg(
            F.sum(F.when(_in_window(), F.col("count")).otherwise(0)).alias("file_rows")
        )
    )


def dry_run(requests: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the status, file counts and row count each request would produce from the harmonized ``source_df``."""
    counts = (
        _count_rows_per_planned_file(requests, _count_rows_per_day(source_df))
        .groupBy("request_id")
        .agg(
            F.count("*").alias("files_planned"),
            F.count_if(F.col("file_rows") > 0).alias("files_used"),
            F.sum("file_rows").alias("row_count"),
        )
    )
    status = F.coalesce(
        "fault", F.when(F.col("row_count") > 0, "ok").otherwise("nothing_loaded")
    )
    return (
        parse_requests(requests)
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            "files_planned",
            "files_used",
            "row_count",
        )
        .fillna(0, ["files_planned", "files_used", "row_count"])
    )


def _loads_since_full_refresh(
    requests: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Return the files loaded by the last successful full refresh and all subsequent requests."""
    request_order = F.struct("requested_at", "request_id").alias("turn")
    loads = materialize(
        _count_rows_per_planned_file(requests, daily_counts)
        .filter(F.col("file_rows") > 0)
        .join(
            requests.select(
                "request_id", "requested_at", "full_refresh", request_order
            ),
            "request_id",
        ),
        "loads",
    )
    last_refresh = loads.filter("full_refresh").agg(F.max("turn")).scalar()
    return loads.filter(F.coalesce(F.col("turn") >= last_refresh, F.lit(True)))


def replay(
    store: Store, requests: DataFrame, source_df: DataFrame, source_dir: str
) -> DataFrame:
    """Overwrite the ingested table as if the requests had run in order, and return a per-file summary.

    Rows that a later full refresh would have overwritten are never written. Each row gets its
    request's timestamp as ``loaded_at`` and a source URL under ``source_dir``.
    """
    daily_counts = materialize(_count_rows_per_day(source_df), "days")
    join_keys = [*FILE_KEY, "pickup_date"]
    loads = _loads_since_full_refresh(requests, daily_counts)
    # Include the pickup date in the join key so each trip matches only the requests that load it.
    loaded_days = (
        loads.join(daily_counts, FILE_KEY)
        .filter(_in_window())
        .select(*join_keys, "requested_at")
    )
    requested_df = join_summary(_filter_valid_rows(source_df), loaded_days, join_keys)
    store.ingested.replace(
        to_ingested(
            requested_df,
            source_url_col(source_dir),
            format_seconds(F.col("requested_at")),
        )
    )
    ingested_counts = (
        store.ingested.read()
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trip_id").alias("distinct_trip_ids"),
        )
    )
    request_counts = loads.groupBy(*FILE_KEY).agg(F.count("*").alias("request_count"))
    return ingested_counts.join(request_counts, FILE_KEY).select(
        *FILE_KEY, "row_count", "request_count", "distinct_trip_ids"
    )
