"""Data quality check jobs for the tables in a data directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.datasets import HISTORY_CUTOFF, DataCatalog
from meterbook.operators.report import compute_daily_metrics
from meterbook.plans.refresh import update_tables
from meterbook.quality import dictionary, suites, upkeep
from meterbook.quality.checks import Check, column_checks, evaluate
from meterbook.quality.custom import QueryCheck, evaluate_queries
from meterbook.schemas import BIGINT, CHECK_RESULTS, schema
from meterbook.session import checkpoint, run_concurrently, create_literal_df
from meterbook.sources.store import Store

DELIVERY_CHECKS = column_checks(
    {
        "payment_type": ["not_null"],
        "pu_location_id": ["not_null"],
        "rate_code": [("accepted_values", (1, 2, 3))],
        "fare_amount": ["non_negative"],
        "tip_amount": ["non_negative"],
        "passenger_count": ["positive", ("max", 6)],
        "trip_distance": ["positive", ("max", 80)],
    }
)

# Trip IDs are hashes, so collisions between unrelated trips are expected in a large table.
ID_COLLISIONS = (("clean_trips", "trip_id", "unique"),)

HISTORY_QUERY_CHECKS = (
    QueryCheck("history_not_empty", "SELECT count(*) > 0 FROM trip_history", 1),
    QueryCheck(
        "one_load_per_trip_id",
        """
        SELECT count_if(loads > 1)
        FROM (SELECT count(DISTINCT loaded_at) AS loads FROM trip_history GROUP BY trip_id)
        """,
        0,
    ),
    QueryCheck(
        "total_not_below_fare",
        """
        SELECT count_if(total_amount < fare_amount) FROM trip_history
        WHERE total_amount > double('-inf') AND fare_amount < double('inf')
        """,
        0,
    ),
    QueryCheck("largest_party", "SELECT max(passenger_count) FROM trip_history", 6),
    QueryCheck(
        "known_payment_codes",
        """
        SELECT coalesce(sum(uses), 0)
        FROM (SELECT payment_type_id, count(*) AS uses FROM trip_history GROUP BY payment_type_id)
        ANTI JOIN payment_lookup USING (payment_type_id)
        """,
        0,
    ),
)


def _run_and_read_results(
    store: Store, *suite_df_pairs: tuple[suites.CheckSuite, DataFrame]
) -> DataFrame:
    run_id = uuid.uuid4().hex
    run_concurrently(
        store.spark, lambda pair: pair[0].record(store, pair[1], run_id), suite_df_pairs
    )
    return (
        store.check_results.read()
        .filter(F.col("run_id") == run_id)
        .select(*CHECK_RESULTS.names)
    )


def check_ingestion_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 20 checks on the payment lookup and ingested tables and save the results."""
    catalog = DataCatalog(spark, data_dir)
    return _run_and_read_results(
        Store.open(spark, store_dir),
        (suites.LOOKUP_SUITE, catalog.lookup()),
        (suites.INGESTED_SUITE, catalog.history()),
    )


def check_clean_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 18 checks on the cleaned trip history and save the results."""
    return _run_and_read_results(
        Store.open(spark, store_dir),
        (suites.CLEAN_SUITE, DataCatalog(spark, data_dir).labelled_trips()),
    )


def check_daily_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 19 checks on the daily report built from the trip history and save the results."""
    report_df = checkpoint(
        compute_daily_metrics(DataCatalog(spark, data_dir).labelled_trips())
    )
    return _run_and_read_results(
        Store.open(spark, store_dir), (suites.REPORT_SUITE, report_df)
    )


def check_raw_deliveries(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = DELIVERY_CHECKS
) -> DataFrame:
    """Run column checks on each raw source file to validate it before loading."""
    deliveries_df = DataCatalog(spark, data_dir).raw_deliveries()
    return evaluate(deliveries_df, checks, by=("taxi_type", "file_month")).drop(
        "expected"
    )


def check_custom_queries(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[QueryCheck] = HISTORY_QUERY_CHECKS,
) -> DataFrame:
    """Run scalar queries on ``trip_history`` and ``payment_lookup`` and compare the results to expected values."""
    catalog = DataCatalog(spark, data_dir)
    return evaluate_queries(
        spark,
        {"trip_history": catalog.history(), "payment_lookup": catalog.lookup()},
        checks,
    )


def maintain_check_results(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HISTORY_CUTOFF,
    waived: Iterable[suites.CheckKey] = ID_COLLISIONS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return all 57 check results before and after appending the rows loaded at or after ``cutoff``."""
    catalog = DataCatalog(spark, data_dir)
    is_before_cutoff = F.col("loaded_at") < cutoff
    waived = suites.validate_check_keys(waived)
    store = catalog.new_store(store_dir, with_history=False)
    before = upkeep.apply_batch(
        store, catalog.history().filter(is_before_cutoff), waived
    )
    after = upkeep.apply_batch(
        store, catalog.history().filter(~is_before_cutoff), waived
    )
    baseline = {
        result.key: {
            "rows_before": result.rows_checked,
            "observed_before": result.observed,
        }
        for result in before.results
    }
    rows = (
        result._asdict() | baseline[result.key] | {"outcome": after.outcome(result)}
        for result in after.results
    )
    key_fields = upkeep.OUTCOMES_SCHEMA[:3]
    result_fields = upkeep.OUTCOMES_SCHEMA[3:]
    return create_literal_df(
        spark,
        rows,
        schema(
            key_fields,
            schema(rows_before=BIGINT, observed_before=BIGINT),
            result_fields,
        ),
    )


def publish_data_dictionary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the four stored tables for the trip history, then save and return their data dictionary."""
    catalog = DataCatalog(spark, data_dir)
    store = catalog.new_store(store_dir, with_history=False)
    store.lookup.replace(catalog.lookup())
    store.ingested.replace(catalog.history())
    update_tables(store)
    return dictionary.publish(store)
