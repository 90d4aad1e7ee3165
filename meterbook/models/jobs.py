"""Model jobs that run on the trip history in a data directory.

Predictive jobs train on trips picked up before ``cutoff`` and predict on trips from then on,
so their output reflects out-of-sample performance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow
from meterbook.datasets import HISTORY_CUTOFF, DataCatalog
from meterbook.models import anomaly, demand
from meterbook.models.duration import DurationModel
from meterbook.models.payments import CardModel, TipModel
from meterbook.models.tariff import fit_tariffs
from meterbook.operators.clean import TRIP_KEY, build_unlabelled_trips
from meterbook.operators.report import compute_daily_metrics
from meterbook.session import materialize
from meterbook.schemas import CARD, CASH

FORECAST_HORIZON = DateWindow.of("2024-12-01", "2024-12-31")


def _picked_up_before(cutoff: str) -> Column:
    return F.col("pickup_datetime") < cutoff


def _load_payments(catalog: DataCatalog) -> DataFrame:
    """Materialize the clean trips' payment columns so cleaning runs once for training and prediction."""
    payment_columns = ("payment_type_name", "fare_amount", "tip_amount", "tip_rate_pct")
    return materialize(
        catalog.labelled_trips().select(*TRIP_KEY, *payment_columns), "payments"
    )


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's monthly base fare, price per mile and price per minute."""
    return fit_tariffs(DataCatalog(spark, data_dir).trips())


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Return predicted and actual durations for trips from ``cutoff`` on."""
    history = DataCatalog(spark, data_dir).history()
    # Duplicates share a pickup time, so the train/test split can be pushed down to the scan, before cleaning.
    model = DurationModel.fit(
        build_unlabelled_trips(history.filter(_picked_up_before(cutoff)))
    )
    test_trips = build_unlabelled_trips(history.filter(~_picked_up_before(cutoff)))
    return model.predict(test_trips).select(
        *TRIP_KEY, "trip_duration_minutes", "predicted_minutes"
    )


def predict_card_tip(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Estimate the unrecorded tips of all cash trips, and the tips of card trips from ``cutoff`` on."""
    trips = _load_payments(DataCatalog(spark, data_dir))
    label = F.col("payment_type_name")
    model = TipModel.fit(trips.filter(_picked_up_before(cutoff)))
    trips_to_score = trips.filter(
        (label == CASH) | ((label == CARD) & ~_picked_up_before(cutoff))
    )
    return model.predict(trips_to_score).select(
        *TRIP_KEY, label, "tip_amount", "predicted_tip"
    )


def impute_payment_label(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Predict card payment probability for all unlabelled trips, and for cash and card trips from ``cutoff`` on."""
    trips = _load_payments(DataCatalog(spark, data_dir))
    label = F.col("payment_type_name")
    model = CardModel.fit(trips.filter(_picked_up_before(cutoff)))
    trips_to_score = trips.filter(
        label.isNull() | (label.isin(CASH, CARD) & ~_picked_up_before(cutoff))
    )
    return model.predict(trips_to_score).select(*TRIP_KEY, label, "card_probability")


def forecast_daily_trips(
    spark: SparkSession, data_dir: str, horizon: DateWindow = FORECAST_HORIZON
) -> DataFrame:
    """Forecast each fleet's daily trips over ``horizon`` from the days before it."""
    return demand.forecast_trips(
        compute_daily_metrics(DataCatalog(spark, data_dir).trips(), ["trip_count"]),
        horizon,
    )


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return demand.cluster_profiles(
        demand.build_hourly_profiles(DataCatalog(spark, data_dir).trips())
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's anomaly score, main reason and rank within its fleet and month."""
    return anomaly.rank_trips(
        anomaly.score_trips(DataCatalog(spark, data_dir).labelled_trips())
    )
