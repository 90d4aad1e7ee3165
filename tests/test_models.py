"""Tests that models match the exact solution where it is unique and are otherwise accurate on held-out trips."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterbook import DateWindow
from meterbook.datasets import HISTORY_CUTOFF
from meterbook.models import anomaly, demand, jobs
from meterbook.models.duration import DurationModel
from meterbook.models.payments import CardModel, TipModel
from meterbook.models.tariff import fit_tariffs
from meterbook.operators.clean import label_payments, build_unlabelled_trips
from meterbook.schemas import BIGINT, CARD, CASH, DATE, STRING, schema
from tests.rows import make_df, history, ingested_row
from tests.support import collect_sorted_rows

DAILY_COUNTS_SCHEMA = schema(trip_date=DATE, taxi_type=STRING, trip_count=BIGINT)


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def trips(sample) -> pd.DataFrame:
    trips_pdf = local(sample.labelled_trips())
    return trips_pdf.assign(
        seen=trips_pdf.pickup_datetime < HISTORY_CUTOFF,
        by_card=trips_pdf.payment_type_name == CARD,
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_tariffs_match_least_squares_solution(request, folder):
    dataset = request.getfixturevalue(folder)
    trips_pdf, expected = local(dataset.trips()), {}
    for key, group in trips_pdf.groupby(
        ["taxi_type", trips_pdf.pickup_datetime.dt.strftime("%Y-%m")]
    ):
        design_matrix = np.c_[
            np.ones(len(group)), group.trip_distance_miles, group.trip_duration_minutes
        ]
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, group.fare_amount)
        if rank == 3:
            rmse = np.sqrt(
                np.mean((design_matrix @ coefficients - group.fare_amount) ** 2)
            )
            expected[key] = pytest.approx(
                (len(group), *coefficients, rmse), rel=1e-9, abs=1e-9
            )
    assert {
        row[:2]: row[2:]
        for row in jobs.fit_fare_tariff(dataset.spark, dataset.path).collect()
    } == expected


def test_fit_tariffs_recovers_exact_coefficients_and_skips_collinear_groups(spark):
    def make_trip(fleet, miles, minutes):
        fare = 3 + 2.5 * miles + 0.5 * minutes
        charges = {"fare_amount": fare, "total_amount": fare}
        return ingested_row(
            seconds=60 * minutes, taxi_type=fleet, trip_distance_miles=miles, **charges
        )

    rows = [
        make_trip("yellow", 1.0, 5),
        make_trip("yellow", 2.0, 5),
        make_trip("yellow", 2.0, 9),
        make_trip("yellow", 4.0, 12),
    ]
    rows += [make_trip("green", 0.1 + 0.7 * step, 3 * step) for step in range(1, 6)]
    assert collect_sorted_rows(
        fit_tariffs(build_unlabelled_trips(history(spark, *rows)))
    ) == [("yellow", "2024-01", 4, 3.0, 2.5, 0.5, 0.0)]


def test_duration_model_beats_median_baseline(sample, trips):
    predictions = local(jobs.predict_trip_duration(sample.spark, sample.path))
    baseline_mae = abs(
        predictions.trip_duration_minutes
        - trips[trips.seen].trip_duration_minutes.median()
    ).mean()
    assert len(predictions) == (~trips.seen).sum()
    assert (
        abs(predictions.trip_duration_minutes - predictions.predicted_minutes).mean()
        <= 0.35 * baseline_mae
    )


def test_tip_model_beats_median_baseline(sample, trips):
    predictions = local(jobs.predict_card_tip(sample.spark, sample.path))
    card_trips = predictions[predictions.payment_type_name == CARD]
    baseline_mae = abs(
        card_trips.tip_amount - trips[trips.seen & trips.by_card].tip_amount.median()
    ).mean()
    assert len(card_trips) == (~trips.seen & trips.by_card).sum()
    assert len(predictions) - len(card_trips) == (trips.payment_type_name == CASH).sum()
    assert (
        abs(card_trips.tip_amount - card_trips.predicted_tip).mean()
        <= 0.55 * baseline_mae
    )


def test_card_model_beats_class_prior_baseline(sample, trips):
    predictions = local(jobs.impute_payment_label(sample.spark, sample.path))
    holdout = predictions.dropna(subset="payment_type_name")
    labelled = trips[trips.payment_type_name.isin([CASH, CARD])]
    y_true = (holdout.payment_type_name == CARD).astype(float)
    assert (len(holdout), len(predictions) - len(holdout)) == (
        (~labelled.seen).sum(),
        trips.payment_type_name.isna().sum(),
    )
    baseline_brier_score = (
        (y_true - labelled[labelled.seen].by_card.mean()) ** 2
    ).mean()
    assert (
        (y_true - holdout.card_probability) ** 2
    ).mean() <= 0.3 * baseline_brier_score


@pytest.mark.parametrize(
    "training", ["true", "false"], ids=["awkward trips", "no trips"]
)
@pytest.mark.parametrize(
    ("model", "column", "highest", "forbidden"),
    [
        (
            DurationModel,
            "predicted_minutes",
            1e4,
            (
                "trip_duration_minutes",
                "dropoff_datetime",
                "avg_speed_mph",
                "fare_amount",
            ),
        ),
        (
            TipModel,
            "predicted_tip",
            1e4,
            (
                "tip_amount",
                "reported_tip",
                "tip_rate_pct",
                "total_amount",
                "total_cents",
            ),
        ),
        (
            CardModel,
            "card_probability",
            1,
            ("payment_type_id", "payment_type_name", "trip_id"),
        ),
    ],
)
def test_predicts_for_unseen_locations_without_target_leakage(
    awkward, training, model, column, highest, forbidden
):
    labelled_trips = awkward.labelled_trips()
    unseen_trips = labelled_trips.drop(*forbidden).withColumn(
        "pickup_location_id", F.lit(987).cast("bigint")
    )
    predictions = local(
        model.fit(labelled_trips.where(training)).predict(unseen_trips)
    )[column]
    assert (
        len(predictions) == labelled_trips.count()
        and predictions.between(0, highest).all()
    )


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(sample, trips):
    daily_counts = (
        trips.groupby(["taxi_type", trips.pickup_datetime.dt.normalize().rename("day")])
        .size()
        .reset_index(name="n")
    )
    train_counts = daily_counts[daily_counts.day < "2024-12-01"]
    weekday_means = train_counts.groupby(
        ["taxi_type", train_counts.day.dt.weekday]
    ).n.mean()
    forecast = local(jobs.forecast_daily_trips(sample.spark, sample.path))
    baseline = [
        weekday_means[fleet, day.weekday()]
        for fleet, day in zip(forecast.taxi_type, forecast.trip_date)
    ]
    assert (
        len(forecast) == 62
        and forecast.actual_trips.sum() == daily_counts.n.sum() - train_counts.n.sum()
    )
    assert (
        abs(forecast.actual_trips - forecast.forecast_trips).sum()
        <= 1.05 * abs(forecast.actual_trips - baseline).sum()
    )


def test_forecast_tracks_level_shift_and_ignores_outliers_and_future_data(spark):
    start = date(2024, 12, 2)
    counts = {
        ("yellow", -days_ago): 2000 if days_ago <= 56 else 1800
        for days_ago in range(1, 169)
    }
    counts |= {("yellow", -100): 1_000_000, ("yellow", 0): 5, ("green", -3): 4}
    rows = [
        dict(zip(DAILY_COUNTS_SCHEMA.names, (start + timedelta(offset), fleet, n)))
        for (fleet, offset), n in counts.items()
    ]
    forecast = demand.forecast_trips(
        make_df(spark, rows, DAILY_COUNTS_SCHEMA),
        DateWindow(start, start + timedelta(6)),
    ).collect()
    assert [
        row.forecast_trips for row in forecast if row.taxi_type == "yellow"
    ] == pytest.approx([2000] * 7, rel=0.02)
    assert [row.forecast_trips for row in forecast if row.taxi_type == "green"] == [
        4
    ] * 7
    assert [
        (row.trip_date, row.actual_trips) for row in forecast if row.actual_trips
    ] == [(start, 5)]


def test_location_clusters_are_compact_and_converged(sample, trips):
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_datetime.dt.hour).drop(
        index=0
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = local(jobs.cluster_location_profiles(sample.spark, sample.path))
    assignments = assignments.set_index("pickup_location_id").sort_index()
    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert assignments.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert list(assignments.cluster_id) == list(distances.argmin(axis=1))
    assert assignments.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1)
    )
    assert (assignments.centre_distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "hours", [[], [8], [8, 8, 20], [1, 2, 3, 4, 4], [1, 2, 3, 4, 5]]
)
def test_few_distinct_profiles_produce_no_empty_clusters(spark, hours):
    rows = [
        ingested_row(f"2024-01-15 {hour:02d}:00:00", pickup_location_id=i)
        for i, hour in enumerate(hours, 1)
    ]
    profiles = demand.build_hourly_profiles(
        build_unlabelled_trips(history(spark, *rows)), fewest_trips=1
    )
    assignments = demand.cluster_profiles(profiles).collect()
    assert sorted(row.peak_hour for row in assignments) == hours
    assert {row.cluster_id for row in assignments} == set(
        range(min(4, len(set(hours))))
    )


def test_injected_anomalies_are_top_ranked_with_expected_reasons(sample, trips):
    location_id = trips[
        trips.pickup_location_id == trips.dropoff_location_id
    ].pickup_location_id.mode()[0]
    normal_trip = {
        "pickup_location_id": location_id,
        "dropoff_location_id": location_id,
        "payment_type_id": 11,
        "seconds": 240,
    }
    normal_trip |= {
        "trip_distance_miles": 0.5,
        "fare_amount": 6.0,
        "tip_amount": 1.2,
        "total_amount": 8.0,
    }
    overrides_by_reason = {
        "high_fare": {"fare_amount": 90.0, "tip_amount": 18.0, "total_amount": 108.8},
        "high_distance": {
            "trip_distance_miles": 25.0,
            "seconds": 3000,
            "fare_amount": 80.0,
            "total_amount": 82.0,
        },
        "high_duration": {
            "seconds": 9000,
            "fare_amount": 55.0,
            "tip_amount": 11.0,
            "total_amount": 66.8,
        },
        "high_tip": {"tip_amount": 120.0, "total_amount": 126.8},
        "high_extras": {"total_amount": 900.0},
        None: {},
    }
    injected_rows = [
        ingested_row(
            f"2024-05-{day + 1:02d} 12:00:01", trip_id=day, **normal_trip | overrides
        )
        for day, overrides in enumerate(overrides_by_reason.values())
    ]
    ingested = sample.history().union(history(sample.spark, *injected_rows))
    scored = anomaly.score_trips(
        label_payments(build_unlabelled_trips(ingested), sample.lookup())
    )
    ranked = anomaly.rank_trips(scored)
    reason_by_trip_id = {
        row.trip_id: row.main_reason
        for row in ranked.where("anomaly_rank <= 25").collect()
    }
    assert [
        reason_by_trip_id.get(trip_id) for trip_id in range(len(overrides_by_reason))
    ] == list(overrides_by_reason)
    ranked_pdf = local(ranked.where("anomaly_score >= 0"))
    assert len(ranked_pdf) == len(trips) + len(overrides_by_reason)
    scores = ranked_pdf.groupby(["taxi_type", "trip_month"]).anomaly_score
    assert (scores.rank(method="min", ascending=False) == ranked_pdf.anomaly_rank).all()


def test_every_edge_case_trip_has_finite_anomaly_score(awkward):
    scores = local(anomaly.score_trips(awkward.labelled_trips())).anomaly_score
    assert len(scores) == awkward.trips().count() and np.isfinite(scores).all()
