"""Demand models: daily trip forecasting and clustering of locations by hourly profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow
from meterbook.operators.report import REPORT_KEY
from meterbook.session import checkpoint, run_concurrently

HOURS = range(24)


def forecast_trips(
    report: DataFrame, horizon: DateWindow, recent_days: int = 56
) -> DataFrame:
    """Forecast each fleet's daily trips over ``horizon`` from the report rows before it.

    The forecast is the fleet's weekday mean, with outliers clipped, scaled by a recent-level factor
    that is shrunk toward 1 when it is noisy. Days without a report row are treated as missing rather
    than zero. Reported counts within the horizon are included as ``actual_trips``.
    """
    report = checkpoint(report.select(*REPORT_KEY, "trip_count"))
    weekday_window = Window.partitionBy("taxi_type", "weekday")
    median, trips = F.col("median"), F.col("trips")
    clip_margin = F.greatest(0.3 * median, 4 * F.sqrt(median))
    is_recent = F.col("trip_date") >= F.date_sub(F.lit(horizon.start), recent_days)
    history = (
        report.filter(F.col("trip_date") < horizon.start)
        .withColumn("weekday", F.weekday("trip_date"))
        .withColumn("median", F.median("trip_count").over(weekday_window))
        .withColumn(
            "trips",
            F.least(
                F.greatest("trip_count", median - clip_margin), median + clip_margin
            ),
        )
        .withColumn(
            "excess", F.when(is_recent, trips / F.avg(trips).over(weekday_window) - 1)
        )
    )
    weekday_means = [
        F.coalesce(F.avg(F.when(F.col("weekday") == day, trips)), F.avg(trips))
        for day in range(7)
    ]
    excess = F.avg("excess")
    sampling_var = F.try_divide(F.var_samp("excess"), F.count("excess"))
    shrunk_excess = F.coalesce(
        excess * F.try_divide(excess**2, excess**2 + 4 * sampling_var), F.lit(0.0)
    )
    forecasts = (
        history.groupBy("taxi_type")
        .agg(
            F.array(*weekday_means).alias("weekday_means"),
            (1 + shrunk_excess).alias("level"),
        )
        .withColumn(
            "trip_date", F.explode(F.sequence(F.lit(horizon.start), F.lit(horizon.end)))
        )
        .withColumn(
            "forecast_trips",
            F.col("level") * F.get("weekday_means", F.weekday("trip_date")),
        )
    )
    return forecasts.join(report, list(REPORT_KEY), "left").select(
        *REPORT_KEY, F.col("trip_count").alias("actual_trips"), "forecast_trips"
    )


def build_hourly_profiles(trips: DataFrame, fewest_trips: int = 20) -> DataFrame:
    """Compute the hourly trip distribution and peak hour of each known pickup location."""
    counts = F.col("counts")
    trip_count = F.col("trip_count")
    hourly_counts = [F.count_if(F.col("hour") == hour) for hour in HOURS]
    return (
        trips.filter(F.col("pickup_location_id") != 0)
        .withColumn("hour", F.hour("pickup_datetime"))
        .groupBy("pickup_location_id")
        .agg(F.count("*").alias("trip_count"), F.array(*hourly_counts).alias("counts"))
        .filter(trip_count >= fewest_trips)
        .select(
            "pickup_location_id",
            "trip_count",
            (F.array_position(counts, F.array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform(
                counts, lambda count: F.coalesce(count / trip_count, F.lit(0.0))
            ).alias("profile"),
        )
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    """Run k-means to convergence from several seeds; pick the fewest empty clusters, then the lowest cost."""
    distinct_profiles = (
        profiles.select("profile").distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_profiles) <= num_clusters:
        return sorted(row.profile for row in distinct_profiles)

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        kmeans = KMeans(
            featuresCol="profile",
            k=num_clusters,
            seed=seed,
            maxIter=500,
            tol=1e-9,
            solver="row",
        )
        model = kmeans.fit(profiles)
        num_empty = model.summary.clusterSizes.count(0)
        return (
            num_empty,
            model.summary.trainingCost,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    *_, centroids = min(
        run_concurrently(profiles.sparkSession, fit_kmeans, range(num_runs))
    )
    return centroids


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Cluster locations by hourly profile and return each one's cluster and distance to its centroid."""
    profiles = checkpoint(profiles.sortWithinPartitions("pickup_location_id"))
    centroids = F.lit(_fit_centroids(profiles, num_clusters, num_runs)).cast(
        "array<array<double>>"
    )

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", F.transform(centroids, distance_to)).select(
        "pickup_location_id",
        "trip_count",
        "peak_hour",
        (F.array_position("distances", min_distance) - 1)
        .cast("int")
        .alias("cluster_id"),
        min_distance.alias("centre_distance"),
    )
