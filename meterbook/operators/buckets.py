"""Balanced assignment of days to shuffle partitions by row count.

Plain hash partitioning causes skew: several large days can land in one partition while others stay empty.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Days small enough for this many to fit in one bucket are balanced by plain hash partitioning.
_SMALL_DAYS_PER_BUCKET = 128

# With this many candidates per partition, the chance that a partition gets no key is negligible.
_CANDIDATE_KEYS_PER_PARTITION = 32


def build_day_buckets(
    spark: SparkSession,
    day: Column,
    row_counts: Mapping[str, int],
    num_partitions: int,
    rows_per_bucket: int,
) -> Column:
    """Build a day's array of shuffle keys for ``num_partitions`` partitions, one per ``rows_per_bucket`` rows.

    ``row_counts`` maps ISO date strings to row counts. Buckets are assigned greedily, largest first, to the
    least-loaded partition. Days that are small or missing from ``row_counts`` use their epoch day as the only key.
    """
    default_keys = F.array(F.unix_date(day).cast("bigint"))
    buckets = []
    for iso_date, count in row_counts.items():
        if count * _SMALL_DAYS_PER_BUCKET > rows_per_bucket:
            num_buckets = count // rows_per_bucket + 1
            buckets += [
                (count / num_buckets, date.fromisoformat(iso_date))
            ] * num_buckets
    if not buckets:
        return default_keys

    partition_loads = [
        (0.0, key) for key in _find_partition_keys(spark, num_partitions)
    ]
    # One list per year keeps the lookup small even if outlier dates are centuries apart.
    keys_by_year = defaultdict(lambda: [None] * 366)
    for size, bucket_date in sorted(buckets, reverse=True):
        load, key = partition_loads[0]
        heapq.heapreplace(partition_loads, (load + size, key))
        keys_by_day = keys_by_year[bucket_date.year]
        day_index = bucket_date.timetuple().tm_yday - 1
        keys_by_day[day_index] = keys_by_day[day_index] or []
        keys_by_day[day_index].append(key)
    keys = F.from_json(
        F.lit(json.dumps(list(keys_by_year.values()))), "array<array<array<bigint>>>"
    )
    year_keys = F.try_element_at(
        F.map_from_arrays(F.lit(list(keys_by_year)), keys), F.year(day)
    )
    return F.coalesce(F.try_element_at(year_keys, F.dayofyear(day)), default_keys)


def _find_partition_keys(spark: SparkSession, num_partitions: int) -> list[int]:
    """Return sorted integer keys that ``repartition`` hashes to distinct partitions."""
    candidates = spark.range(
        num_partitions * _CANDIDATE_KEYS_PER_PARTITION, numPartitions=1
    )
    return sorted(
        key
        for _, key in candidates.groupBy(F.pmod(F.hash("id"), F.lit(num_partitions)))
        .agg(F.min("id"))
        .collect()
    )
