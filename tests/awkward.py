"""Generate a synthetic dataset with a high proportion of edge cases.

Values are sampled from short lists of boundary values, rounding midpoints and non-finite numbers.
Timestamps cluster around midnights, month ends and a DST transition, so duplicate keys and ranking
ties are frequent. The malformed strings are also synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from meterbook import schemas
from tests.rows import make_arrow_table, at, ingested_row, source_row

PAYMENT_LABELS = {
    1: "Cash",
    2: "Credit card",
    3: "cash",
    4: ' a, "b" é ',
    5: "",
    6: "Credit card",
}

_BOUNDARY_TIMES = (
    "01-01 00:00:00",
    "01-31 23:59:55",
    "03-09 01:59:50",
    "03-10 01:59:57",
    "11-03 01:30:00",
    "12-31 23:59:58",
)
_LOAD_TIMESTAMPS = (
    "2024-03-10 02:30:00",
    "2024-09-30 23:59:59",
    "2024-10-01 00:00:00",
    "2025-01-05 05:00:00",
)
_DURATIONS_SECONDS = (-60, 0, 2, 59, 600, 600, 603, 606, 900, 900, 3600, 10800, 10860)
_EDGE_CASE_NUMBERS = (None, nan, inf, -inf, -1.0, -0.0)
_NUMERIC_STRINGS = (
    "2",
    "2.0",
    " 2 ",
    "+2.00",
    "2e0",
    ".5",
    "3.",
    "1.005",
    "0",
    "24",
    "7",
    "12.5",
)
_INVALID_NUMERIC_STRINGS = (
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1,50",
    "2d",
    "0x10",
    "1_0",
    "２",
    "2\n",
    "\t2",
    "9" * 400 + "x",
)
_TIMESTAMP_SUFFIXES = (
    "",
    "",
    "Z",
    "+05:30",
    "-05:00",
    "-00:30",
    ".1234567",
    ".5Z",
    "  ",
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-01-15",
    "2025-01-15 24:00:00",
    "2025-01-15 10:00:00 UTC",
)
_TEXT_COLUMNS = (
    *(
        "vendorid",
        "vendor_id",
        *schemas.TIME_COLUMNS["yellow"],
        "pu_location_id",
        "do_location_id",
    ),
    *(
        "passenger_count",
        "trip_distance",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "file_month",
    ),
)


class _RandomValueGenerator(random.Random):
    def mostly(self, common: tuple, rare: tuple = _EDGE_CASE_NUMBERS):
        return self.choice(rare if self.random() < 0.04 else common)

    def moment(self, year: int) -> datetime:
        if self.random() < 0.6:
            return at(f"{year}-{self.choice(_BOUNDARY_TIMES)}") + timedelta(
                seconds=self.choice((-3, 0, 0, 4, 8, 1800))
            )
        return at(f"{year}-08-01 12:00:00") + timedelta(
            days=int(self.triangular(0, 150))
        )

    def charges(self) -> dict:
        return {
            "fare_amount": self.mostly(
                (0.0, 1.005, 10.0, 10.0, 10.004, 10.125, 12.0),
                (*_EDGE_CASE_NUMBERS, 24.0, 90.0),
            ),
            "tip_amount": self.mostly((0.0, 2.0, 2.675, 9.0)),
            "tolls_amount": self.mostly((0.0, 5.85)),
            "total_amount": self.mostly((24.0, 24.0, 24.004, 12.0, 99.995)),
        }


def _generate_history_row(rng: _RandomValueGenerator) -> dict:
    return ingested_row(
        rng.moment(2024),
        rng.choice(_DURATIONS_SECONDS),
        trip_id=rng.choice((1, 2, 2, rng.randrange(10**15))),
        taxi_type=rng.mostly(
            ("yellow", "yellow", " Yellow ", "green"),
            (None, "", "\tyellow", "GREEN", "grün"),
        ),
        pickup_location_id=rng.mostly((1, 1, 2, 3), (0, 4, 2**40)),
        dropoff_location_id=rng.mostly((2, 2, 3, 5), (0, 1)),
        passenger_count=rng.mostly((1, 1, 4, 6), (None, -1, 0, 7, 9, 2**40)),
        trip_distance_miles=rng.mostly(
            (0.004, 1.0, 3.0, 3.0, 3.005, 11.666, 17.5, 70.0, 80.0, 80.001)
        ),
        payment_type_id=rng.choice((0, 1, 2, 2, 3, 4, 5, 6, 99)),
        source_month=rng.mostly(("2024-01",), ("2024-02",)),
        source_url=rng.choice(("a.parquet", "B.parquet", "é.parquet")),
        loaded_at=rng.choice(_LOAD_TIMESTAMPS),
        **rng.charges(),
    )


def _generate_source_row(rng: _RandomValueGenerator, taxi_type: str) -> dict:
    pickup = rng.moment(2025) + timedelta(seconds=rng.mostly((0,), (0.25, 0.999999)))
    row = source_row(
        pickup,
        rng.mostly(_DURATIONS_SECONDS, (0.5,)),
        taxi_type,
        pu_location_id=rng.mostly((1, 2), (None, 0)),
        do_location_id=rng.mostly((2,), (None,)),
        passenger_count=rng.mostly(
            (1, 6),
            (None, 0, 7) if taxi_type == "green" else (*_EDGE_CASE_NUMBERS, 0.5, 6.5),
        ),
        trip_distance=rng.mostly((0.0, 1.0, 2.0, 3.005, 10.0, 20.0, 81.0)),
        payment_type=rng.mostly((1, 2, 6), (None, 99)),
        surcharge_amount=rng.mostly((0.0, 12.0, 12.02, 12.03)),
        rate_code=rng.mostly((1, 2, 3), (None, 4)),
        file_month=rng.mostly(
            (str(pickup)[:7],), ("2025-01", "2025-04", "2025-06", "2026-01")
        ),
        **rng.charges(),
    )
    row[schemas.TRIP_FILE_SCHEMAS[taxi_type].names[0]] = rng.mostly(
        (1, 2), (None, 0, -1)
    )
    if rng.random() < 0.05:
        row["total_amount"] = -rng.choice((24.0, 99.995, 0.004))
    if rng.random() < 0.02:
        row[rng.choice(schemas.TIME_COLUMNS[taxi_type])] = None
    return row


def _generate_text_row(rng: _RandomValueGenerator) -> dict:
    pickup = rng.moment(2025)
    suffix = rng.choice(_TIMESTAMP_SUFFIXES)
    timestamps = (pickup, pickup + timedelta(seconds=rng.choice(_DURATIONS_SECONDS)))
    row = {
        name: rng.mostly(_NUMERIC_STRINGS, _INVALID_NUMERIC_STRINGS)
        for name in _TEXT_COLUMNS
    }
    for name, timestamp in zip(schemas.TIME_COLUMNS["yellow"], timestamps):
        row[name] = rng.mostly(
            (timestamp.isoformat(rng.choice(" T")) + suffix,), _INVALID_TIMESTAMPS
        )
    return row | {"file_month": str(pickup)[:7]}


def _generate_request(rng: _RandomValueGenerator, request_id: int) -> dict:
    start_dates = (
        "2024-12-31",
        " 2025-01-31\n",
        "2025-03-10T23:30:00-05:00",
        "2025-10-01",
    )
    end_dates = ("2025-01-31", "2025-03-10 00:00", "2025-12-31T23:59:59Z", "2026-01-01")
    invalid_dates = (None, "", "2025-02-29", "2025-1-5", "2025-03-01x", "yesterday")
    taxi_type_choices = (
        None,
        [],
        ["green"],
        ["\tYellow ", "yellow", "GREEN"],
        [None, "blue"],
        ["yellow", "green"],
    )
    return {
        "request_id": request_id,
        "requested_at": at("2026-03-08 02:30:00") + timedelta(days=rng.randrange(4)),
        "start_date": rng.choice(start_dates * 5 + invalid_dates),
        "end_date": rng.choice(end_dates * 5 + invalid_dates),
        "taxi_types": rng.choice(taxi_type_choices),
        "full_refresh": rng.choice((None, False, False, False, False, False, True)),
    }


def write_edge_case_dataset(
    output_dir: Path, seed: int = 0, num_rows: int = 4000
) -> str:
    """Write the dataset's six tables to ``output_dir`` and return its path."""
    rng = _RandomValueGenerator(seed)
    lookup_rows = (
        {"payment_type_id": code, "payment_type_name": label}
        for code, label in PAYMENT_LABELS.items()
    )
    string_schema = schemas.schema(**dict.fromkeys(_TEXT_COLUMNS, schemas.STRING))
    tables = {
        "trip_history": make_arrow_table(
            (_generate_history_row(rng) for _ in range(num_rows)), schemas.INGESTED
        ),
        "payment_lookup": make_arrow_table(lookup_rows, schemas.PAYMENT_LOOKUP),
        "run_requests": make_arrow_table(
            (_generate_request(rng, request_id) for request_id in range(60)),
            schemas.RUN_REQUESTS,
        ),
        "text_trips": make_arrow_table(
            (_generate_text_row(rng) for _ in range(num_rows)), string_schema
        ),
    }
    for taxi_type, file_schema in schemas.TRIP_FILE_SCHEMAS.items():
        table_schema = schemas.schema(file_schema, file_month=schemas.STRING)
        tables[f"{taxi_type}_trips"] = make_arrow_table(
            (_generate_source_row(rng, taxi_type) for _ in range(num_rows)),
            table_schema,
        )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
