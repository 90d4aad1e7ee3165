"""Reference implementation of ingestion, cleaning and reporting in DuckDB SQL.

Each package has such a module, which the tests use to verify the Spark jobs. The queries read a data
directory's tables by name and favour clarity over scalability. The functions here wrap one query in
another, so they can be composed into other reference queries.
"""

from __future__ import annotations

TRIP_KEY = "taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_cents"
DEDUP_ORDER = (
    "(trip_id, passenger_count, miles, payment_type_id, fare, tip, total) DESC"
)
TRIP_MONTH = "strftime(pickup_datetime, '%Y-%m') AS trip_month"
KNOWN_ROUTE = "0 NOT IN (pickup_location_id, dropoff_location_id)"
EARLIER_LOADS = "SELECT * FROM trip_history WHERE loaded_at < '2024-10-01 00:00:00'"


def to_cents(expr: str) -> str:
    """Return SQL that converts a double to integer cents, rounding half away from zero."""
    return f"round(({expr}) * 100)::BIGINT"


def rounded(expr: str) -> str:
    """Return SQL that rounds a double to two decimal places."""
    return f"({to_cents(expr)} / 100)"


def exact_sum(expr: str, condition: str = "true") -> str:
    """Return SQL for the exact sum of two-decimal values, or 0 if there are none."""
    return f"(coalesce(sum({to_cents(expr)}) FILTER ({condition}), 0)::BIGINT / 100)"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def _select_deliveries(fleet: str, vendor_col: str, prefix: str) -> str:
    amount_cols = (
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "surcharge_amount",
    )
    return f"""
    SELECT '{fleet}' AS taxi_type, {prefix}_pickup_datetime AS pickup_datetime,
        {prefix}_dropoff_datetime AS dropoff_datetime, {vendor_col} AS vendor_id,
        pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id,
        {finite("passenger_count::DOUBLE")} AS passenger_count,
        {finite("trip_distance")} AS trip_distance_miles, payment_type AS payment_type_id,
        {", ".join(f"{finite(name)} AS {name}" for name in amount_cols)}, file_month AS source_month
    FROM {fleet}_trips
    """


DELIVERIES = f"{_select_deliveries('yellow', 'vendorid', 'tpep')} UNION ALL {_select_deliveries('green', 'vendor_id', 'lpep')}"

VALID = """coalesce(
    pickup_datetime < dropoff_datetime AND 0 < vendor_id AND 0 < passenger_count
    AND 0 <= ALL ([trip_distance_miles, fare_amount, tip_amount, tolls_amount, total_amount]), false)"""


def select_loadable_rows(
    start: str = "2025-01-01", end: str = "2025-12-31", rows: str = DELIVERIES
) -> str:
    """Build a query for the valid source rows within the date window."""
    return f"""
    SELECT * FROM ({rows})
    WHERE {VALID} AND source_month BETWEEN '{start[:7]}' AND '{end[:7]}'
        AND pickup_datetime::DATE BETWEEN DATE '{start}' AND DATE '{end}'
    """


def ingested(rows: str) -> str:
    """Build a query that converts loadable rows to the ingested schema.

    The source URL and load timestamp are omitted because they vary between runs.
    """
    return f"""
    SELECT ('0x' || md5(concat_ws('|', taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
        pickup_location_id, dropoff_location_id, {to_cents("fare_amount")}, {to_cents("total_amount")}
        ))[:15])::BIGINT % 9000000000000000 AS trip_id, *
    FROM (
        SELECT taxi_type, trunc(vendor_id)::BIGINT AS vendor_id,
            strftime(COLUMNS('^(pickup|dropoff)_datetime$'), '%Y-%m-%d %H:%M:%S') AS '\\0',
            coalesce(trunc(COLUMNS('_location_id$|passenger_count')), 0)::BIGINT,
            trip_distance_miles, coalesce(trunc(payment_type_id), 0)::BIGINT AS payment_type_id,
            fare_amount, tip_amount, tolls_amount, total_amount, source_month
        FROM ({rows}))
    """


def select_typed_rows(
    history: str = "FROM trip_history", max_passengers: int = 6, max_miles: int = 80
) -> str:
    """Build a query for typed ingested rows with their trip key and a ``plausible`` flag."""
    return f"""
    SELECT *, coalesce(
        list_contains(['yellow', 'green'], taxi_type) AND pickup_datetime < dropoff_datetime
        AND 1 <= passenger_count AND passenger_count <= {max_passengers} AND 0 < miles AND miles <= {max_miles}
        AND 0 <= ALL ([fare, tip, tolls]) AND fare <= total, false) AS plausible
    FROM (
        SELECT lower(trim(taxi_type, ' ')) AS taxi_type, COLUMNS('_datetime$')::TIMESTAMP,
            COLUMNS('_id$|^passenger_count$|^source_|^loaded_at$'), {finite("trip_distance_miles")} AS miles,
            {finite("fare_amount")} AS fare, {finite("tip_amount")} AS tip, {finite("tolls_amount")} AS tolls,
            {finite("total_amount")} AS total, if(total >= 0, {to_cents("total")}, NULL) AS total_cents
        FROM ({history}))
    """


def copies(
    history: str = "FROM trip_history",
    max_passengers: int = 6,
    max_miles: int = 80,
    max_minutes: int = 180,
    max_mph: int = 70,
) -> str:
    """Build a query for plausible rows and their derived columns, before deduplication.

    ``sound`` flags rows within the duration and speed limits; ``place`` ranks rows per trip key.
    """
    return f"""
    SELECT *, pickup_datetime::DATE AS trip_date, {rounded("miles")} AS trip_distance_miles,
        {rounded("fare")} AS fare_amount, {rounded("tip")} AS tip_amount, {rounded("total")} AS total_amount,
        (epoch(date_trunc('minute', dropoff_datetime) - date_trunc('minute', pickup_datetime)) / 60)::BIGINT
            AS trip_duration_minutes,
        if(trip_duration_minutes > 0, trip_distance_miles / (trip_duration_minutes / 60), NULL) AS speed,
        {rounded("speed")} AS avg_speed_mph,
        if(fare_amount > 0, {rounded("100 * tip_amount / fare_amount")}, 0) AS tip_rate_pct,
        1 <= trip_duration_minutes AND trip_duration_minutes <= {max_minutes} AS sound_duration,
        sound_duration AND speed <= {max_mph} AS sound,
        row_number() OVER (PARTITION BY {TRIP_KEY} ORDER BY {DEDUP_ORDER}) AS place
    FROM ({select_typed_rows(history, max_passengers, max_miles)}) WHERE plausible
    """


def trips(history: str = "FROM trip_history", *limits: int) -> str:
    """Build a query for deduplicated, outlier-free trips, keeping all intermediate columns."""
    return f"SELECT * FROM ({copies(history, *limits)}) WHERE place = 1 AND sound"


def select_labelled_trips(
    history: str = "FROM trip_history", lookup: str = "FROM payment_lookup"
) -> str:
    """Build a query that left-joins clean trips to the payment lookup."""
    return (
        f"SELECT * FROM ({trips(history)}) LEFT JOIN ({lookup}) USING (payment_type_id)"
    )


_IS_CARD_PAYMENT = "payment_type_name = 'Credit card'"
_MINUTES = "sum(trip_duration_minutes)::BIGINT"

AVERAGE_MINUTES = f"{rounded(f'{_MINUTES} / count(*)')} AS avg_trip_duration_minutes"
AVERAGE_SPEED = f"{rounded(exact_sum('trip_distance_miles') + f' / {_MINUTES} * 60')} AS avg_speed_mph"
REVENUE = f"{exact_sum('total_amount')} AS total_revenue_amount"

METRICS = f"""
    count(*) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers,
    {exact_sum("trip_distance_miles")} AS total_distance_miles, {AVERAGE_MINUTES}, {AVERAGE_SPEED},
    {exact_sum("fare_amount")} AS gross_fare_amount, {exact_sum("tip_amount")} AS total_tip_amount,
    if({exact_sum("fare_amount", _IS_CARD_PAYMENT)} > 0,
        {rounded("100 * " + exact_sum("tip_amount", _IS_CARD_PAYMENT) + " / " + exact_sum("fare_amount", _IS_CARD_PAYMENT))},
        0) AS tip_rate_pct_card,
    {REVENUE}, {count_if("payment_type_name = 'Cash'")} AS cash_trip_count, {count_if(_IS_CARD_PAYMENT)} AS card_trip_count,
    {rounded(f"100 * {count_if(_IS_CARD_PAYMENT)} / count(*)")} AS card_trip_share_pct
"""


def report(
    history: str = "FROM trip_history", lookup: str = "FROM payment_lookup"
) -> str:
    """Build a query that computes the daily report from ingested rows."""
    return f"SELECT trip_date, taxi_type, {METRICS} FROM ({select_labelled_trips(history, lookup)}) GROUP BY ALL ORDER BY ALL"


INGESTED_DELIVERIES = ingested(select_loadable_rows())
TRIP_CANDIDATES = copies()
TRIPS = trips()
LABELLED_TRIPS = select_labelled_trips()
DAILY_REPORT = report()

CLEAN_TRIPS = f"""
SELECT trip_id, trip_date, taxi_type, pickup_datetime, dropoff_datetime, passenger_count::INT AS passenger_count,
    trip_distance_miles, trip_duration_minutes, avg_speed_mph, payment_type_name, fare_amount, tip_amount,
    total_amount, tip_rate_pct
FROM ({LABELLED_TRIPS})
"""


def parsed_number(expr: str) -> str:
    """Return SQL that parses a string as a finite number, or null if it is invalid."""
    is_numeric = rf"regexp_full_match(trim({expr}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return finite(f"if({is_numeric}, TRY_CAST({expr} AS DOUBLE), NULL)")


def parsed_time(expr: str) -> str:
    """Return SQL that parses a timestamp, converting to UTC if it has an offset, or null if it is invalid."""
    pattern = r"'^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))? *$'"
    local_time, sign, hours, minutes = (
        f"regexp_extract({expr}, {pattern}, {group})" for group in range(1, 5)
    )
    offset = f"coalesce(TRY_CAST({sign} || {hours} AS INT) * 60 + TRY_CAST({sign} || {minutes} AS INT), 0)"
    return f"TRY_CAST({local_time}[:26] AS TIMESTAMP) - to_minutes({offset})"


PARSED_TEXT = f"""
SELECT 'yellow' AS taxi_type, {parsed_time("tpep_pickup_datetime")} AS pickup_datetime,
    {parsed_time("tpep_dropoff_datetime")} AS dropoff_datetime, {parsed_number("vendorid")} AS vendor_id,
    {parsed_number("pu_location_id")} AS pickup_location_id, {parsed_number("do_location_id")} AS dropoff_location_id,
    {parsed_number("passenger_count")} AS passenger_count, {parsed_number("trip_distance")} AS trip_distance_miles,
    {parsed_number("payment_type")} AS payment_type_id, {parsed_number("fare_amount")} AS fare_amount,
    {parsed_number("tip_amount")} AS tip_amount, 0::DOUBLE AS tolls_amount,
    {parsed_number("total_amount")} AS total_amount,
    file_month AS source_month
FROM text_trips
"""
