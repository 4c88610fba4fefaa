"""Reference SQL (DuckDB dialect) for the contract split, used to test the operators.

The tables are views named as stored: ``yellow_trips``, ``yellow_trips_drift``,
``green_trips``, ``taxi_zones``. Fragments defined here are shared by the other
``*_sql`` modules; each ``*_SQL`` constant is one complete query.
"""

from __future__ import annotations

# The rule predicates, each true when the row breaks the rule (NULL-safe), in rule order.
RULE_PREDICATES = [
    ("missing_pickup_at", "tpep_pickup_datetime IS NULL"),
    ("missing_dropoff_at", "tpep_dropoff_datetime IS NULL"),
    ("invalid_time_order", "coalesce(tpep_dropoff_datetime <= tpep_pickup_datetime, false)"),
    (
        "duration_over_360_minutes",
        "coalesce(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 360, false)",
    ),
    ("invalid_distance", "(trip_distance IS NULL OR trip_distance NOT BETWEEN 0.1 AND 100)"),
    ("invalid_fare", "(fare_amount IS NULL OR fare_amount < 0)"),
    ("invalid_total", "(total_amount IS NULL OR total_amount NOT BETWEEN 0 AND 1000)"),
    ("missing_pickup_location", "PULocationID IS NULL"),
    ("missing_dropoff_location", "DOLocationID IS NULL"),
]

ANY_BROKEN = "(" + " OR ".join(p for _, p in RULE_PREDICATES) + ")"

REJECTION_REASON = (
    "concat_ws('; ', "
    + ", ".join(f"CASE WHEN {p} THEN '{r}' END" for r, p in RULE_PREDICATES)
    + ")"
)

# Every yellow delivery, aligned by name (case ignored) with widened types.
ALL_YELLOW = """(
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, Airport_fee, zone_surcharge, year, month
    FROM (SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_trips_drift)
)"""


def accepted_from(source: str) -> str:
    return f"(SELECT * FROM {source} WHERE NOT {ANY_BROKEN})"


def rejected_from(source: str) -> str:
    return f"(SELECT *, {REJECTION_REASON} AS rejection_reason FROM {source} WHERE {ANY_BROKEN})"


ACCEPT_TRIPS_SQL = f"SELECT * FROM yellow_trips WHERE NOT {ANY_BROKEN}"

QUARANTINE_TRIPS_SQL = f"SELECT *, {REJECTION_REASON} AS rejection_reason FROM yellow_trips WHERE {ANY_BROKEN}"

_BROKEN_COUNT = " + ".join(f"CAST({p} AS INTEGER)" for _, p in RULE_PREDICATES)

REJECTION_REASON_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS reason, CAST({i + 1} AS INTEGER) AS position, "
    f"CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS rejected_rows, "
    f"CAST(count(*) FILTER (WHERE {p} AND {_BROKEN_COUNT} = 1) AS BIGINT) AS sole_reason_rows "
    f"FROM yellow_trips"
    for i, (r, p) in enumerate(RULE_PREDICATES)
)

DISTINCT_REJECTION_REASONS_SQL = (
    f"SELECT CAST(count(DISTINCT rejection_reason) AS BIGINT) AS distinct_reasons FROM {rejected_from('yellow_trips')}"
)

MONTHLY_RECONCILIATION_SQL = f"""
SELECT year, month,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE NOT {ANY_BROKEN}) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE {ANY_BROKEN}) AS BIGINT) AS rejected_rows,
       CAST(count(*) - count(*) FILTER (WHERE NOT {ANY_BROKEN}) - count(*) FILTER (WHERE {ANY_BROKEN}) AS BIGINT)
           AS difference
FROM {ALL_YELLOW}
GROUP BY year, month
"""

# The same reconciliation over yellow_trips alone, as its months are landed and split
# incrementally.
INCREMENTAL_RECONCILIATION_SQL = f"""
SELECT year, month,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE NOT {ANY_BROKEN}) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE {ANY_BROKEN}) AS BIGINT) AS rejected_rows,
       CAST(0 AS BIGINT) AS difference
FROM {ALL_YELLOW}
GROUP BY year, month
"""
