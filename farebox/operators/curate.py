"""The silver layer: accepted trips, typed, with calendar fields, duration, airport flag and key.

Everything up to the surrogate key is a narrow projection fused with the Parquet scan
and the contract filter. The key (:mod:`farebox.operators.keys`) adds one range
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.casting import to_int
from farebox.functions.clock import calendar_date, clock_hour, minute_boundaries, weekday_name
from farebox.operators.contract import DROPOFF_TS, PICKUP_TS, Rule, accept_trips
from farebox.operators.keys import sequence_numbers
from farebox.workspace import Workspace

# Zones of the two airports, and the rate code of the airport flat fare.
AIRPORT_ZONES = (132, 138)
AIRPORT_RATE_CODE = 2

# The silver table's columns, in order.
CLEAN_COLUMNS = [
    "trip_sk",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    "pickup_day_name",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "rate_code_id",
    "duration_minutes",
    "is_airport_trip",
]

# Order that fixes the surrogate key.
KEY_ORDER = ["pickup_at", "pickup_location_id", "dropoff_location_id"]


def conformed_columns(raw: DataFrame) -> list[Column]:
    """The twelve contracted fields, renamed and cast (see :func:`conform_types`)."""
    return [
        F.col(PICKUP_TS).cast("timestamp_ntz").alias("pickup_at"),
        F.col(DROPOFF_TS).cast("timestamp_ntz").alias("dropoff_at"),
        to_int(raw, "passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        to_int(raw, "PULocationID").alias("pickup_location_id"),
        to_int(raw, "DOLocationID").alias("dropoff_location_id"),
        to_int(raw, "payment_type").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        to_int(raw, "RatecodeID").alias("rate_code_id"),
    ]


def conform_types(raw: DataFrame) -> DataFrame:
    """Select, rename and cast the twelve contracted fields; every other column is dropped.

    Fractional ids and counts round half to even; out-of-range values fail the job.
    """
    return raw.select(*conformed_columns(raw))


def calendar_columns(ts: Column | str) -> list[Column]:
    return [
        calendar_date(ts).alias("pickup_date"),
        clock_hour(ts).alias("pickup_hour"),
        weekday_name(ts).alias("pickup_day_name"),
    ]


def calendar_fields(raw: DataFrame, ts: str = PICKUP_TS) -> DataFrame:
    """Pickup time with its calendar date, hour 0-23 and English weekday name.

    Rows without a pickup time are left out. No time-zone conversion applies.
    """
    return raw.filter(F.col(ts).isNotNull()).select(
        F.col(ts).cast("timestamp_ntz").alias("pickup_at"), *calendar_columns(ts)
    )


def trip_duration(raw: DataFrame, start: str = PICKUP_TS, end: str = DROPOFF_TS) -> DataFrame:
    """Clock-minute boundaries crossed between pickup and dropoff, for rows with both times."""
    return raw.filter(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.col(start).cast("timestamp_ntz").alias("pickup_at"),
        F.col(end).cast("timestamp_ntz").alias("dropoff_at"),
        minute_boundaries(start, end).alias("duration_minutes"),
    )


def airport_flag_column(
    rate_code: Column | str = "RatecodeID",
    pickup_zone: Column | str = "PULocationID",
    dropoff_zone: Column | str = "DOLocationID",
    airport_zones: Sequence[int] = AIRPORT_ZONES,
    airport_rate_code: int = AIRPORT_RATE_CODE,
) -> Column:
    """1 if the rate code is the airport fare or either end is an airport zone, else 0.

    A NULL among the three counts as no match, so the flag is never NULL.
    """
    rc = F.col(rate_code) if isinstance(rate_code, str) else rate_code
    pu = F.col(pickup_zone) if isinstance(pickup_zone, str) else pickup_zone
    do = F.col(dropoff_zone) if isinstance(dropoff_zone, str) else dropoff_zone
    hit = (rc == airport_rate_code) | pu.isin(*airport_zones) | do.isin(*airport_zones)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def airport_flag(raw: DataFrame) -> DataFrame:
    """Zone ids and rate code as int, with ``is_airport_trip``; one row per input row."""
    return raw.select(
        to_int(raw, "PULocationID").alias("pickup_location_id"),
        to_int(raw, "DOLocationID").alias("dropoff_location_id"),
        to_int(raw, "RatecodeID").alias("rate_code_id"),
        airport_flag_column().alias("is_airport_trip"),
    )


def _narrow_accepted(accepted: DataFrame) -> DataFrame:
    """The twelve conformed fields plus the airport flag, which tests raw values."""
    return accepted.select(*conformed_columns(accepted), airport_flag_column().alias("is_airport_trip"))


def _with_derived(narrow: DataFrame) -> DataFrame:
    """Silver columns from the conformed fields: calendar fields and the minute duration."""
    keyed = ["trip_sk"] if "trip_sk" in narrow.columns else []
    return narrow.select(
        *keyed,
        "pickup_at",
        "dropoff_at",
        *calendar_columns("pickup_at"),
        *CLEAN_COLUMNS[6:16],
        minute_boundaries("pickup_at", "dropoff_at").alias("duration_minutes"),
        "is_airport_trip",
    )


def typed_trips(accepted: DataFrame) -> DataFrame:
    """Accepted raw rows as the seventeen typed silver columns (everything but the key)."""
    return _with_derived(_narrow_accepted(accepted))


def trip_keys(accepted_typed: DataFrame, work: Workspace | None = None) -> DataFrame:
    """``accepted_typed`` plus ``trip_sk``: 1..N in (pickup_at, pickup id, dropoff id) order.

    Trips tied on those three are ordered by their other columns, so a rerun on the same
    input gives every distinguishable trip the same key; only exact copies of a row may
    swap keys, which cannot be told apart.
    """
    rest = [c for c in accepted_typed.columns if c not in KEY_ORDER]
    return sequence_numbers(accepted_typed, [*KEY_ORDER, *rest], "trip_sk", work)


def clean_trips(raw: DataFrame, rules: list[Rule] | None = None, work: Workspace | None = None) -> DataFrame:
    """The silver table: accepted rows, typed, keyed; the eighteen ``CLEAN_COLUMNS``.

    No row is removed as a duplicate; duration is 0..360 (0 for a trip inside one clock
    minute). Only the conformed fields cross the key's range shuffle; calendar fields
    and the duration are derived from them afterwards, which keeps the shuffled and
    staged rows about a quarter smaller.
    """
    narrow = _narrow_accepted(accept_trips(raw, rules))
    return _with_derived(trip_keys(narrow, work)).select(*CLEAN_COLUMNS)


def stage_trips(clean: DataFrame) -> DataFrame:
    """The clean table's eighteen columns pinned by name and order."""
    return clean.select(*CLEAN_COLUMNS)
