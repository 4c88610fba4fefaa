"""Silver columns: types, calendar fields, minute durations, airport flag and the gap-free key."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farebox.operators.curate import (
    CLEAN_COLUMNS,
    airport_flag,
    calendar_fields,
    clean_trips,
    conform_types,
    stage_trips,
    trip_duration,
)
from farebox.operators.keys import sequence_numbers
from trip_rows import trip, trips


@pytest.mark.parametrize(
    "start, end, minutes",
    [
        (datetime(2024, 1, 1, 10, 0, 50), datetime(2024, 1, 1, 10, 1, 10), 1),
        (datetime(2024, 1, 1, 10, 0, 5), datetime(2024, 1, 1, 10, 0, 55), 0),
        (datetime(2024, 1, 1, 10, 0, 0), datetime(2024, 1, 1, 16, 0, 59), 360),
        (datetime(2024, 1, 1, 10, 0, 59), datetime(2024, 1, 1, 16, 1, 0), 361),
        (datetime(2024, 1, 1, 10, 5, 0), datetime(2024, 1, 1, 10, 2, 30), -3),
        (datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1, 0, 0, 1), 1),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1, 0, 0, 0, 500000), 1),
        (datetime(1969, 12, 31, 23, 58, 30), datetime(1969, 12, 31, 23, 59, 29), 1),
    ],
)
def test_minute_boundaries(spark, start, end, minutes):
    out = trip_duration(trips(spark, [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end)]))
    assert out.first()["duration_minutes"] == minutes


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_fields_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = trips(
            spark,
            [trip(tpep_pickup_datetime=datetime(2024, 3, 10, 1, 50), tpep_dropoff_datetime=datetime(2024, 3, 10, 2, 10))],
        )
        assert trip_duration(raw).first()["duration_minutes"] == 20
        cal = calendar_fields(raw).first()
        assert (cal["pickup_date"], cal["pickup_hour"], cal["pickup_day_name"]) == (date(2024, 3, 10), 1, "Sunday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_fields_skip_missing_pickup_and_name_every_day(spark):
    rows = [trip(tpep_pickup_datetime=datetime(2024, 1, d, 23, 59, 59)) for d in range(1, 8)]
    rows.append(trip(tpep_pickup_datetime=None))
    out = calendar_fields(trips(spark, rows)).orderBy("pickup_at").collect()
    assert [r["pickup_day_name"] for r in out] == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday",
    ]
    assert all(r["pickup_hour"] == 23 for r in out)


def test_conform_types_rounds_half_to_even_and_drops_other_columns(spark):
    raw = trips(spark, [trip()]).withColumn("passenger_count", F.lit(2.5)).withColumn("PULocationID", F.lit(2.7))
    out = conform_types(raw)
    assert out.columns == [
        "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "pickup_location_id",
        "dropoff_location_id", "payment_type", "fare_amount", "tip_amount", "tolls_amount",
        "total_amount", "rate_code_id",
    ]
    row = out.first()
    assert (row["passenger_count"], row["pickup_location_id"]) == (2, 3)
    assert dict(out.dtypes)["pickup_at"] == "timestamp_ntz"


def test_conform_types_fails_outside_int_range(spark):
    raw = trips(spark, [trip(PULocationID=2**40)])
    with pytest.raises(Exception):
        conform_types(raw).collect()


def test_airport_flag_never_null(spark):
    rows = [
        trip(RatecodeID=None, PULocationID=161, DOLocationID=236),
        trip(RatecodeID=2),
        trip(DOLocationID=138),
        trip(PULocationID=132),
        trip(RatecodeID=None, PULocationID=None, DOLocationID=None),
    ]
    flags = [r["is_airport_trip"] for r in airport_flag(trips(spark, rows)).collect()]
    assert flags == [0, 1, 1, 1, 0]


def test_clean_trips_columns_types_and_keys(spark):
    rows = [trip(tpep_pickup_datetime=datetime(2024, 1, 1, 10, m), tpep_dropoff_datetime=datetime(2024, 1, 1, 11, m)) for m in range(30)]
    rows += [trip(), trip()]  # an exact duplicate pair
    rows += [trip(trip_distance=None)]
    clean = clean_trips(trips(spark, rows, partitions=4))
    assert clean.columns == CLEAN_COLUMNS
    types = dict(clean.dtypes)
    assert types["trip_sk"] == "bigint" and types["pickup_hour"] == "bigint" and types["is_airport_trip"] == "int"
    out = clean.orderBy("trip_sk").collect()
    assert [r["trip_sk"] for r in out] == list(range(1, 33))
    keyed = [(r["pickup_at"], r["pickup_location_id"], r["dropoff_location_id"]) for r in out]
    assert keyed == sorted(keyed)
    assert stage_trips(clean).columns == CLEAN_COLUMNS


def test_duplicates_get_consecutive_keys(spark):
    rows = [trip(tpep_pickup_datetime=datetime(2024, 1, 1, 9, 0)), trip(), trip(), trip(tpep_pickup_datetime=datetime(2024, 1, 1, 11, 0), tpep_dropoff_datetime=datetime(2024, 1, 1, 11, 5))]
    out = clean_trips(trips(spark, rows, partitions=3)).orderBy("trip_sk").collect()
    assert [r["pickup_at"].hour for r in out] == [9, 10, 10, 11]


def test_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"), F.col("id").alias("payload")
    )
    one = sequence_numbers(base.coalesce(1), ["a", "b", "payload"], "k").select("payload", "k")
    many = sequence_numbers(base.repartition(7), ["a", "b", "payload"], "k").select("payload", "k")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_hot_sort_key_is_split_and_numbered_gap_free(spark):
    # Every row shares one sort key: the tie-breaker still spreads them over partitions.
    # Adaptive coalescing would merge this small shuffle back into one partition, so it
    # is switched off while the split is observed.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        base = spark.range(0, 20000).select(F.lit(1).alias("k"), F.col("id")).repartition(8)
        numbered = sequence_numbers(base, ["k"], "n")
        stats = numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count("*")).first()
        assert tuple(stats) == (1, 20000, 20000, 20000)
        sizes = numbered.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
        assert len(sizes) > 1
        assert max(r["count"] for r in sizes) < 20000 // 2
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_keys_over_empty_input(spark):
    empty = trips(spark, [])
    assert clean_trips(empty).count() == 0


def test_int_cast_fails_even_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            conform_types(trips(spark, [trip(PULocationID=2**40)])).collect()
        nan = trips(spark, [trip()]).withColumn("passenger_count", F.lit(float("nan")))
        with pytest.raises(Exception):
            conform_types(nan).collect()
        assert conform_types(trips(spark, [trip(PULocationID=None)])).first()["pickup_location_id"] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_keys_are_reproducible_for_tied_trips(spark):
    tied = [trip(fare_amount=float(f), total_amount=float(f) + 5) for f in (9, 3, 7, 5, 1)]
    first = {r["fare_amount"]: r["trip_sk"] for r in clean_trips(trips(spark, tied, partitions=3)).collect()}
    again = {r["fare_amount"]: r["trip_sk"] for r in clean_trips(trips(spark, list(reversed(tied)), partitions=2)).collect()}
    assert first == again == {1.0: 1, 3.0: 2, 5.0: 3, 7.0: 4, 9.0: 5}
