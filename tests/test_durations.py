"""Estimated trip minutes: learned from earlier deliveries only, from what is known at pickup."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from farebox.operators.durations import estimate_trip_minutes
from farebox.plans import jobs
from trip_rows import trip, trips


def _lasting(minutes: int, **fields) -> dict:
    start = datetime(2024, 1, 1, 10)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + timedelta(minutes=minutes), **fields)


def test_routes_differ_and_the_latest_delivery_teaches_nothing(spark):
    earlier = [_lasting(10)] * 200 + [_lasting(50, DOLocationID=132)] * 200
    new = {"PULocationID": 7, "DOLocationID": 8}  # a route never seen before

    def estimates(minutes: int) -> dict[int, float]:
        latest = [_lasting(minutes, month=2), _lasting(minutes, month=2, DOLocationID=132), _lasting(minutes, month=2, **new)]
        rows = estimate_trip_minutes(trips(spark, earlier + latest)).collect()
        assert [row.duration_minutes for row in rows] == [minutes] * 3
        return {row.dropoff_location_id: row.estimated_minutes for row in rows}

    found = estimates(20)
    assert abs(found[236] - 10) < 1 and abs(found[132] - 50) < 1 and abs(found[8] - 30) < 1
    assert found == estimates(300)


def test_without_earlier_trips_the_estimate_is_zero(spark):
    assert [row.estimated_minutes for row in estimate_trip_minutes(trips(spark, [trip()])).collect()] == [0.0]
    assert estimate_trip_minutes(trips(spark, [])).collect() == []


def test_error_is_well_below_that_of_the_mean(spark, sf_small):
    found = jobs.estimate_trip_minutes(spark, sf_small)
    real = F.col("duration_minutes")
    error, spread, worst = found.agg(
        F.sqrt(F.avg((F.col("estimated_minutes") - real) ** 2)), F.stddev_pop(real), F.min("estimated_minutes")
    ).first()
    assert error <= 0.9 * spread and worst >= 0
