"""Releases that switch as a whole, and trip keys that last."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.contract import accept_trips
from farebox.plans import jobs
from farebox.plans.layers import Layout
from farebox.plans.releases import Releases
from farebox.plans.trip_registry import TripRegistry
from trip_rows import trip, trips, zones


def ride(day: int, minutes: int = 9, zone: int = 132, **more) -> dict:
    """A made-up trip on a day of January."""
    start = dt.datetime(2024, 1, day, 8, 0, 10)
    values = {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes, seconds=5)}
    return trip(**values, PULocationID=zone, DOLocationID=138, trip_distance=2.0, fare_amount=8.0, total_amount=9.5, **more)


def test_releases_switch_together_and_back(spark, scratch_dir):
    names = Layout(silver="live_silver", gold="live_gold")
    releases = Releases(spark, f"{scratch_dir}/it's all", names, notice=1.0)
    lookup = zones(spark, [(132, "Q", "Air", "Airports"), (138, "Q", "Other", "Airports"), (7, "Q", None, None)])
    assert releases.live() is None and releases.numbers() == []
    first = trips(spark, [ride(1), ride(2), ride(3, minutes=0), ride(3, zone=7), ride(3, zone=999)])
    assert {r.status for r in releases.publish(first, lookup).collect()} == {"PASS"}
    reasons = {r.rejection_reason for r in spark.table(names.rejected).collect()}
    assert reasons == {"duration_under_1_minute", "unnamed_pickup_zone"}

    def seen() -> tuple[int, ...]:
        return tuple(spark.table(name).count() for name in names.tables)

    assert seen() == (3, 2, 2, 1, 2, 1)
    second = first.withColumns({"fee": F.lit(0.5)}).unionByName(trips(spark, [ride(4), ride(4, zone=7)]), allowMissingColumns=True)
    built = releases.build(second, lookup)
    assert seen() == (3, 2, 2, 1, 2, 1)  # a build that stops here leaves the live release whole
    releases.make_live(built)
    assert seen() == (4, 3, 3, 1, 3, 1) and "fee" in spark.table(names.rejected).columns
    assert releases.table(names.clean, 1).count() == 2
    assert {r.status for r in releases.publish(second.where("false"), lookup).collect()} == {"PASS", "FAIL"}
    assert releases.live() == 2
    assert {(r.release, r.is_live) for r in releases.contents().collect()} == {(1, False), (2, True), (3, False)}
    releases.make_live(1)
    assert seen() == (3, 2, 2, 1, 2, 1)
    with pytest.raises(ValueError):
        releases.make_live(9)


def test_the_release_job_passes_its_gates(spark, sf_small):
    found = jobs.versioned_release(spark, sf_small).collect()
    live = {r.table_name: r.rows for r in found if r.is_live}
    assert {r.release for r in found} == {1, 2} and {r.release for r in found if r.is_live} == {2}
    raw = jobs.all_yellow(spark, sf_small)
    assert live["silver.yellow_trips_clean"] + live["silver.yellow_trips_rejected"] == raw.count()
    assert spark.table("silver.yellow_trips_clean").count() == live["silver.yellow_trips_clean"]
    jobs.hourly_demand(spark, sf_small)  # a plain table takes the name again
    assert spark.catalog.getTable("gold.mart_hourly_demand").tableType != "VIEW"


def test_trips_keep_their_keys(spark, scratch_dir):
    registry = TripRegistry(spark, scratch_dir)

    def keys() -> dict:
        found = {}
        for r in registry.keys().orderBy("trip_key").collect():
            found.setdefault((r.month, r.pickup_at.day, r.pickup_location_id), []).append(r.trip_key)
        return found

    january = [ride(5), ride(3), ride(3), ride(4, tip_amount=None), ride(9, minutes=-3)]
    registry.take(trips(spark, january), 2024, 1)
    assert keys() == {(1, 3, 132): [1, 2], (1, 4, 132): [3], (1, 5, 132): [4]}
    registry.take(trips(spark, [ride(1), ride(8)]), 2024, 2)  # a late trip, picked up before all others
    assert keys() == {(1, 3, 132): [1, 2], (1, 4, 132): [3], (1, 5, 132): [4], (2, 1, 132): [5], (2, 8, 132): [6]}
    # The delivery arrives again: one copy more, one trip gone, one changed, one new.
    registry.take(trips(spark, [ride(3), ride(3), ride(3), ride(4, tip_amount=0.0), ride(6)]), 2024, 1)
    again = keys()
    assert again.pop((1, 3, 132)) == [1, 2, 7]
    assert again == {(1, 4, 132): [8], (1, 6, 132): [9], (2, 1, 132): [5], (2, 8, 132): [6]}
    registry.take(trips(spark, []), 2024, 1)
    registry.take(trips(spark, [ride(6)]), 2024, 1)
    assert keys() == {(1, 6, 132): [10], (2, 1, 132): [5], (2, 8, 132): [6]}


def test_every_accepted_trip_of_all_deliveries_gets_one_key(spark, sf_small):
    found = jobs.stable_trip_keys(spark, sf_small)
    total = accept_trips(jobs.all_yellow(spark, sf_small)).count()
    assert tuple(found.agg(F.min("trip_key"), F.max("trip_key"), F.count_distinct("trip_key"), F.count("*")).first()) == (1, total, total, total)
