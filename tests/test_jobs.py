"""Whole jobs over a tiny folder of tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
from calendar import monthrange
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farebox.operators import feed
from farebox.operators.forecast import forecast_hourly_demand
from farebox.plans import jobs
from farebox.sources import landing, tables
from farebox.sources.export import export_csv
from tests.trip_rows import trip, trips, zones


def at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 5, hour, minute)


@pytest.fixture(scope="module")
def folder(spark):
    """Three valid trips, one of them to an airport and one delivered after the schema change, and one rejected."""
    root = tempfile.mkdtemp(prefix="farebox-jobs-")
    common = {"trip_distance": 2.0, "fare_amount": 8.0, "passenger_count": 1, "RatecodeID": 1, "payment_type": 1}
    rows = [
        trip(**common, tpep_pickup_datetime=at(8, 0), tpep_dropoff_datetime=at(8, 10), PULocationID=1, DOLocationID=2, total_amount=10.0, tip_amount=1.0),
        trip(**common, tpep_pickup_datetime=at(8, 30), tpep_dropoff_datetime=at(8, 50), PULocationID=1, DOLocationID=132, total_amount=0.5, tip_amount=5.0),
        trip(**common, tpep_pickup_datetime=at(9, 0), tpep_dropoff_datetime=at(8, 0), PULocationID=1, DOLocationID=2, total_amount=10.0, tip_amount=1.0),
    ]
    later = trip(**common, tpep_pickup_datetime=at(8, 5), tpep_dropoff_datetime=at(8, 6), PULocationID=2, DOLocationID=1, total_amount=20.0, tip_amount=0.0)
    delivered = {"year": F.lit(2024), "month": F.lit(1)}
    trips(spark, rows).withColumns(delivered).write.parquet(f"{root}/yellow_trips.parquet")
    drifted = trips(spark, [later]).withColumns(delivered | {"month": F.lit(2), "zone_surcharge": F.lit(0.75)})
    drifted.withColumn("PULocationID", F.col("PULocationID").cast("int")).write.parquet(f"{root}/yellow_trips_drift.parquet")
    green = trips(spark, [later | {"PULocationID": 1, "total_amount": 4.5}, later | {"trip_distance": 0.0}]).withColumns(delivered)
    names = {"tpep_pickup_datetime": "lpep_pickup_datetime", "tpep_dropoff_datetime": "lpep_dropoff_datetime"}
    green.withColumnsRenamed(names).write.parquet(f"{root}/green_trips.parquet")
    zones(spark, [(1, " Outer ", "North ", "z"), (2, "B", None, None), (132, "Q", "Air", "Airports")]).write.parquet(f"{root}/taxi_zones.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_marts_and_gates_by_hand(spark, folder):
    day, friday = dt.date(2024, 1, 5), "Friday"
    assert rows(jobs.hourly_demand(spark, folder)) == [(day, 8, friday, 2, 2, 15.0, 2.0, 10.5)]
    assert rows(jobs.hourly_demand_enriched(spark, folder)) == [(day, 8, friday, 2, 2, 15.0, 2.0, 10.5)]
    assert rows(jobs.zone_revenue(spark, folder)) == [(" Outer ", "North ", 2, 10.5, 6.0, 2.0, 5.25)]
    assert rows(jobs.zone_revenue_enriched(spark, folder)) == [(" Outer ", "North ", 2, 10.5, 6.0, 2.0, 5.25)]
    assert rows(jobs.airport_daily(spark, folder)) == [(day, 1, 0.5, 10.0, 20.0)]
    assert rows(jobs.airport_by_zone(spark, folder)) == [(day, " Outer ", "North ", 1, 0.5, 10.0, 20.0)]
    assert rows(jobs.trip_key_unique(spark, folder)) == [(0,)]
    assert {r.status for r in jobs.run_quality_gates(spark, folder).collect()} == {"PASS"}


def test_layers_hold_every_delivery_and_can_be_rebuilt(spark, folder):
    for _ in range(2):
        summary = jobs.build_layers(spark, folder).first()
        assert tuple(summary)[:7] == (4, 3, 1, 2, 1, 30.5, 75.0)
    assert spark.table("bronze.yellow_trips").count() == 4
    assert spark.table("bronze.yellow_trips").where("zone_surcharge = 0.75").count() == 1
    assert spark.table("bronze.taxi_zones").count() == 3
    assert rows(jobs.incremental_reconciliation(spark, folder)) == [(2024, 1, 3, 2, 1, 0), (2024, 2, 1, 1, 0, 0)]


def test_flows_between_zones_know_the_way_back(spark, folder):
    outer, unknown = (" Outer ", "North "), ("B", "Unknown")
    assert rows(jobs.zone_flows(spark, folder)) == [
        (*outer, *unknown, 1, 1, 50.0, 10.0, 10.0),
        (*outer, "Q", "Air", 1, 0, 50.0, 20.0, 0.5),
        (*unknown, *outer, 1, 1, 100.0, 1.0, 20.0),
    ]


def test_both_cab_types_pass_one_contract(spark, folder):
    assert rows(jobs.fleet_comparison(spark, folder)) == [
        (" Outer ", "North ", 2, 1, 10.5, 4.5, 33.33),
        ("B", "Unknown", 1, 0, 20.0, 0.0, 0.0),
    ]
    rejected = spark.table("silver.cab_trips_rejected").select("cab_type", "rejection_reason")
    assert rows(rejected) == [("green", "invalid_distance"), ("yellow", "invalid_time_order")]


def test_a_release_is_compared_figure_by_figure(spark, folder):
    found = {(r.mart, r.measure): (r.change, r.old_value, r.new_value) for r in jobs.release_diff(spark, folder).collect()}
    assert found == {
        ("mart_hourly_demand", "trips"): ("restated", 2.0, 3.0),
        ("mart_hourly_demand", "passengers"): ("restated", 2.0, 3.0),
        ("mart_hourly_demand", "avg_duration_minutes"): ("restated", 15.0, 10.33),
        ("mart_hourly_demand", "gross_revenue"): ("restated", 10.5, 30.5),
        ("mart_zone_revenue", "trips"): ("added", None, 1.0),
        ("mart_zone_revenue", "gross_revenue"): ("added", None, 20.0),
        ("mart_zone_revenue", "tips"): ("added", None, 0.0),
        ("mart_zone_revenue", "avg_trip_distance"): ("added", None, 2.0),
        ("mart_zone_revenue", "avg_ticket"): ("added", None, 20.0),
    }


def test_profile_shows_how_a_schema_changed(spark):
    first = spark.createDataFrame(
        [(0.0, "a", 1, 2024, 1), (-0.0, "A", 1, 2024, 1), (float("nan"), None, 1, 2024, 1)],
        "Fee double, text string, gone int, year int, month int",
    )
    second = spark.createDataFrame([(None, "a", 7, 2024, 2)], "fee bigint, text string, extra int, year int, month int")
    assert rows(feed.delivery_profile([first, second]).drop("year")) == [
        (1, "Fee", "double", 3, 0, 2, "first"),
        (1, "gone", "int", 3, 0, 1, "first"),
        (1, "text", "string", 3, 1, 2, "first"),
        (2, "Fee", "bigint", 1, 1, 0, "retyped"),
        (2, "extra", "int", 1, 0, 1, "added"),
        (2, "gone", None, 1, 1, 0, "dropped"),
        (2, "text", "string", 1, 0, 1, "same"),
    ]


def test_forecast_beats_a_constant_and_ignores_the_month_it_forecasts(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = jobs.forecast_hourly_demand(spark, data_dir).collect()
    raw = jobs.yellow(spark, data_dir)
    last = raw.agg(F.max(F.struct("year", "month")).alias("m")).first().m
    assert len(found) == len({(r.pickup_date, r.pickup_hour) for r in found}) == 24 * monthrange(*last)[1]
    constant = sum(r.predicted_trips for r in found) / len(found)
    assert sum((r.trips - r.predicted_trips) ** 2 for r in found) < 0.9 * sum((r.trips - constant) ** 2 for r in found)
    held_out = (F.col("year") == last.year) & (F.col("month") == last.month)
    doubled = forecast_hourly_demand(raw.unionByName(raw.where(held_out))).collect()
    assert {r[:2]: r.predicted_trips for r in doubled} == {r[:2]: r.predicted_trips for r in found}


def test_no_enriched_mart_sorts_or_stores_trips(spark, folder):
    for job in (jobs.airport_by_zone, jobs.hourly_demand_enriched, jobs.zone_revenue_enriched):
        plan = job(spark, folder)._jdf.queryExecution().toString()
        assert "rangepartitioning" not in plan and "farebox-keys" not in plan


def test_every_file_counts_with_its_own_columns(spark, scratch_dir):
    part = f"{scratch_dir}/root/year=2024/month=01"
    spark.createDataFrame([(1, 1.0)], "a int, Fee double").coalesce(1).write.parquet(part)
    spark.createDataFrame([(2, 2.0, "n")], "a bigint, fee double, late string").coalesce(1).write.mode("append").parquet(part)
    Path(part, "x.parquet.part").write_text("unfinished")
    for df in (tables.scan_partitioned(spark, f"{scratch_dir}/root"), tables.scan_evolving(spark, [f"{scratch_dir}/root"])):
        assert sorted(df.columns, key=str.lower)[0] == "a" and {c.lower() for c in df.columns} == {"a", "fee", "late", "year", "month"}
        assert rows(df.select("a", "fee", "late", "year", "month")) == [(1, 1.0, None, 2024, 1), (2, 2.0, "n", 2024, 1)]


def test_a_month_in_two_tables_is_refused_before_any_write(spark, scratch_dir):
    one = spark.createDataFrame([(1, 2024, 1)], "a int, year int, month int")
    with pytest.raises(ValueError, match="Two yellow tables"):
        landing.land_all_months(spark, {"green": one, "yellow": [one, one]}, f"{scratch_dir}/raw")
    assert not os.path.exists(f"{scratch_dir}/raw")


def test_names_keep_their_outer_spaces_and_columns_their_headers(spark, scratch_dir):
    export_csv(spark.createDataFrame([(" b ", 2), ("a", 1)], "name string, n int"), f"{scratch_dir}/csv", ["n"])
    text = next(Path(scratch_dir, "csv").glob("part-*.csv")).read_text()
    assert text == "name,n\na,1\n b ,2\n"
    Path(scratch_dir, "zones.csv").write_text('Zone,LocationID,service_zone,Borough\n"Z ",7,s,B\n')
    assert rows(tables.read_zone_lookup(spark, f"{scratch_dir}/zones.csv")) == [(7, "B", "Z ", "s")]


def test_two_applications_can_store_the_same_table(scratch_dir):
    code = (
        "import sys; from farebox.session import build_session; from farebox.sources.catalog import materialize_table; "
        "s = build_session(master='local[1]', conf={'spark.ui.enabled': 'false', 'spark.sql.warehouse.dir': sys.argv[1]}); "
        "assert materialize_table(s.range(int(sys.argv[2])), 'silver', 'same').count() == int(sys.argv[2])"
    )
    for size in ("3", "5"):
        subprocess.run([sys.executable, "-c", code, f"{scratch_dir}/warehouse", size], check=True, cwd=Path(__file__).parents[1])
