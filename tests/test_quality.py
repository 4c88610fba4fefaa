"""Every gate passes on good layers and is seen to fail on a broken one; tests and the report."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.contract import accept_trips, quarantine_trips
from farebox.operators.curate import clean_trips, typed_trips
from farebox.operators.marts import airport_daily, hourly_demand, run_summary, zone_revenue
from trip_rows import ZONE_ROWS, trip, trips, zones

GOOD = [trip(), trip(PULocationID=132), trip(DOLocationID=237, tpep_pickup_datetime=datetime(2024, 1, 2, 8, 0), tpep_dropoff_datetime=datetime(2024, 1, 2, 8, 20))]


def _layers(spark, rows, lookup=None):
    raw = trips(spark, rows)
    clean = clean_trips(raw)
    lookup = lookup if lookup is not None else zones(spark)
    return raw, clean, quarantine_trips(raw), hourly_demand(clean), zone_revenue(clean, lookup), airport_daily(clean)


def _value(df):
    return df.first()["failed_rows"]


def test_all_gates_pass_on_good_layers(spark):
    rows = quality.run_quality_gates(*_layers(spark, GOOD)).orderBy("position").collect()
    assert [r["name"] for r in rows] == quality.GATE_NAMES
    assert all(r["status"] == "PASS" and r["failed_rows"] == 0 for r in rows)


def test_each_gate_can_fail(spark):
    clean = typed_trips(accept_trips(trips(spark, GOOD)))
    empty = clean.limit(0)
    assert _value(quality.silver_has_rows(empty)) == 1
    bad = clean.withColumn("total_amount", F.lit(-1.0))
    assert _value(quality.no_negative_amounts(bad)) == 3
    assert _value(quality.valid_trip_duration(clean.withColumn("duration_minutes", F.lit(0)))) == 3
    assert _value(quality.valid_distance(clean.withColumn("trip_distance", F.lit(0.0)))) == 3
    assert _value(quality.location_keys_present(clean.withColumn("pickup_location_id", F.lit(None).cast("int")))) == 3
    keyed = clean_trips(trips(spark, GOOD))
    three = keyed.withColumn("trip_sk", F.lit(7).cast("long"))
    assert _value(quality.trip_key_unique(three)) == 2
    assert _value(quality.trip_key_unique(keyed.withColumn("trip_sk", F.lit(None).cast("long")))) == 3
    raw = trips(spark, GOOD)
    later = raw.unionByName(trips(spark, [trip(), trip()]))
    assert _value(quality.raw_rows_reconciled(later, accept_trips(raw), quarantine_trips(raw))) == 2
    missing = zones(spark, [r for r in ZONE_ROWS if r[0] != 161])
    assert _value(quality.pickup_zones_resolved(zone_revenue(clean, missing))) == 1
    assert _value(quality.gold_marts_have_rows(hourly_demand(clean), zone_revenue(clean, zones(spark)), airport_daily(clean.filter("is_airport_trip = 0")))) == 1


def test_trip_inside_one_minute_is_accepted_but_fails_duration_gate(spark):
    rows = GOOD + [trip(tpep_pickup_datetime=datetime(2024, 1, 1, 10, 0, 5), tpep_dropoff_datetime=datetime(2024, 1, 1, 10, 0, 55))]
    gates = {r["name"]: r for r in quality.run_quality_gates(*_layers(spark, rows)).collect()}
    assert gates["valid_trip_duration"]["failed_rows"] == 1
    assert gates["valid_trip_duration"]["status"] == "FAIL"
    assert gates["silver_has_rows"]["status"] == "PASS"


def test_unknown_pickup_ids_make_one_unknown_row(spark):
    rows = GOOD + [trip(PULocationID=900), trip(PULocationID=901)]
    gates = {r["name"]: r["failed_rows"] for r in quality.run_quality_gates(*_layers(spark, rows)).collect()}
    assert gates["pickup_zones_resolved"] == 1


def test_empty_input_fails_two_gates(spark):
    gates = {r["name"]: r["failed_rows"] for r in quality.run_quality_gates(*_layers(spark, [])).collect()}
    assert gates["silver_has_rows"] == 1 and gates["gold_marts_have_rows"] == 1


def test_not_null_counts_every_column(spark):
    clean = clean_trips(trips(spark, GOOD + [trip(passenger_count=None, payment_type=None)]))
    out = {r["column_name"]: r for r in quality.not_null_counts(clean).collect()}
    assert list(out) == clean.columns
    assert (out["passenger_count"]["null_rows"], out["passenger_count"]["status"]) == (1, "FAIL")
    assert (out["trip_sk"]["null_rows"], out["trip_sk"]["status"]) == (0, "PASS")


def test_unique_tests_count_values_not_rows(spark):
    lookup = zones(spark, ZONE_ROWS + [(161, "x", "y", None), (161, "x", "z", None), (None, "n", "n", None), (None, "n", "n", None)])
    assert sorted(tuple(r) for r in quality.unique_tests(lookup).collect()) == [(161, 3)]


def test_column_tests_flag_duplicated_enriched_keys(spark):
    from farebox.operators.enrich import enrich_trips
    from farebox.operators.marts import airport_by_zone, hourly_demand_enriched, zone_revenue_enriched

    clean = clean_trips(trips(spark, GOOD))
    lookup = zones(spark, ZONE_ROWS + [(161, "Manhattan", "Old name", "Yellow Zone")])
    enriched = enrich_trips(clean, lookup)
    models = {
        "stg_yellow_trips": clean,
        "int_trip_enriched": enriched,
        "mart_hourly_demand": hourly_demand_enriched(enriched),
        "mart_zone_revenue": zone_revenue_enriched(enriched),
        "mart_airport_trips": airport_by_zone(enriched),
    }
    out = quality.run_column_tests(models).collect()
    assert len(out) == 13
    failing = [(r["model"], r["column_name"], r["test"], r["failed_rows"]) for r in out if r["status"] == "FAIL"]
    # Two of the trips pick up in zone 161, which the lookup lists twice.
    assert failing == [("int_trip_enriched", "trip_sk", "unique", 2)]


def test_report_keeps_nulls_and_gate_order(spark, scratch_dir):
    layers = _layers(spark, [])
    raw, clean, rejected, hourly, zone, airport = layers
    gates = quality.run_quality_gates(*layers)
    summary = run_summary(raw, clean, rejected)
    counts = quality.mart_row_counts({"gold.mart_hourly_demand": hourly, "gold.mart_zone_revenue": zone, "gold.mart_airport_trips": airport})
    report = quality.quality_report(spark, gates, summary, counts, generated_at="2024-01-01T00:00:00+00:00")
    path = os.path.join(scratch_dir, "report")
    quality.write_report_json(report, path)
    [part] = [f for f in os.listdir(path) if f.endswith(".json")]
    with open(os.path.join(path, part)) as fh:
        doc = json.loads(fh.readline())
    assert doc["status"] == "FAIL"
    assert [c["name"] for c in doc["checks"]] == quality.GATE_NAMES
    assert doc["metrics"]["gross_revenue"] is None and doc["metrics"]["acceptance_rate_pct"] is None
    assert list(doc["metrics"]) == quality.REPORT_METRICS
    assert doc["mart_row_counts"] == {"gold.mart_hourly_demand": 0, "gold.mart_zone_revenue": 0, "gold.mart_airport_trips": 0}
