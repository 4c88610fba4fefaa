"""Exact rounding, zone lookups, labels, marts and the run summary."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from farebox.functions.exact import exact_mean_rounded, exact_sum_rounded, round_half_away
from farebox.operators.contract import accept_trips, quarantine_trips
from farebox.operators.curate import clean_trips, typed_trips
from farebox.operators.enrich import enrich_trips, lookup_both_zones, lookup_pickup_zone, unresolved_zone_ids
from farebox.operators.marts import (
    airport_by_zone,
    airport_daily,
    distinct_pickup_zones,
    hourly_demand,
    hourly_demand_chronological,
    hourly_demand_enriched,
    revenue_leaderboard,
    run_summary,
    zone_revenue,
    zone_revenue_enriched,
)
from trip_rows import ZONE_ROWS, trip, trips, zones


def test_rounding_is_half_away_on_the_decimal_value(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, -1.01, 2.68, 0.13]
    sums = spark.createDataFrame([(1.0,), (0.005,)], "x double").agg(exact_sum_rounded("x", 2)).first()[0]
    assert sums == 1.01


def test_sums_and_means_do_not_depend_on_row_order(spark):
    rng = random.Random(7)
    values = [(round(rng.uniform(-50, 500), 2),) for _ in range(3000)]
    df = spark.createDataFrame(values, "x double")

    def measure(frame):
        return frame.agg(exact_sum_rounded("x", 2), exact_mean_rounded("x", 2), exact_mean_rounded("x", 4)).first()

    first = measure(df.coalesce(1))
    for n in (3, 11):
        assert measure(df.repartition(n)) == first
    total = sum(int(round(v[0] * 100)) for v in values)
    assert first[0] == round(total / 100, 2)


def test_nan_propagates_to_the_sum(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    row = df.agg(exact_sum_rounded("x", 2), exact_mean_rounded("x", 2)).first()
    assert row[0] != row[0] and row[1] != row[1]


def _clean(spark, rows, partitions=None):
    return typed_trips(accept_trips(trips(spark, rows, partitions)))


def test_lookup_keeps_names_and_multiplies_duplicate_ids(spark):
    lookup = zones(spark, ZONE_ROWS + [(161, "Manhattan", "midtown center (old)", "Yellow Zone"), (264, "Unknown", None, None), (265, None, "Outside", None)])
    clean = _clean(spark, [trip(PULocationID=161), trip(PULocationID=264), trip(PULocationID=265), trip(PULocationID=999)])
    got = sorted((r["pickup_location_id"], r["pickup_borough"], r["pickup_zone"]) for r in lookup_pickup_zone(clean, lookup).collect())
    assert got == [
        (161, "Manhattan", "Midtown Center"),
        (161, "Manhattan", "midtown center (old)"),
        (264, "Unknown", "Unknown"),
        (265, "Unknown", "Outside"),
        (999, "Unknown", "Unknown"),
    ]
    both = lookup_both_zones(_clean(spark, [trip(PULocationID=161, DOLocationID=161)]), lookup)
    assert both.count() == 4


def test_enriched_labels_and_tip_rate(spark):
    rows = [
        trip(payment_type=1, tip_amount=3.0, total_amount=20.0),
        trip(payment_type=2, tip_amount=0.0, total_amount=0.0),
        trip(payment_type=3, tip_amount=-1.0, total_amount=3.0),
        trip(payment_type=None, tip_amount=0.01, total_amount=200.0),
    ]
    enriched = enrich_trips(clean_trips(trips(spark, rows)), zones(spark))
    got = sorted((r["payment_type"] is None, r["payment_method"], r["tip_rate"]) for r in enriched.collect())
    assert got == [
        (False, "Cash", None),
        (False, "Credit card", 0.15),
        (False, "Other", -0.3333),
        (True, "Other", 0.0001),
    ]
    assert len(enriched.columns) == 24


def test_hourly_demand(spark):
    rows = [
        trip(passenger_count=None),
        trip(passenger_count=None, tpep_dropoff_datetime=datetime(2024, 1, 1, 10, 30)),
        trip(tpep_pickup_datetime=datetime(2024, 1, 1, 11, 0, 30), tpep_dropoff_datetime=datetime(2024, 1, 1, 11, 1, 10), passenger_count=2, trip_distance=1.005, total_amount=10.005),
        trip(tpep_pickup_datetime=datetime(2024, 1, 1, 11, 5), tpep_dropoff_datetime=datetime(2024, 1, 1, 11, 9), passenger_count=3, trip_distance=1.0, total_amount=10.0),
    ]
    out = {r["pickup_hour"]: r for r in hourly_demand(_clean(spark, rows)).collect()}
    assert set(out) == {10, 11}
    ten, eleven = out[10], out[11]
    assert (ten["trips"], ten["passengers"], ten["avg_duration_minutes"]) == (2, None, 21.0)
    assert (eleven["trips"], eleven["passengers"], eleven["avg_duration_minutes"]) == (2, 5, 2.5)
    assert eleven["avg_trip_distance"] == 1.0  # exact mean 1.0025 rounds down
    assert eleven["gross_revenue"] == 20.01  # exact sum 20.005 rounds away from zero
    assert ten["pickup_day_name"] == "Monday"


def test_zone_revenue_merges_shared_names_and_counts_duplicate_ids(spark):
    lookup = zones(spark, [(1, "A", "Same", "x"), (2, "A", "Same", "x"), (3, "B", "Twice", "x"), (3, "B", "Twice", "x"), (4, "C", "same", "x")])
    rows = [trip(PULocationID=1, total_amount=10.0), trip(PULocationID=2, total_amount=20.0), trip(PULocationID=3, total_amount=5.0, tip_amount=1.0), trip(PULocationID=4), trip(PULocationID=77), trip(PULocationID=78)]
    out = {(r["pickup_borough"], r["pickup_zone"]): r for r in zone_revenue(_clean(spark, rows, 3), lookup).collect()}
    assert set(out) == {("A", "Same"), ("B", "Twice"), ("C", "same"), ("Unknown", "Unknown")}
    assert (out[("A", "Same")]["trips"], out[("A", "Same")]["gross_revenue"], out[("A", "Same")]["avg_ticket"]) == (2, 30.0, 15.0)
    assert (out[("B", "Twice")]["trips"], out[("B", "Twice")]["tips"]) == (2, 2.0)
    assert out[("Unknown", "Unknown")]["trips"] == 2


def test_airport_marts(spark):
    rows = [
        trip(PULocationID=132, tip_amount=2.0, total_amount=10.0),
        trip(PULocationID=132, tip_amount=0.0, total_amount=0.0),
        trip(DOLocationID=138, PULocationID=161, tip_amount=1.0, total_amount=3.0),
        trip(),
    ]
    daily = airport_daily(_clean(spark, rows)).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d["airport_trips"], d["airport_revenue"]) == (3, 13.0)
    assert d["avg_tip_rate"] == 0.2667  # mean of 0.2 and 1/3; the zero total is left out
    by_zone = {r["pickup_zone"]: r for r in airport_by_zone(enrich_trips(clean_trips(trips(spark, rows)), zones(spark))).collect()}
    assert set(by_zone) == {"JFK Airport", "Midtown Center"}
    assert by_zone["JFK Airport"]["avg_tip_rate"] == 0.2
    assert by_zone["Midtown Center"]["avg_tip_rate"] == 0.3333


def test_airport_daily_tip_rate_null_without_nonzero_totals(spark):
    rows = [trip(PULocationID=132, tip_amount=0.0, total_amount=0.0)]
    d = airport_daily(_clean(spark, rows)).first()
    assert (d["airport_trips"], d["avg_tip_rate"]) == (1, None)


def test_enriched_marts_equal_base_marts_when_lookup_ids_are_unique(spark, sf_small):
    from farebox.plans import jobs

    raw = jobs.yellow(spark, sf_small)
    lookup = jobs.zones(spark, sf_small).dropDuplicates(["LocationID"])
    clean = clean_trips(raw)
    enriched = enrich_trips(clean, lookup)
    assert sorted(hourly_demand_enriched(enriched).collect()) == sorted(hourly_demand(clean).collect())
    assert sorted(zone_revenue_enriched(enriched).collect()) == sorted(zone_revenue(clean, lookup).collect())


def test_positions(spark):
    rows = [trip(PULocationID=132, total_amount=50.0), trip(PULocationID=161, total_amount=10.0), trip(tpep_pickup_datetime=datetime(2024, 1, 1, 9, 0), tpep_dropoff_datetime=datetime(2024, 1, 1, 9, 30))]
    clean = _clean(spark, rows)
    board = revenue_leaderboard(zone_revenue(clean, zones(spark))).orderBy("position").collect()
    assert [r["pickup_zone"] for r in board] == ["JFK Airport", "Midtown Center"]
    chrono = hourly_demand_chronological(hourly_demand(clean)).orderBy("position").collect()
    assert [(r["pickup_hour"], r["position"]) for r in chrono] == [(9, 1), (10, 2)]


def test_run_summary_and_empty_input(spark):
    rows = [trip(), trip(PULocationID=132), trip(trip_distance=None)]
    raw = trips(spark, rows)
    s = run_summary(raw, _clean(spark, rows), quarantine_trips(raw)).first()
    assert (s["raw_rows"], s["clean_rows"], s["rejected_rows"], s["pickup_zones"], s["airport_trips"]) == (3, 2, 1, 2, 1)
    assert (s["gross_revenue"], s["acceptance_rate_pct"]) == (40.0, 66.67)
    empty = trips(spark, [])
    e = run_summary(empty, _clean(spark, []), quarantine_trips(empty)).first()
    assert (e["raw_rows"], e["gross_revenue"], e["acceptance_rate_pct"]) == (0, None, None)
    assert e["completed_at"] is not None


def test_distinct_pickup_zones_counts_unknown_ids(spark):
    rows = [trip(PULocationID=0), trip(PULocationID=999), trip(PULocationID=161), trip(PULocationID=161)]
    assert distinct_pickup_zones(_clean(spark, rows)).first()[0] == 3


def test_unresolved_zone_ids(spark):
    lookup = zones(spark, ZONE_ROWS + [(264, "Unknown", None, None)])
    rows = [trip(PULocationID=264), trip(PULocationID=999), trip(PULocationID=999, DOLocationID=0)]
    got = sorted(tuple(r) for r in unresolved_zone_ids(_clean(spark, rows), lookup).collect())
    assert got == [("dropoff", 0, 1), ("pickup", 999, 2)]


def test_tiny_huge_and_finely_split_values_are_rounded_exactly(spark):
    from farebox.functions.exact import exact_ratio_rounded, mean_of_ratio_rounded

    def one(rows, *columns):
        return tuple(spark.createDataFrame(rows, "x double, y double").agg(*columns).first())

    assert one([(0.0049999996, None)], exact_mean_rounded("x", 2), exact_sum_rounded("x", 2)) == (0.0, 0.0)
    assert one([(0.0050000004, None)], exact_mean_rounded("x", 2)) == (0.01,)
    assert one([(0.000000001, None)] * 3 + [(0.005, None)], exact_sum_rounded("x", 2)) == (0.01,)
    assert one([(5e9, None), (0.005, None)], exact_sum_rounded("x", 2)) == (5000000000.01,)
    # A tip of ten times the total, and a total of a ten-millionth.
    assert one([(5.0, 0.5)], mean_of_ratio_rounded("x", "y", 4)) == (10.0,)
    assert one([(1.0, 1e-7), (1.0, 0.0)], mean_of_ratio_rounded("x", "y", 4)) == (10000000.0,)
    ratios = spark.createDataFrame([(5.0, 0.5), (1.0, 1e-7), (1.0, 0.0), (1.0, 8.0), (-1.0, 32.0)], "x double, y double")
    assert [r[0] for r in ratios.select(exact_ratio_rounded("x", "y", 4)).collect()] == [10.0, 1e7, None, 0.125, -0.0313]


def test_exact_aggregates_agree_with_python_decimal(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(3)
    rows = []
    for g in range(40):
        for _ in range(rng.randint(1, 60)):
            rows.append((g, round(rng.uniform(-1000, 1000), rng.choice([0, 1, 2, 3]))))
    # Ties on purpose: values whose sums and means land exactly on a half cent.
    rows += [(40, 0.005), (40, 0.0), (41, 1.125), (41, 1.125), (42, -2.345)]
    df = spark.createDataFrame(rows, "g int, x double").repartition(4)
    got = {
        r["g"]: (r["s"], r["m"], r["m4"])
        for r in df.groupBy("g").agg(
            exact_sum_rounded("x", 2).alias("s"), exact_mean_rounded("x", 2).alias("m"), exact_mean_rounded("x", 4).alias("m4")
        ).collect()
    }

    def half_up(d: Decimal, places: int) -> float:
        return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))

    by_group: dict[int, list[Decimal]] = {}
    for g, x in rows:
        by_group.setdefault(g, []).append(Decimal(repr(x)))
    for g, values in by_group.items():
        total = sum(values, Decimal(0))
        mean = total / len(values)
        assert got[g] == (half_up(total, 2), half_up(mean, 2), half_up(mean, 4)), g
