"""The nine contract rules, their bounds, NaN and NULL handling, and the split laws."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from farebox.operators.contract import (
    RULE_REASONS,
    accept_trips,
    contract_rules,
    distinct_rejection_reasons,
    quarantine_trips,
    rejection_reason_counts,
    split_counts,
)
from trip_rows import YELLOW_SCHEMA, trip, trips

NAN = float("nan")


def reasons(spark, **overrides) -> str | None:
    rows = quarantine_trips(trips(spark, [trip(**overrides)])).collect()
    return rows[0]["rejection_reason"] if rows else None


@pytest.mark.parametrize(
    "overrides",
    [
        {"trip_distance": 0.1},
        {"trip_distance": 100.0},
        {"total_amount": 0.0},
        {"total_amount": 1000.0},
        {"fare_amount": 0.0},
        {"fare_amount": NAN},
        {"tip_amount": -1.0},
        {"passenger_count": None},
        {"payment_type": None, "RatecodeID": None},
        {"PULocationID": 999},
        {"tpep_pickup_datetime": datetime(2024, 1, 1, 10, 0, 0), "tpep_dropoff_datetime": datetime(2024, 1, 1, 16, 0, 59)},
        {"tpep_pickup_datetime": datetime(2024, 1, 1, 10, 0, 5), "tpep_dropoff_datetime": datetime(2024, 1, 1, 10, 0, 55)},
    ],
)
def test_accepted_edges(spark, overrides):
    assert reasons(spark, **overrides) is None
    assert accept_trips(trips(spark, [trip(**overrides)])).count() == 1


@pytest.mark.parametrize(
    "overrides, expected",
    [
        ({"trip_distance": 0.09}, "invalid_distance"),
        ({"trip_distance": 100.01}, "invalid_distance"),
        ({"trip_distance": None}, "invalid_distance"),
        ({"trip_distance": NAN}, "invalid_distance"),
        ({"total_amount": -0.01}, "invalid_total"),
        ({"total_amount": 1000.01}, "invalid_total"),
        ({"total_amount": None}, "invalid_total"),
        ({"total_amount": NAN}, "invalid_total"),
        ({"fare_amount": -0.01}, "invalid_fare"),
        ({"fare_amount": None}, "invalid_fare"),
        ({"PULocationID": None}, "missing_pickup_location"),
        ({"DOLocationID": None}, "missing_dropoff_location"),
        ({"tpep_pickup_datetime": None}, "missing_pickup_at"),
        ({"tpep_dropoff_datetime": None}, "missing_dropoff_at"),
        ({"tpep_dropoff_datetime": datetime(2024, 1, 1, 10, 0, 0)}, "invalid_time_order"),
        ({"tpep_dropoff_datetime": datetime(2024, 1, 1, 9, 59, 0)}, "invalid_time_order"),
        (
            {"tpep_pickup_datetime": datetime(2024, 1, 1, 10, 0, 59), "tpep_dropoff_datetime": datetime(2024, 1, 1, 16, 1, 0)},
            "duration_over_360_minutes",
        ),
        ({"trip_distance": -1.0, "fare_amount": -10.0}, "invalid_distance; invalid_fare"),
    ],
)
def test_rejected_edges(spark, overrides, expected):
    assert reasons(spark, **overrides) == expected


def test_all_null_row_names_seven_rules_in_order(spark):
    row = {f.name: None for f in YELLOW_SCHEMA.fields}
    got = quarantine_trips(trips(spark, [row])).first()["rejection_reason"]
    assert got.split("; ") == [
        "missing_pickup_at",
        "missing_dropoff_at",
        "invalid_distance",
        "invalid_fare",
        "invalid_total",
        "missing_pickup_location",
        "missing_dropoff_location",
    ]


def test_rule_reasons_constant_matches_rules(spark):
    assert [r.reason for r in contract_rules()] == RULE_REASONS


def test_split_is_exact_complement_and_keeps_duplicates(spark):
    rows = [trip(), trip(), trip(trip_distance=None), trip(fare_amount=-1.0), trip(total_amount=NAN)]
    raw = trips(spark, rows, partitions=3)
    acc, rej = accept_trips(raw), quarantine_trips(raw)
    assert acc.count() == 2 and rej.count() == 3
    assert acc.columns == raw.columns
    assert rej.columns == [*raw.columns, "rejection_reason"]
    # Rows come out unchanged (and uncast).
    assert sorted(map(tuple, acc.collect())) == sorted(map(tuple, raw.filter("trip_distance = 2.5 and fare_amount = 12.5 and total_amount = 20.0").collect()))


def test_rejection_reason_counts(spark):
    rows = [trip(trip_distance=None), trip(trip_distance=None, fare_amount=-1.0), trip(), trip(PULocationID=None)]
    out = {r["reason"]: r for r in rejection_reason_counts(trips(spark, rows)).collect()}
    assert list(out) == RULE_REASONS
    assert [out[r]["position"] for r in RULE_REASONS] == list(range(1, 10))
    assert (out["invalid_distance"]["rejected_rows"], out["invalid_distance"]["sole_reason_rows"]) == (2, 1)
    assert (out["invalid_fare"]["rejected_rows"], out["invalid_fare"]["sole_reason_rows"]) == (1, 0)
    assert out["missing_pickup_location"]["sole_reason_rows"] == 1
    assert out["missing_pickup_at"]["rejected_rows"] == 0


def test_distinct_rejection_reasons(spark):
    rows = [trip(trip_distance=None), trip(trip_distance=None), trip(trip_distance=None, fare_amount=-1.0)]
    assert distinct_rejection_reasons(quarantine_trips(trips(spark, rows))).first()[0] == 2
    assert distinct_rejection_reasons(quarantine_trips(trips(spark, [trip()]))).first()[0] == 0


def test_split_counts_reconcile_per_month(spark):
    rows = [trip(), trip(month=2), trip(month=2, trip_distance=None), trip(month=2, tpep_pickup_datetime=datetime(2008, 12, 31))]
    out = {(r["year"], r["month"]): r for r in split_counts(trips(spark, rows), ["year", "month"]).collect()}
    assert (out[(2024, 1)]["raw_rows"], out[(2024, 1)]["clean_rows"]) == (1, 1)
    assert (out[(2024, 2)]["raw_rows"], out[(2024, 2)]["rejected_rows"]) == (3, 2)
    assert all(r["difference"] == 0 for r in out.values())


def test_rules_do_not_need_a_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = trip(
            tpep_pickup_datetime=datetime(2024, 3, 10, 1, 50), tpep_dropoff_datetime=datetime(2024, 3, 10, 8, 10)
        )
        # Six hours twenty minutes on the wall clock, whatever the zone's DST jump.
        assert reasons(spark, **row) == "duration_over_360_minutes"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_delivery_lateness_and_duplicates(spark):
    from farebox.operators.feed import delivery_lateness, duplicate_rows

    rows = [
        trip(month=2, tpep_pickup_datetime=datetime(2024, 2, 3, 10, 0), tpep_dropoff_datetime=datetime(2024, 2, 3, 10, 9)),
        trip(month=2, tpep_pickup_datetime=datetime(2024, 1, 28, 23, 0), tpep_dropoff_datetime=datetime(2024, 1, 28, 23, 9)),
        trip(month=2, tpep_pickup_datetime=datetime(2008, 12, 31, 1, 0), tpep_dropoff_datetime=datetime(2008, 12, 31, 1, 9)),
        trip(month=2, tpep_pickup_datetime=datetime(2024, 8, 1, 1, 0), tpep_dropoff_datetime=datetime(2024, 8, 1, 1, 9)),
        trip(month=2, tpep_pickup_datetime=None),
        trip(month=2, tpep_pickup_datetime=None),
    ]
    late = delivery_lateness(trips(spark, rows)).first()
    assert (late["raw_rows"], late["in_month_rows"], late["late_rows"], late["future_rows"], late["missing_pickup_rows"]) == (6, 1, 2, 1, 2)
    assert late["max_days_late"] == (date(2024, 2, 1) - date(2008, 12, 31)).days
    dup = duplicate_rows(trips(spark, rows + [trip(month=3)] * 3, partitions=3)).orderBy("month").collect()
    assert [tuple(r) for r in dup] == [(2024, 2, 6, 5, 1), (2024, 3, 3, 1, 2)]


def test_repeated_rows_are_compared_in_tasks_of_bounded_size(spark, monkeypatch, capsys):
    from farebox.operators import feed

    monkeypatch.setattr(feed, "ROWS_COMPARED", 10)
    rows = [trip(month=2, PULocationID=place % 150, tip_amount=-0.0 if place < 150 else 0.0) for place in range(300)]
    found = feed.duplicate_rows(trips(spark, rows + [trip(month=3, VendorID=None)] * 100, partitions=3))
    assert [tuple(r) for r in found.orderBy("month").collect()] == [(2024, 2, 300, 150, 150), (2024, 3, 100, 1, 99)]
    found.explain()
    dealt = capsys.readouterr().out.partition("REPARTITION_BY_NUM")
    assert dealt[0].rstrip(" ,").endswith(", 40)") and "Aggregate" not in dealt[2]
