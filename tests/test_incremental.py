"""Marts kept current delivery by delivery, against a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.exact import exact_mean_rounded, exact_sum_rounded
from farebox.operators import marts
from farebox.operators.contract import accept_trips
from farebox.operators.curate import typed_trips
from farebox.plans import jobs
from farebox.plans.incremental import IncrementalMarts
from trip_rows import trip, trips, zones


def month_of_trips(spark, month: int, amounts: list[float], late: bool = False):
    """Made-up trips of one delivery; a late one was picked up in January."""
    common = {"trip_distance": 0.7, "fare_amount": 8.0, "DOLocationID": 132, "tip_amount": 1.0}
    start = [dt.datetime(2024, 1 if late and k == 0 else month, 5, 8 + k % 2, 10) for k in range(len(amounts))]
    return trips(
        spark,
        [
            trip(**common, month=month, PULocationID=1 + k % 2, total_amount=amount, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=7 + k))
            for k, (amount, at) in enumerate(zip(amounts, start, strict=True))
        ],
    )


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_marts_equal_a_rebuild_in_any_order_and_after_a_stop(spark, scratch_dir):
    lookup = zones(spark)
    first = month_of_trips(spark, 1, [10.05, 0.0, 3.335])
    corrected = month_of_trips(spark, 1, [10.05, 7.0])
    later = month_of_trips(spark, 2, [20.005, 1.115, 9.99], late=True)
    kept = IncrementalMarts(spark, scratch_dir, lookup)
    kept.take(later, 2024, 2)
    kept.take(first, 2024, 1)
    kept.take(corrected, 2024, 1)  # the delivery arrives again
    # What a stopped write leaves behind: files without the marker of a finished job.
    first.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/delivery=2024-02/version=2")
    for _ in range(2):
        hourly = kept.publish()
    clean = typed_trips(accept_trips(corrected.unionByName(later)))
    assert rows(hourly) == rows(marts.hourly_demand(clean))
    assert rows(spark.table("gold.mart_zone_revenue")) == rows(marts.zone_revenue(clean, lookup))
    assert rows(spark.table("gold.mart_airport_trips")) == rows(marts.airport_daily(clean))
    kept.take(later, 2024, 2)
    assert rows(kept.publish()) == rows(marts.hourly_demand(clean))


def test_the_job_ends_with_the_marts_of_all_deliveries(spark, sf_small):
    found = jobs.incremental_marts(spark, sf_small)
    clean = typed_trips(accept_trips(jobs.all_yellow(spark, sf_small)))
    assert found.dtypes == marts.hourly_demand(clean).dtypes
    assert rows(found) == rows(marts.hourly_demand(clean))


@pytest.mark.parametrize(
    "values, mean, total",
    [
        ([0.00499999999], 0.0, 0.0),
        ([0.005], 0.01, 0.01),
        ([-0.005, -0.005], -0.01, -0.01),
        ([0.004999999999999999, 0.005000000000000001], 0.01, 0.01),
        ([0.004999999999999999, 0.005], 0.0, 0.01),
        ([1.0, 0.0, 0.0], 0.33, 1.0),
        ([123456789012.345, 0.0], 61728394506.17, 123456789012.35),
        ([0.1] * 10 + [None], 0.1, 1.0),
        ([None], None, None),
    ],
)
def test_means_are_rounded_once_from_the_exact_sum(spark, values, mean, total):
    table = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    assert tuple(table.agg(exact_mean_rounded("x", 2), exact_sum_rounded("x", 2)).first()) == (mean, total)
