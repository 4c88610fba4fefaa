"""Raw deliveries read by name, while months with other columns and types keep arriving."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from farebox.plans import jobs, layers
from farebox.sources import tables
from farebox.sources.bronze import FIRST_MONTH, LAST_MONTH, month_pattern, name_deliveries
from trip_rows import trip, trips, zones


def land(spark, root, year, month, **types):
    """One made-up trip under its month's folder, with other column types where given."""
    rows = trips(spark, [trip(trip_distance=float(month))]).drop("year", "month")
    for name, kind in types.items():
        rows = rows.withColumn(name, F.lit(1.5 if name not in rows.columns else None).cast(kind) if name == "new_fee" else F.col(name).cast(kind))
    rows.write.mode("append").parquet(f"{root}/year={year}/month={month:02d}")


def named(spark, name="yellow_trips") -> set:
    return {(r.year, r.month) for r in spark.table(f"bronze.{name}").collect()}


def test_months_landed_later_show_at_the_next_read(spark, scratch_dir):
    root = f"{scratch_dir}/it's {{one}}, two"
    land(spark, root, 2023, 12)
    land(spark, root, 2024, 1)
    land(spark, root, 2024, 2, passenger_count="double", VendorID="int", new_fee="double")
    name_deliveries(spark, [root])
    assert named(spark) == {(2023, 12), (2024, 1), (2024, 2)}
    land(spark, root, 2023, 2)  # earlier than all others, and typed like its neighbours
    land(spark, root, 2024, 11, passenger_count="double", VendorID="int", new_fee="double")
    land(spark, root, 2031, 3, passenger_count="double", VendorID="int")
    with open(f"{root}/year=2024/month=11/next.parquet.part", "wb") as unfinished:
        unfinished.write(b"made up: an unfinished download")
    assert named(spark) == {(2023, 2), (2023, 12), (2024, 1), (2024, 2), (2024, 11), (2031, 3)}
    found = spark.table("bronze.yellow_trips")
    assert found.columns[-3:] == ["new_fee", "year", "month"]
    assert (dict(found.dtypes)["VendorID"], dict(found.dtypes)["passenger_count"]) == ("bigint", "double")
    assert {r.month for r in found.where("new_fee is null").collect()} == {2, 12, 1, 3}
    direct = tables.scan_evolving(spark, [root])
    assert direct.columns == found.columns
    assert direct.exceptAll(found).count() == found.exceptAll(direct).count() == 0


def test_a_month_may_hold_files_of_unlike_types(spark, scratch_dir):
    land(spark, scratch_dir, 2024, 1)
    land(spark, scratch_dir, 2024, 2)
    land(spark, scratch_dir, 2024, 2, passenger_count="double", new_fee="double")
    land(spark, scratch_dir, 2024, 3, passenger_count="double")
    name_deliveries(spark, [scratch_dir], name="mixed")
    land(spark, scratch_dir, 2024, 4, passenger_count="double")
    found = spark.table("bronze.mixed")
    assert sorted(r.month for r in found.collect()) == [1, 2, 2, 3, 4]
    assert found.where("new_fee = 1.5").count() == 1


def test_bronze_needs_trips_and_lookup(spark, scratch_dir):
    zones(spark).write.parquet(f"{scratch_dir}/zones")
    with pytest.raises(FileNotFoundError):
        layers.build_bronze(spark, [f"{scratch_dir}/none"], f"{scratch_dir}/zones")
    land(spark, f"{scratch_dir}/trips", 2024, 1)
    with pytest.raises(FileNotFoundError):
        layers.build_bronze(spark, [f"{scratch_dir}/trips"], f"{scratch_dir}/no zones")


def test_the_job_reads_back_every_delivery(spark, sf_small):
    found = jobs.bronze_layer(spark, sf_small)
    direct = jobs.scan_evolving(spark, sf_small)
    assert found.columns == direct.columns and found.dtypes == direct.dtypes
    assert direct.exceptAll(found).count() == found.exceptAll(direct).count() == 0
    assert spark.table("bronze.taxi_zones").count() == jobs.zones(spark, sf_small).count()


@pytest.mark.parametrize("first, last", [(FIRST_MONTH, 202_406), (202_407, LAST_MONTH), (202_312, 202_401), (202_405, 202_405)])
def test_month_patterns_cover_exactly_their_range(first, last):
    options = month_pattern(first, last)[1:-1].split(",")
    matched = re.compile("|".join(options)).fullmatch
    for year in [*range(1, 60), *range(1990, 2110), 9999]:
        for month in range(1, 13):
            assert bool(matched(f"year={year:04d}/month={month:02d}")) == (first <= year * 100 + month <= last)
