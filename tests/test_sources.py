"""Landing, partitioned and drifting scans, the zone lookup, catalog tables and CSV export."""

from __future__ import annotations

import csv
import glob
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from farebox.sources import landing, tables
from farebox.sources.catalog import materialize_table
from farebox.sources.export import export_csv
from trip_rows import trip, trips, zones


def _deliveries(spark):
    return trips(spark, [trip(month=1), trip(month=1), trip(month=2), trip(month=3)])


def test_land_month_writes_skips_and_forces(spark, scratch_dir):
    src = _deliveries(spark)
    first = landing.land_month(spark, src, scratch_dir, "yellow", 2024, 1).first()
    assert (first["status"], first["rows"]) == ("written", 2)
    assert os.path.isdir(f"{scratch_dir}/yellow/year=2024/month=01")
    again = landing.land_month(spark, src, scratch_dir, "yellow", 2024, 1).first()
    assert (again["status"], again["rows"]) == ("skipped", 2)
    landing.land_month(spark, src, scratch_dir, "yellow", 2024, 2)
    more = src.unionByName(trips(spark, [trip(month=1)]))
    forced = landing.land_month(spark, more, scratch_dir, "yellow", 2024, 1, force=True).first()
    assert (forced["status"], forced["rows"]) == ("written", 3)
    # The other month is untouched by the forced rewrite.
    back = tables.scan_partitioned(spark, f"{scratch_dir}/yellow")
    assert sorted((r["month"], r["n"]) for r in back.groupBy("month").agg(F.count("*").alias("n")).collect()) == [(1, 3), (2, 1)]


def test_land_month_refuses_empty_delivery_and_bad_arguments(spark, scratch_dir):
    with pytest.raises(ValueError):
        landing.land_month(spark, _deliveries(spark), scratch_dir, "yellow", 2024, 7)
    assert not os.path.exists(f"{scratch_dir}/yellow/year=2024/month=07")
    with pytest.raises(ValueError):
        landing.land_month(spark, _deliveries(spark), scratch_dir, "yellow", 2024, 13)
    with pytest.raises(ValueError):
        landing.land_month(spark, _deliveries(spark), scratch_dir, "taxi", 2024, 1)


def test_land_all_months_resumes_without_rewriting(spark, scratch_dir):
    src = _deliveries(spark)
    landing.land_month(spark, src, scratch_dir, "yellow", 2024, 2)
    out = {(r["month"], r["status"], r["rows"]) for r in landing.land_all_months(spark, {"yellow": src}, scratch_dir).collect()}
    assert out == {(1, "written", 2), (2, "skipped", 1), (3, "written", 1)}
    rerun = landing.land_all_months(spark, {"yellow": src}, scratch_dir).collect()
    assert {r["status"] for r in rerun} == {"skipped"}
    assert tables.scan_partitioned(spark, f"{scratch_dir}/yellow").count() == 4


def test_scan_partitioned_ignores_partial_files_and_needs_parquet(spark, scratch_dir):
    landing.land_all_months(spark, {"yellow": _deliveries(spark)}, scratch_dir)
    # A partial download left beside the landed files (made up for the test).
    with open(f"{scratch_dir}/yellow/year=2024/month=01/yellow_tripdata_2024-01.parquet.part", "wb") as fh:
        fh.write(b"not parquet")
    back = tables.scan_partitioned(spark, f"{scratch_dir}/yellow")
    assert back.count() == 4
    assert dict(back.dtypes)["month"] == "int"
    with pytest.raises(FileNotFoundError):
        tables.scan_partitioned(spark, f"{scratch_dir}/nothing")


def test_write_partitioned_replaces_content(spark, scratch_dir):
    root = f"{scratch_dir}/trips"
    landing.write_partitioned(_deliveries(spark), root)
    landing.write_partitioned(_deliveries(spark), root)
    back = tables.scan_partitioned(spark, root)
    assert back.count() == 4
    assert sorted(back.columns) == sorted(_deliveries(spark).columns)


def test_scan_evolving_aligns_names_and_widens(spark, scratch_dir):
    old = _deliveries(spark)
    new = (
        trips(spark, [trip(month=7)])
        .withColumnRenamed("Airport_fee", "airport_fee")
        .withColumn("PULocationID", F.col("PULocationID").cast("int"))
        .withColumn("passenger_count", F.col("passenger_count").cast("double"))
        .withColumn("zone_surcharge", F.lit(0.75))
    )
    new = new.select(*[c for c in new.columns if c not in ("year", "month")], "year", "month")
    old.write.parquet(f"{scratch_dir}/a")
    new.write.parquet(f"{scratch_dir}/b")
    both = tables.scan_evolving(spark, [f"{scratch_dir}/a", f"{scratch_dir}/b"])
    assert both.columns[-3:] == ["zone_surcharge", "year", "month"]
    assert "Airport_fee" in both.columns and "airport_fee" not in both.columns
    types = dict(both.dtypes)
    assert (types["PULocationID"], types["passenger_count"]) == ("bigint", "double")
    assert both.count() == 5
    assert both.filter("zone_surcharge is null").count() == 4


def test_read_zone_lookup_from_csv_and_missing(spark, scratch_dir):
    path = f"{scratch_dir}/zones.csv"
    # Rows made up for the test: a quoted name and an empty zone field.
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        w.writerow([1, "EWR", 'Newark "Airport"', "EWR"])
        w.writerow([264, "Unknown", "", ""])
    z = tables.read_zone_lookup(spark, path).collect()
    assert z[0]["Zone"] == 'Newark "Airport"' and z[1]["Zone"] is None
    with pytest.raises(FileNotFoundError):
        tables.read_zone_lookup(spark, f"{scratch_dir}/absent.csv")


def test_materialize_table_replaces_whatever_schema(spark):
    materialize_table(spark.range(3), "scratch_schema", "t")
    back = materialize_table(zones(spark), "scratch_schema", "t")
    assert back.count() == 5 and back.columns == ["LocationID", "Borough", "Zone", "service_zone"]


def test_export_csv_in_order_with_plain_numbers(spark, scratch_dir):
    df = spark.createDataFrame(
        [(date(2024, 1, 2), 12345678.9, None), (date(2024, 1, 1), 0.0001, "a,b")], "d date, x double, s string"
    )
    path = f"{scratch_dir}/out"
    export_csv(df, path, [F.asc("d")])
    [part] = glob.glob(f"{path}/*.csv")
    with open(part) as fh:
        lines = fh.read().splitlines()
    assert lines == ["d,x,s", '2024-01-01,0.0001,"a,b"', "2024-01-02,12345678.9,"]


def test_scan_evolving_reads_a_landed_root_with_drifted_months(spark, scratch_dir, sf_small):
    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    drift = spark.read.parquet(f"{sf_small}/yellow_trips_drift.parquet")
    landing.land_all_months(spark, {"yellow": [yellow, drift]}, scratch_dir)
    landed = tables.scan_evolving(spark, [f"{scratch_dir}/yellow"])
    direct = tables.scan_evolving(spark, [f"{sf_small}/yellow_trips.parquet", f"{sf_small}/yellow_trips_drift.parquet"])
    assert sorted(landed.columns) == sorted(direct.columns)
    assert dict(landed.dtypes) == dict(direct.dtypes)
    cols = direct.columns
    assert sorted(map(tuple, landed.select(*cols).collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_leftovers_of_a_stopped_write_are_ignored(spark, scratch_dir):
    from farebox.sources import fs

    landing.land_all_months(spark, {"yellow": _deliveries(spark)}, scratch_dir)
    # Made-up leftovers of an interrupted job: uncommitted task output in hidden folders.
    for hidden in ("_temporary/0/task_1/year=2024/month=09", ".spark-staging-1/year=2024/month=09"):
        trips(spark, [trip(month=9)]).drop("year", "month").write.parquet(f"{scratch_dir}/yellow/{hidden}")
    assert not fs.has_file(spark, f"{scratch_dir}/yellow/year=2024/month=09")
    assert landing.land_month(spark, trips(spark, [trip(month=9)]), scratch_dir, "yellow", 2024, 9).first()["status"] == "written"
    files = tables.scan_evolving(spark, [f"{scratch_dir}/yellow"]).inputFiles()
    assert len({f.rpartition("/")[0] for f in files}) == 4
    assert not any("temporary" in f or "staging" in f for f in files)
    assert tables.scan_evolving(spark, [f"{scratch_dir}/yellow"]).count() == 5
    assert tables.scan_partitioned(spark, f"{scratch_dir}/yellow").count() == 5


def test_alignment_ignores_case_even_in_case_sensitive_sessions(spark):
    a = spark.createDataFrame([(1, 1.0, 2024, 1)], "VendorID bigint, Airport_fee double, year int, month int")
    b = spark.createDataFrame([(2, 2.0, 0.75, 2024, 7)], "vendorid int, airport_fee double, zone_surcharge double, year int, month int")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        out = tables.align_by_name([a, b])
        assert out.columns == ["VendorID", "Airport_fee", "zone_surcharge", "year", "month"]
        assert sorted(tuple(r) for r in out.collect()) == [(1, 1.0, None, 2024, 1), (2, 2.0, 0.75, 2024, 7)]
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_nanosecond_deliveries_read_as_wall_clock_times(spark, scratch_dir):
    from datetime import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    # A made-up delivery written with nanosecond timestamps, as pandas writes them.
    pickups = [datetime(2024, 3, 10, 1, 50, 0, 123456), datetime(1969, 12, 31, 23, 59, 59)]
    old = pa.table(
        {
            "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("ns")),
            "trip_distance": [1.5, 2.5],
            "year": pa.array([2024, 2024], pa.int32()),
            "month": pa.array([3, 3], pa.int32()),
        }
    )
    pq.write_table(old, f"{scratch_dir}/ns.parquet")
    spark.createDataFrame([(datetime(2024, 4, 1, 8, 0), 3.5, 2024, 4)], "tpep_pickup_datetime timestamp_ntz, trip_distance double, year int, month int").write.parquet(f"{scratch_dir}/us")
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        both = tables.scan_evolving(spark, [f"{scratch_dir}/ns.parquet", f"{scratch_dir}/us"])
        assert dict(both.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
        got = sorted(r["tpep_pickup_datetime"] for r in both.collect())
        assert got == [datetime(1969, 12, 31, 23, 59, 59), datetime(2024, 3, 10, 1, 50, 0, 123456), datetime(2024, 4, 1, 8, 0)]
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
