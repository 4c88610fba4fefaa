"""End-to-end jobs and the physical plans they produce."""

from __future__ import annotations

import glob
import json
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.operators.contract import accept_trips
from farebox.operators.curate import clean_trips, typed_trips
from farebox.operators.marts import hourly_demand, zone_revenue
from farebox.plans import layers
from trip_rows import trip, trips, zones

PASSING = [
    trip(),
    trip(PULocationID=132, RatecodeID=2, tip_amount=5.0, total_amount=60.0),
    trip(DOLocationID=237, tpep_pickup_datetime=datetime(2024, 1, 2, 8, 0), tpep_dropoff_datetime=datetime(2024, 1, 2, 8, 20)),
    trip(trip_distance=None),
]


def _inputs(spark, root, rows):
    trips(spark, rows).write.mode("overwrite").parquet(f"{root}/raw")
    zones(spark).write.mode("overwrite").parquet(f"{root}/zones")
    return [f"{root}/raw"], f"{root}/zones"


def test_build_layers_fails_before_writing_without_inputs(spark, scratch_dir):
    layout = layers.Layout(silver="s_missing", gold="g_missing", models="m_missing")
    zones(spark).write.parquet(f"{scratch_dir}/zones")
    with pytest.raises(FileNotFoundError):
        layers.build_layers(spark, [f"{scratch_dir}/no_raw"], f"{scratch_dir}/zones", layout)
    trips(spark, PASSING).write.parquet(f"{scratch_dir}/raw")
    with pytest.raises(FileNotFoundError):
        layers.build_layers(spark, [f"{scratch_dir}/raw"], f"{scratch_dir}/no_zones", layout)
    assert not spark.catalog.databaseExists("s_missing")


def test_build_layers_summary_and_rerun(spark, scratch_dir):
    raw, zpath = _inputs(spark, scratch_dir, PASSING)
    layout = layers.Layout(silver="s_build", gold="g_build", models="m_build")
    first = layers.build_layers(spark, raw, zpath, layout).first()
    assert (first["raw_rows"], first["clean_rows"], first["rejected_rows"], first["airport_trips"]) == (4, 3, 1, 1)
    layers.build_layers(spark, raw, zpath, layout)
    assert spark.table(layout.clean).count() == 3
    assert spark.table(layout.rejected).count() == 1


def test_gated_release_exports_only_on_pass(spark, scratch_dir):
    raw, zpath = _inputs(spark, scratch_dir, PASSING)
    layout = layers.Layout(silver="s_pass", gold="g_pass", models="m_pass")
    report, exports = f"{scratch_dir}/report", f"{scratch_dir}/exports"
    gates = layers.gated_release(spark, raw, zpath, report, exports, layout).collect()
    assert [r["status"] for r in gates] == ["PASS"] * 9
    assert sorted(os.listdir(exports)) == ["mart_airport_trips", "mart_hourly_demand", "mart_zone_revenue", "pipeline_run_summary"]
    with open(glob.glob(f"{report}/*.json")[0]) as fh:
        assert json.loads(fh.readline())["status"] == "PASS"


def test_gated_release_failure_writes_report_and_no_exports(spark, scratch_dir):
    rows = PASSING + [trip(PULocationID=999)]
    raw, zpath = _inputs(spark, scratch_dir, rows)
    layout = layers.Layout(silver="s_fail", gold="g_fail", models="m_fail")
    report, exports = f"{scratch_dir}/report", f"{scratch_dir}/exports"
    with pytest.raises(layers.GateFailure) as failure:
        layers.gated_release(spark, raw, zpath, report, exports, layout)
    assert failure.value.failed == [("pickup_zones_resolved", 1)]
    assert not os.path.exists(exports)
    with open(glob.glob(f"{report}/*.json")[0]) as fh:
        doc = json.loads(fh.readline())
    assert doc["status"] == "FAIL"
    assert [c["status"] for c in doc["checks"]].count("FAIL") == 1


def test_build_models_rows_per_model(spark):
    clean = clean_trips(trips(spark, PASSING))
    lookup = zones(spark).unionByName(zones(spark).filter("LocationID = 237"))
    out = {r["model"]: r["rows"] for r in layers.build_models(spark, clean, lookup, layers.Layout(models="m_models")).collect()}
    assert list(out) == layers.MODEL_ORDER
    assert out["stg_yellow_trips"] == 3
    assert out["int_trip_enriched"] == 4  # one trip ends in the duplicated zone
    assert out["mart_airport_trips"] == 1


# --- plan shape -------------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_zone_mart_preaggregates_and_broadcasts_the_lookup(spark, sf_small):
    from farebox.plans import jobs

    clean = typed_trips(accept_trips(jobs.yellow(spark, sf_small)))
    mart = zone_revenue(clean, jobs.zones(spark, sf_small))
    mart.collect()
    plan = _plan(mart)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    from farebox.plans import jobs

    mart = hourly_demand(typed_trips(accept_trips(jobs.yellow(spark, sf_small))))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", _formatted(spark, mart)).group(1)
    assert "store_and_fwd_flag" not in schema and "mta_tax" not in schema and "VendorID" not in schema


def test_trip_rows_never_pass_through_one_partition(spark, sf_small):
    from farebox.plans import jobs

    clean = clean_trips(jobs.yellow(spark, sf_small))
    blocks = _formatted(spark, clean).split("\n\n")
    single = [b for b in blocks if "Arguments: SinglePartition" in b]
    for b in single:
        n_inputs = int(re.search(r"Input \[(\d+)\]", b).group(1))
        assert n_inputs <= 2, b  # only the per-partition row counts
    assert clean.select(F.max("trip_sk")).first()[0] == clean.count()


def test_lookup_beyond_the_session_threshold_is_joined_by_shuffle(spark, sf_small):
    from farebox.operators.enrich import lookup_both_zones
    from farebox.plans import jobs

    clean = typed_trips(accept_trips(jobs.yellow(spark, sf_small)))
    lookup = jobs.zones(spark, sf_small)
    expected = sorted(zone_revenue(clean, lookup).collect()), sorted(lookup_both_zones(clean, lookup).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled, both = zone_revenue(clean, lookup), lookup_both_zones(clean, lookup)
        assert "BroadcastHashJoin" not in _formatted(spark, shuffled)
        assert "BroadcastHashJoin" not in _formatted(spark, both)
        assert (sorted(shuffled.collect()), sorted(both.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_build_fails_when_a_contracted_column_is_missing_everywhere(spark, scratch_dir):
    trips(spark, PASSING).drop("fare_amount").write.parquet(f"{scratch_dir}/raw")
    zones(spark).write.parquet(f"{scratch_dir}/zones")
    layout = layers.Layout(silver="s_nofare", gold="g_nofare", models="m_nofare")
    with pytest.raises(Exception, match="fare_amount"):
        layers.build_layers(spark, [f"{scratch_dir}/raw"], f"{scratch_dir}/zones", layout)


def test_build_removes_its_workspace_after_storing(spark, scratch_dir):
    from farebox.workspace import work_root

    raw, zpath = _inputs(spark, scratch_dir, PASSING)
    folder = work_root(spark).replace("file:", "")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    layers.build_layers(spark, raw, zpath, layers.Layout(silver="s_stage", gold="g_stage", models="m_stage"))
    assert set(os.listdir(folder)) <= before
    assert spark.table("s_stage.yellow_trips_clean").count() == 3
