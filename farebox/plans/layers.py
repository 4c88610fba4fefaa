"""End-to-end jobs: build the layers, build the model layer, gate the release, export.

Each stored layer is written once and read back by name, so later steps (marts,
gates, exports) scan the stored Parquet instead of re-running the raw-to-silver
lineage, and the surrogate key is computed exactly once per build.

Tables live in the session catalog: ``silver.yellow_trips_rejected``,
``silver.yellow_trips_clean``, ``gold.mart_hourly_demand``,
``gold.mart_zone_revenue``, ``gold.mart_airport_trips`` and
``gold.pipeline_run_summary``; the model layer goes to its own schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.contract import Rule, quarantine_trips
from farebox.operators.curate import clean_trips, stage_trips
from farebox.operators.enrich import enrich_trips
from farebox.operators.marts import (
    airport_by_zone,
    airport_daily,
    hourly_demand,
    hourly_demand_enriched,
    run_summary,
    zone_revenue,
    zone_revenue_enriched,
)
from farebox.operators.quality import (
    mart_row_counts,
    quality_report,
    run_column_tests,
    run_quality_gates,
    write_report_json,
)
from farebox.sources.bronze import name_deliveries
from farebox.sources.catalog import materialize_table, materialize_view
from farebox.sources.export import count_csv_rows, export_csv
from farebox.sources.tables import read_zone_lookup, scan_evolving
from farebox.workspace import Workspace


@dataclass(frozen=True)
class Layout:
    """Where each layer's tables are stored in the catalog."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    models: str = "models"

    @property
    def rejected(self) -> str:
        return f"{self.silver}.yellow_trips_rejected"

    @property
    def clean(self) -> str:
        return f"{self.silver}.yellow_trips_clean"

    @property
    def hourly(self) -> str:
        return f"{self.gold}.mart_hourly_demand"

    @property
    def zone(self) -> str:
        return f"{self.gold}.mart_zone_revenue"

    @property
    def airport(self) -> str:
        return f"{self.gold}.mart_airport_trips"

    @property
    def summary(self) -> str:
        return f"{self.gold}.pipeline_run_summary"

    @property
    def tables(self) -> list[str]:
        """The six tables of one build, in the order in which they are written."""
        return [self.rejected, self.clean, self.hourly, self.zone, self.airport, self.summary]


class GateFailure(RuntimeError):
    """Raised by :func:`gated_release` after the report is written when a gate fails."""

    def __init__(self, gates: DataFrame, failed: list[tuple[str, int]]):
        names = ", ".join(f"{n}={v}" for n, v in failed)
        super().__init__(f"Quality gates failed: {names}")
        self.gates = gates
        self.failed = failed


def _store(df: DataFrame, qualified: str) -> DataFrame:
    schema, name = qualified.split(".", 1)
    return materialize_table(df, schema, name)


def build_bronze(
    spark: SparkSession, raw_paths: Sequence[str], zones_path: str, layout: Layout = Layout()
) -> tuple[DataFrame, DataFrame]:
    """Name the raw trips where they lie and store the zone lookup; returns both.

    Fails with ``FileNotFoundError`` before writing anything when either is missing.
    """
    zones = read_zone_lookup(spark, zones_path)
    raw = name_deliveries(spark, raw_paths, layout.bronze)
    return raw, materialize_table(zones, layout.bronze, "taxi_zones")


def build_layers(
    spark: SparkSession, raw_paths: Sequence[str], zones_path: str, layout: Layout = Layout()
) -> DataFrame:
    """Full refresh of all layers from raw deliveries and the zone lookup.

    Builds the bronze layer, writes the rejected and clean tables, the three gold marts and
    the one-row run summary, replacing earlier versions, and returns the stored summary.
    Fails with ``FileNotFoundError`` before writing anything when inputs are missing.
    """
    raw, zones = build_bronze(spark, raw_paths, zones_path, layout)
    return build_tables(raw, zones, _store, layout)


def build_tables(
    raw: DataFrame,
    zones: DataFrame,
    store: Callable[[DataFrame, str], DataFrame],
    layout: Layout = Layout(),
    rules: list[Rule] | None = None,
) -> DataFrame:
    """The six silver and gold tables in order; ``store`` keeps each under its name and reads it back.

    Returns the stored run summary. Columns of ``raw`` that start with two underscores serve
    the rules only and are not stored.
    """
    helpers = [name for name in raw.columns if name.startswith("__")]
    rejected = store(quarantine_trips(raw, rules).drop(*helpers), layout.rejected)
    with Workspace(raw.sparkSession, "layers") as work:
        clean = store(clean_trips(raw, rules, work=work), layout.clean)
    store(hourly_demand(clean), layout.hourly)
    store(zone_revenue(clean, zones), layout.zone)
    store(airport_daily(clean), layout.airport)
    return store(run_summary(raw, clean, rejected), layout.summary)


def layer_tables(spark: SparkSession, layout: Layout = Layout()) -> dict[str, DataFrame]:
    return {
        "rejected": spark.table(layout.rejected),
        "clean": spark.table(layout.clean),
        "hourly": spark.table(layout.hourly),
        "zone": spark.table(layout.zone),
        "airport": spark.table(layout.airport),
        "summary": spark.table(layout.summary),
    }


def gold_mart_counts(t: dict[str, DataFrame], layout: Layout = Layout()) -> DataFrame:
    return mart_row_counts({layout.hourly: t["hourly"], layout.zone: t["zone"], layout.airport: t["airport"]})


def evaluate_gates(spark: SparkSession, raw_paths: Sequence[str], layout: Layout = Layout()) -> DataFrame:
    """The nine gates over the stored layers, with raw rows re-read from the files."""
    t = layer_tables(spark, layout)
    raw_now = scan_evolving(spark, list(raw_paths))
    return run_quality_gates(raw_now, t["clean"], t["rejected"], t["hourly"], t["zone"], t["airport"])


def export_marts(spark: SparkSession, export_dir: str, layout: Layout = Layout()) -> DataFrame:
    """Export the three gold marts and the summary as headered CSVs in published order.

    Returns (table_name, rows) with rows counted from the written files.
    """
    t = layer_tables(spark, layout)
    orders = {
        "mart_hourly_demand": (t["hourly"], [F.asc("pickup_date"), F.asc("pickup_hour")]),
        "mart_zone_revenue": (t["zone"], [F.desc("gross_revenue")]),
        "mart_airport_trips": (t["airport"], [F.asc("pickup_date")]),
        "pipeline_run_summary": (t["summary"], []),
    }
    counts = []
    for name, (df, order) in orders.items():
        path = f"{export_dir.rstrip('/')}/{name}"
        export_csv(df, path, order)
        counts.append((name, count_csv_rows(spark, path)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def gated_release(
    spark: SparkSession,
    raw_paths: Sequence[str],
    zones_path: str,
    report_path: str,
    export_dir: str,
    layout: Layout = Layout(),
) -> DataFrame:
    """Build, gate, report, and export only on a pass.

    Runs :func:`build_layers`, evaluates all nine gates, always writes the JSON quality
    report, and exports marts and summary only when every gate passes. Returns the
    gate rows (name, status, failed_rows); when any gate fails, raises
    :class:`GateFailure` (carrying those rows) after the report is written and
    without touching earlier exports.
    """
    build_layers(spark, raw_paths, zones_path, layout)
    # Nine small rows: evaluated once, then reused for the report and the outcome.
    results = evaluate_gates(spark, raw_paths, layout).orderBy("position").collect()
    gates = spark.createDataFrame(
        [(r["position"], r["name"], r["status"], r["failed_rows"]) for r in results],
        "position int, name string, status string, failed_rows bigint",
    )
    t = layer_tables(spark, layout)
    report = quality_report(spark, gates, t["summary"], gold_mart_counts(t, layout))
    write_report_json(report, report_path)
    out = gates.orderBy("position").select("name", "status", "failed_rows")
    failed = [(r["name"], int(r["failed_rows"])) for r in results if r["failed_rows"] != 0]
    if failed:
        raise GateFailure(out, failed)
    export_marts(spark, export_dir, layout)
    return out


# --- the model layer ---------------------------------------------------------------

MODEL_ORDER = [
    "stg_yellow_trips",
    "int_trip_enriched",
    "mart_hourly_demand",
    "mart_zone_revenue",
    "mart_airport_trips",
]


def build_models(spark: SparkSession, clean: DataFrame, zones: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Staged trips (a view), the enriched trip table and its three marts, in dependency order.

    Each model is stored under its name in the models schema, replacing earlier
    versions, and each mart reads the stored enriched table. Returns (model, rows).
    """
    schema = layout.models
    stg = materialize_view(stage_trips(clean), "stg_yellow_trips")
    enriched = materialize_table(enrich_trips(stg, zones), schema, "int_trip_enriched")
    built = {
        "stg_yellow_trips": stg,
        "int_trip_enriched": enriched,
        "mart_hourly_demand": materialize_table(hourly_demand_enriched(enriched), schema, "mart_hourly_demand"),
        "mart_zone_revenue": materialize_table(zone_revenue_enriched(enriched), schema, "mart_zone_revenue"),
        "mart_airport_trips": materialize_table(airport_by_zone(enriched), schema, "mart_airport_trips"),
    }
    # One job counts all five stored models.
    counts = [built[m].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(m).alias("model"), "rows") for m in MODEL_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    rows = {r["model"]: r["rows"] for r in out.collect()}
    return spark.createDataFrame([(m, rows[m]) for m in MODEL_ORDER], "model string, rows bigint")


def model_tables(spark: SparkSession, layout: Layout = Layout()) -> dict[str, DataFrame]:
    tables = {m: spark.table(f"{layout.models}.{m}") for m in MODEL_ORDER[1:]}
    return {"stg_yellow_trips": spark.table("stg_yellow_trips"), **tables}


def column_tests(spark: SparkSession, layout: Layout = Layout()) -> DataFrame:
    """The thirteen column tests over the stored model layer."""
    return run_column_tests(model_tables(spark, layout))
