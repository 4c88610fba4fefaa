"""Runnable jobs over a folder of stored tables, one per published query.

Each job takes a SparkSession and ``data_dir``, the folder holding the tables as
``<name>.parquet`` (``yellow_trips``, ``yellow_trips_drift``, ``green_trips``,
``taxi_zones``), runs the library's operators over the whole tables and returns a
DataFrame. Jobs whose definition includes storing a table write it to the session
catalog; jobs that write files (landing, exports, reports) use a fresh folder under
the session's warehouse directory unless one is given.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casting import to_int
from farebox.operators import audit, compare, contract, curate, durations, enrich, feed, fleet, forecast, marts, quality
from farebox.operators.keys import sequence_numbers
from farebox.plans import layers
from farebox.plans.drift_gate import DriftGate
from farebox.plans.incremental import IncrementalMarts
from farebox.plans.releases import Releases
from farebox.plans.trip_registry import TripRegistry
from farebox.session import warehouse_dir
from farebox.sources import landing, tables
from farebox.sources.catalog import materialize_table
from farebox.workspace import Workspace

YELLOW = "yellow_trips"
YELLOW_DRIFT = "yellow_trips_drift"
GREEN = "green_trips"
ZONES = "taxi_zones"


# --- inputs ---------------------------------------------------------------------


def _stored(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Store ``df`` as ``schema.name`` and return the stored table, read back by name."""
    return materialize_table(df, schema, name)


def _stored_clean(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The clean trips of ``raw`` stored as ``silver.yellow_trips_clean``; only that table stays."""
    with Workspace(spark, "clean") as work:
        return materialize_table(curate.clean_trips(raw, work=work), "silver", "yellow_trips_clean")


def _settled(df: DataFrame) -> DataFrame:
    """A handful of result rows (a summary, gate or test rows) as a local DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the warehouse for one run's files."""
    return f"{warehouse_dir(spark)}/farebox_runs/{label}-{uuid.uuid4().hex[:12]}"


def yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, YELLOW)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_lookup(spark, tables.table_path(data_dir, ZONES))


def yellow_paths(data_dir: str) -> list[str]:
    return [tables.table_path(data_dir, YELLOW), tables.table_path(data_dir, YELLOW_DRIFT)]


def all_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow delivery, before and after the schema change, aligned by name."""
    return tables.scan_evolving(spark, yellow_paths(data_dir))


def _accepted_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted yellow trips with the typed silver columns, without the surrogate key."""
    return curate.typed_trips(contract.accept_trips(yellow(spark, data_dir)))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.clean_trips(yellow(spark, data_dir))


# --- contract --------------------------------------------------------------------


def accept_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.accept_trips(yellow(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined yellow trips, stored as ``silver.yellow_trips_rejected``."""
    return _stored(contract.quarantine_trips(yellow(spark, data_dir)), "silver", "yellow_trips_rejected")


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.rejection_reason_counts(yellow(spark, data_dir))


def distinct_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.distinct_rejection_reasons(contract.quarantine_trips(yellow(spark, data_dir)))


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.split_counts(all_yellow(spark, data_dir), ["year", "month"])


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yellow delivery month: pickups in, before and after the month, and missing."""
    return feed.delivery_lateness(all_yellow(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yellow delivery month: rows, distinct rows and surplus copies."""
    return feed.duplicate_rows(all_yellow(spark, data_dir))


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every yellow delivery, with schema changes against the delivery before."""
    return feed.delivery_profile([tables.read_table(spark, data_dir, name) for name in (YELLOW, YELLOW_DRIFT)])


# --- silver ----------------------------------------------------------------------


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.conform_types(yellow(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.calendar_fields(yellow(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.trip_duration(yellow(spark, data_dir))


def airport_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.airport_flag(yellow(spark, data_dir))


def trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = contract.accept_trips(yellow(spark, data_dir))
    ids = accepted.select(
        F.col(contract.PICKUP_TS).cast("timestamp_ntz").alias("pickup_at"),
        to_int(accepted, "PULocationID").alias("pickup_location_id"),
        to_int(accepted, "DOLocationID").alias("dropoff_location_id"),
    )
    return sequence_numbers(ids, curate.KEY_ORDER, "trip_sk").select(
        "pickup_at", "pickup_location_id", "dropoff_location_id", "trip_sk"
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean yellow trips, stored as ``silver.yellow_trips_clean``."""
    return _stored_clean(spark, yellow(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.stage_trips(_clean(spark, data_dir))


def materialize_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean trips as ``silver.yellow_trips_clean`` and read them back by name."""
    return _stored_clean(spark, yellow(spark, data_dir))


# --- enrichment ------------------------------------------------------------------


def payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = yellow(spark, data_dir)
    typed = raw.select(to_int(raw, "payment_type").alias("payment_type"))
    return typed.select("payment_type", enrich.payment_method().alias("payment_method"))


def tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = contract.accept_trips(yellow(spark, data_dir))
    return accepted.select("tip_amount", "total_amount", enrich.tip_rate().alias("tip_rate"))


def lookup_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    named = enrich.lookup_pickup_zone(_accepted_typed(spark, data_dir), zones(spark, data_dir))
    return named.select("pickup_at", "pickup_location_id", "pickup_borough", "pickup_zone")


def lookup_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    named = enrich.lookup_both_zones(_accepted_typed(spark, data_dir), zones(spark, data_dir))
    return named.select(
        "pickup_at",
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips without the surrogate key, which no mart reads: no sort, no stored stage."""
    return enrich.enrich_columns(_accepted_typed(spark, data_dir), zones(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched yellow trips, stored as ``models.int_trip_enriched``."""
    with Workspace(spark, "enriched") as work:
        staged = curate.stage_trips(curate.clean_trips(yellow(spark, data_dir), work=work))
        return _stored(enrich.enrich_trips(staged, zones(spark, data_dir)), "models", "int_trip_enriched")


def unresolved_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unresolved_zone_ids(_accepted_typed(spark, data_dir), zones(spark, data_dir))


# --- marts -----------------------------------------------------------------------


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand of clean yellow trips, stored as ``gold.mart_hourly_demand``."""
    return _stored(marts.hourly_demand(_accepted_typed(spark, data_dir)), "gold", "mart_hourly_demand")


def zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone revenue of clean yellow trips, stored as ``gold.mart_zone_revenue``."""
    mart = marts.zone_revenue(_accepted_typed(spark, data_dir), zones(spark, data_dir))
    return _stored(mart, "gold", "mart_zone_revenue")


def airport_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily airport trips of clean yellow trips, stored as ``gold.mart_airport_trips``."""
    return _stored(marts.airport_daily(_accepted_typed(spark, data_dir)), "gold", "mart_airport_trips")


def airport_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.airport_by_zone(_enriched(spark, data_dir))


def hourly_demand_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_demand_enriched(_enriched(spark, data_dir))


def zone_revenue_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_revenue_enriched(_enriched(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row run summary over yellow trips, stored as ``gold.pipeline_run_summary``."""
    raw = yellow(spark, data_dir)
    summary = marts.run_summary(raw, curate.typed_trips(contract.accept_trips(raw)), contract.quarantine_trips(raw))
    return _settled(materialize_table(summary, "gold", "pipeline_run_summary"))


def distinct_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.distinct_pickup_zones(_accepted_typed(spark, data_dir))


def revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = marts.zone_revenue(_accepted_typed(spark, data_dir), zones(spark, data_dir))
    return marts.revenue_leaderboard(mart)


def hourly_demand_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_demand_chronological(marts.hourly_demand(_accepted_typed(spark, data_dir)))


# --- comparisons and forecast ------------------------------------------------------


def _all_accepted_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted typed trips of every yellow delivery, before and after the schema change."""
    return curate.typed_trips(contract.accept_trips(all_yellow(spark, data_dir)))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows between named zones over every yellow delivery."""
    return compare.zone_flows(enrich.enrich_columns(_all_accepted_typed(spark, data_dir), zones(spark, data_dir)))


def fleet_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow against green trips per pickup zone.

    Both types pass the same contract; their trips are stored as ``silver.cab_trips_clean``
    and ``silver.cab_trips_rejected``, each with its ``cab_type``.
    """
    green = tables.read_table(spark, data_dir, GREEN).withColumnsRenamed(
        {"lpep_pickup_datetime": contract.PICKUP_TS, "lpep_dropoff_datetime": contract.DROPOFF_TS}
    )
    clean, rejected = [], []
    for cab, raw in (("yellow", all_yellow(spark, data_dir)), ("green", green)):
        clean.append(curate.typed_trips(contract.accept_trips(raw)).withColumn("cab_type", F.lit(cab)))
        rejected.append(contract.quarantine_trips(raw).withColumn("cab_type", F.lit(cab)))
    _stored(tables.align_by_name(rejected), "silver", "cab_trips_rejected")
    stored = _stored(clean[0].unionByName(clean[1]), "silver", "cab_trips_clean")
    return compare.fleet_comparison(stored, zones(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart figures that the deliveries after the schema change add to or restate in the release before."""
    lookup = zones(spark, data_dir)
    return compare.release_changes(
        _marts_of(_accepted_typed(spark, data_dir), lookup), _marts_of(_all_accepted_typed(spark, data_dir), lookup)
    )


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and real trips for every hour of the latest yellow delivery month."""
    return forecast.forecast_hourly_demand(yellow(spark, data_dir))


def demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of every yellow delivery for the city, its zones, and the days and hours of both."""
    return marts.demand_levels_from_parts(marts.trip_parts(_all_accepted_typed(spark, data_dir)))


def estimate_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated and real minutes for every trip of the latest yellow delivery."""
    return durations.estimate_trip_minutes(all_yellow(spark, data_dir))


def cabs_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every yellow delivery under way at once, per pickup zone and hour and for the city."""
    return fleet.cabs_in_use(_all_accepted_typed(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every yellow delivery that cost over three times their route's median fare."""
    return audit.fare_outliers(all_yellow(spark, data_dir))


# --- gates and tests -------------------------------------------------------------


def silver_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_has_rows(_accepted_typed(spark, data_dir))


def no_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.no_negative_amounts(_accepted_typed(spark, data_dir))


def valid_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_trip_duration(_accepted_typed(spark, data_dir))


def valid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_distance(_accepted_typed(spark, data_dir))


def location_keys_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.location_keys_present(_accepted_typed(spark, data_dir))


def trip_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_key_unique(_clean(spark, data_dir))


def raw_rows_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = yellow(spark, data_dir)
    return quality.raw_rows_reconciled(
        yellow(spark, data_dir), contract.accept_trips(raw), contract.quarantine_trips(raw)
    )


def _marts_of(typed: DataFrame, zone_lookup: DataFrame) -> dict[str, DataFrame]:
    return {
        "mart_hourly_demand": marts.hourly_demand(typed),
        "mart_zone_revenue": marts.zone_revenue(typed, zone_lookup),
        "mart_airport_trips": marts.airport_daily(typed),
    }


def _gold_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    built = _marts_of(_accepted_typed(spark, data_dir), zones(spark, data_dir))
    return {f"gold.{name}": mart for name, mart in built.items()}


def pickup_zones_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pickup_zones_resolved(marts.zone_revenue(_accepted_typed(spark, data_dir), zones(spark, data_dir)))


def gold_marts_have_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gold_marts_have_rows(*_gold_marts(spark, data_dir).values())


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mart_row_counts(_gold_marts(spark, data_dir))


def _gates_and_layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw = yellow(spark, data_dir)
    clean = curate.clean_trips(raw)
    rejected = contract.quarantine_trips(raw)
    hourly = marts.hourly_demand(clean)
    zone = marts.zone_revenue(clean, zones(spark, data_dir))
    airport = marts.airport_daily(clean)
    gates = quality.run_quality_gates(yellow(spark, data_dir), clean, rejected, hourly, zone, airport)
    summary = marts.run_summary(raw, clean, rejected)
    counts = quality.mart_row_counts(
        {"gold.mart_hourly_demand": hourly, "gold.mart_zone_revenue": zone, "gold.mart_airport_trips": airport}
    )
    return gates, summary, counts


def run_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    gates, _, _ = _gates_and_layers(spark, data_dir)
    return gates.select("name", "status", "failed_rows")


def quality_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """The quality report over yellow trips, also written as JSON (to a fresh folder by default)."""
    gates, summary, counts = _gates_and_layers(spark, data_dir)
    report = quality.quality_report(spark, gates, summary, counts)
    path = report_path or run_folder(spark, "quality_report")
    quality.write_report_json(report, path)
    return spark.read.schema(report.schema).json(path)


def not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_counts(_clean(spark, data_dir))


def unique_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_tests(zones(spark, data_dir))


# --- sources and sinks -------------------------------------------------------------


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones(spark, data_dir)


def scan_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_yellow(spark, data_dir)


def write_partitioned(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write yellow trips under ``root/year=/month=`` (a fresh folder by default) and read them back."""
    root = root or run_folder(spark, "write_partitioned")
    landing.write_partitioned(yellow(spark, data_dir), root)
    return tables.scan_partitioned(spark, root)


def _delivery_sources(spark: SparkSession, data_dir: str) -> dict[str, list[DataFrame]]:
    return {
        "yellow": [yellow(spark, data_dir), tables.read_table(spark, data_dir, YELLOW_DRIFT)],
        "green": [tables.read_table(spark, data_dir, GREEN)],
    }


def land_all_months(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every yellow and green delivery month under ``root`` (a fresh folder by default)."""
    return landing.land_all_months(spark, _delivery_sources(spark, data_dir), root or run_folder(spark, "landing"))


def land_month(
    spark: SparkSession,
    data_dir: str,
    trip_type: str = "yellow",
    year: int | None = None,
    month: int | None = None,
    root: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Land one delivery month (by default the earliest yellow one) under ``root``."""
    candidates = _delivery_sources(spark, data_dir).get(trip_type, [])
    if year is None or month is None:
        if not candidates:
            raise ValueError(f"No source for trip type {trip_type!r}; give year and month")
        first = candidates[0].agg(F.min(F.struct("year", "month")).alias("m")).first()["m"]
        year, month = int(first["year"]), int(first["month"])
    wanted = (F.col("year") == year) & (F.col("month") == month)
    holding = [c for c in candidates if not c.where(wanted).isEmpty()]
    if len(holding) > 1:
        raise ValueError(f"Two {trip_type} tables hold deliveries of {year}-{month:02d}")
    source = next(iter(holding or candidates), None) or spark.createDataFrame([], "year int, month int")
    return landing.land_month(spark, source, root or run_folder(spark, "landing"), trip_type, year, month, force)


def scan_partitioned(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land yellow trips month by month, then read the landed tree back."""
    root = root or run_folder(spark, "scan_partitioned")
    landing.land_all_months(spark, {"yellow": yellow(spark, data_dir)}, root)
    return tables.scan_partitioned(spark, f"{root}/yellow")


def bronze_layer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every yellow delivery under one new root and read it by name, across the schema change."""
    root = root or run_folder(spark, "bronze")
    landing.land_tables([tables.read_table(spark, data_dir, name) for name in (YELLOW, YELLOW_DRIFT)], root)
    layers.build_bronze(spark, [root], tables.table_path(data_dir, ZONES))
    return spark.table("bronze.yellow_trips")


# --- end-to-end ------------------------------------------------------------------


def build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from every yellow delivery and the zone lookup; the stored run summary."""
    return _settled(layers.build_layers(spark, yellow_paths(data_dir), tables.table_path(data_dir, ZONES)))


def gated_release(
    spark: SparkSession, data_dir: str, report_path: str | None = None, export_dir: str | None = None
) -> DataFrame:
    """Build, gate, report and (on a pass) export; the nine gate rows either way.

    A failing gate ends the release without exporting; the gate rows are returned so
    the caller sees which gates failed.
    """
    report_path = report_path or run_folder(spark, "quality_report")
    export_dir = export_dir or run_folder(spark, "exports")
    try:
        return layers.gated_release(
            spark, yellow_paths(data_dir), tables.table_path(data_dir, ZONES), report_path, export_dir
        )
    except layers.GateFailure as failure:
        return failure.gates


def export_marts(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Build the layers from yellow trips, then export marts and summary as CSV."""
    layers.build_layers(spark, [tables.table_path(data_dir, YELLOW)], tables.table_path(data_dir, ZONES))
    return layers.export_marts(spark, export_dir or run_folder(spark, "exports"))


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _stored_clean(spark, all_yellow(spark, data_dir))
    return layers.build_models(spark, clean, zones(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model layer over clean trips of every yellow delivery; rows per model."""
    return _models(spark, data_dir)


def run_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model layer, then run its thirteen column tests."""
    _models(spark, data_dir)
    return _settled(layers.column_tests(spark))


# --- incremental ---------------------------------------------------------------------


def _deliveries(raw: DataFrame) -> list[tuple[int, int, DataFrame]]:
    """``year, month, trips`` of every delivery, earliest first; the filters reach the Parquet scan."""
    months = sorted((int(r["year"]), int(r["month"])) for r in raw.select("year", "month").distinct().collect())
    return [(y, m, raw.where((F.col("year") == y) & (F.col("month") == m))) for y, m in months]


def incremental_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the three gold marts up to date delivery by delivery; the hourly mart after the last one."""
    marts_so_far = IncrementalMarts(spark, root or run_folder(spark, "mart_parts"), zones(spark, data_dir))
    hourly = None
    for year, month, delivery in _deliveries(all_yellow(spark, data_dir)):
        marts_so_far.take(delivery, year, month)
        hourly = marts_so_far.publish()
    return hourly if hourly is not None else hourly_demand(spark, data_dir)


def _land_in_waves(spark: SparkSession, source: DataFrame, root: str) -> Iterator[str]:
    """Land the first half of the delivery months, then the rest; the landed root after each."""
    months = sorted((r["year"], r["month"]) for r in source.select("year", "month").distinct().collect())
    half = (len(months) + 1) // 2
    for wave in (months[:half], months[half:]):
        arriving = F.lit(False)
        for year, month in wave:
            arriving = arriving | ((F.col("year") == year) & (F.col("month") == month))
        landing.land_all_months(spark, {"yellow": source.filter(arriving)}, f"{root}/landed")
        yield f"{root}/landed/yellow"


def incremental_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land yellow deliveries in two waves and split each arrival with the streaming job.

    The first half of the months is landed and consumed, then the rest; the stream
    restarts from its checkpoint and takes only files it has not consumed before. Deliveries
    before and after the schema change land with the same columns. The result is the
    per-month reconciliation of landed rows against what the stream accepted and
    quarantined, which must equal the batch split of the same rows.
    """
    from farebox.streaming.deliveries import reconcile_stream, start_contract_split

    root = root or run_folder(spark, "incremental")
    source = all_yellow(spark, data_dir)
    for landed_root in _land_in_waves(spark, source, root):
        start_contract_split(
            spark, landed_root, source.schema, f"{root}/accepted", f"{root}/rejected", f"{root}/checkpoint"
        ).awaitTermination()
    landed = tables.scan_partitioned(spark, landed_root)
    return reconcile_stream(spark, landed, f"{root}/accepted", f"{root}/rejected")


def live_zone_balance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Follow every yellow delivery as a stream; cabs that left and reached each zone, by hour.

    The deliveries land in two waves, and the stream stops in between and goes on.
    """
    from farebox.streaming.zone_balance import start_zone_balance, zone_balance

    root = root or run_folder(spark, "zone_balance")
    source = all_yellow(spark, data_dir)
    for landed_root in _land_in_waves(spark, source, root):
        start_zone_balance(
            spark, landed_root, source.schema, f"{root}/movements", f"{root}/checkpoint"
        ).awaitTermination()
    return zone_balance(spark, f"{root}/movements")


def stable_trip_keys(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lasting keys for the accepted trips of every yellow delivery, given as the deliveries arrive."""
    registry = TripRegistry(spark, root or run_folder(spark, "trip_keys"))
    raw = all_yellow(spark, data_dir)
    deliveries = _deliveries(raw)
    for year, month, delivery in deliveries:
        registry.take(delivery, year, month)
    if not deliveries:
        registry.take(raw, 1, 1)
    return registry.keys()


def versioned_release(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish a release from the yellow trips and one from all yellow deliveries; the tables of both."""
    releases = Releases(spark, root or run_folder(spark, "releases"))
    for raw in (yellow(spark, data_dir), all_yellow(spark, data_dir)):
        releases.publish(raw, zones(spark, data_dir))
    return _settled(releases.contents())


def drift_gate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Judge every yellow delivery, as it arrives, by the distributions of the ones before it."""
    gate = DriftGate(spark, root or run_folder(spark, "drift"))
    judged = spark.createDataFrame([], "year int, month int, column_name string, value_count long, shift double, status string")
    for year, month, delivery in _deliveries(all_yellow(spark, data_dir)):
        judged = judged.unionByName(gate.judge(delivery, year, month))
    return _settled(judged)
