"""Release gates, column tests and the quality report.

Each gate yields one number, ``failed_rows``, and passes at 0; the number is not always
a count of trips. Gates are plain aggregates. :func:`run_quality_gates` evaluates all
nine without stopping at a failure and reads each table once: the six gates on the
clean table share one aggregate (scalar subqueries over the same aggregate are merged
by the optimizer), so only nine small numbers ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Gate names in registry order.
GATE_NAMES = [
    "silver_has_rows",
    "no_negative_amounts",
    "valid_trip_duration",
    "valid_distance",
    "location_keys_present",
    "trip_key_unique",
    "raw_rows_reconciled",
    "pickup_zones_resolved",
    "gold_marts_have_rows",
]

# Stored names of the three gold marts, as the report and row counts label them.
GOLD_MART_TABLES = ["gold.mart_hourly_demand", "gold.mart_zone_revenue", "gold.mart_airport_trips"]

# Limits the clean-table gates check (looser than, or different from, the contract).
MAX_GATE_DURATION = 360
MAX_GATE_DISTANCE = 100.0

PASS, FAIL = "PASS", "FAIL"


def _status(failed: Column) -> Column:
    return F.when(failed == 0, F.lit(PASS)).otherwise(F.lit(FAIL))


def _one(df: DataFrame, value: Column) -> DataFrame:
    return df.agg(value.cast("long").alias("failed_rows"))


# --- the clean-table measures shared by gates 1-6 -------------------------------------


def _clean_gate_measures() -> list[Column]:
    dur = F.col("duration_minutes")
    dist = F.col("trip_distance")
    return [
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("silver_has_rows"),
        F.count_if((F.col("total_amount") < 0) | (F.col("fare_amount") < 0)).alias("no_negative_amounts"),
        F.count_if((dur <= 0) | (dur > MAX_GATE_DURATION)).alias("valid_trip_duration"),
        F.count_if((dist <= 0) | (dist > MAX_GATE_DISTANCE)).alias("valid_distance"),
        F.count_if(F.col("pickup_location_id").isNull() | F.col("dropoff_location_id").isNull()).alias(
            "location_keys_present"
        ),
        F.count(F.lit(1)).alias("clean_rows"),
    ]


def silver_has_rows(clean: DataFrame) -> DataFrame:
    """1 if the clean table is empty, else 0."""
    return _one(clean, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))


def no_negative_amounts(clean: DataFrame) -> DataFrame:
    """Rows with a negative total or fare (NaN is not below 0; NULL does not count)."""
    return _one(clean, F.count_if((F.col("total_amount") < 0) | (F.col("fare_amount") < 0)))


def valid_trip_duration(clean: DataFrame) -> DataFrame:
    """Rows whose minute duration is <= 0 or > 360 (a trip inside one clock minute counts)."""
    dur = F.col("duration_minutes")
    return _one(clean, F.count_if((dur <= 0) | (dur > MAX_GATE_DURATION)))


def valid_distance(clean: DataFrame) -> DataFrame:
    """Rows whose distance is <= 0 or > 100."""
    dist = F.col("trip_distance")
    return _one(clean, F.count_if((dist <= 0) | (dist > MAX_GATE_DISTANCE)))


def location_keys_present(clean: DataFrame) -> DataFrame:
    """Rows missing either zone id."""
    return _one(clean, F.count_if(F.col("pickup_location_id").isNull() | F.col("dropoff_location_id").isNull()))


def trip_key_unique(clean: DataFrame) -> DataFrame:
    """Rows minus distinct non-NULL keys: surplus copies plus NULL keys."""
    per_key = clean.groupBy("trip_sk").agg(F.count(F.lit(1)).alias("trips"))
    return _one(per_key, F.coalesce(F.sum("trips"), F.lit(0)) - F.count("trip_sk"))


def raw_rows_reconciled(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """abs(raw rows - clean rows - rejected rows); pass ``raw`` freshly read from the source."""
    spark = raw.sparkSession
    diff = (
        raw.agg(F.count(F.lit(1))).scalar()
        - clean.agg(F.count(F.lit(1))).scalar()
        - rejected.agg(F.count(F.lit(1))).scalar()
    )
    return spark.range(1).select(F.abs(diff).cast("long").alias("failed_rows"))


def pickup_zones_resolved(zone_mart: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Zone mart rows whose pickup zone is exactly 'Unknown' (many trips in one row count once)."""
    return _one(zone_mart, F.count_if(F.col("pickup_zone") == F.lit(unknown)))


def gold_marts_have_rows(*marts: DataFrame) -> DataFrame:
    """1 if any of the marts has no rows, else 0."""
    spark = marts[0].sparkSession
    empties = [F.when(m.agg(F.count(F.lit(1))).scalar() == 0, 1).otherwise(0) for m in marts]
    return spark.range(1).select(F.greatest(*empties).cast("long").alias("failed_rows"))


def gate_rows(values: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of gate numbers into (name, status, failed_rows) rows.

    ``values`` has one column per gate, named as in :data:`GATE_NAMES`; the rows keep
    registry order through a ``position`` column.
    """
    present = [g for g in GATE_NAMES if g in values.columns]
    args = ", ".join(f"{i + 1}, '{g}', cast({g} as bigint)" for i, g in enumerate(present))
    rows = values.selectExpr(f"stack({len(present)}, {args}) as (position, name, failed_rows)")
    return rows.select(
        F.col("position").cast("int"),
        F.col("name").cast("string"),
        _status(F.col("failed_rows")).alias("status"),
        F.col("failed_rows").cast("long"),
    )


def run_quality_gates(
    raw: DataFrame,
    clean: DataFrame,
    rejected: DataFrame,
    hourly: DataFrame,
    zone: DataFrame,
    airport: DataFrame,
) -> DataFrame:
    """All nine gates as (name, status, failed_rows), in registry order (``position``).

    ``raw`` should be read afresh from the landed files so that rows delivered after the
    build show up in the reconciliation gate.
    """
    spark = clean.sparkSession
    clean_stats = clean.agg(*_clean_gate_measures())

    def clean_value(name: str) -> Column:
        return clean_stats.select(name).scalar()

    def count_of(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    values = spark.range(1).select(
        *[clean_value(g).alias(g) for g in GATE_NAMES[:5]],
        trip_key_unique(clean).scalar().alias("trip_key_unique"),  # apart: only keys and counts are shuffled
        F.abs(count_of(raw) - clean_value("clean_rows") - count_of(rejected)).alias("raw_rows_reconciled"),
        zone.agg(F.count_if(F.col("pickup_zone") == F.lit("Unknown"))).scalar().alias("pickup_zones_resolved"),
        F.greatest(*[F.when(count_of(m) == 0, 1).otherwise(0) for m in (hourly, zone, airport)]).alias(
            "gold_marts_have_rows"
        ),
    )
    return gate_rows(values)


def mart_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows) per mart; an empty mart gives 0, never a missing row."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in marts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.col("table_name").cast("string"), F.col("rows").cast("long"))


# --- column tests ------------------------------------------------------------------


def not_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_rows, status) for each column, from one aggregate pass.

    NaN is not NULL. Columns without NULLs still get a row with 0.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    args = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    rows = wide.selectExpr(f"stack({len(columns)}, {args}) as (column_name, null_rows)")
    return rows.select(
        F.col("column_name").cast("string"),
        F.col("null_rows").cast("long"),
        _status(F.col("null_rows")).alias("status"),
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """(value, n_records) for each non-NULL value of ``column`` held by more than one row."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def unique_tests(zones: DataFrame, column: str = "LocationID") -> DataFrame:
    """Lookup ids that occur more than once, with their number of records."""
    return repeated_values(zones, column).select(F.col("value").cast("long"), F.col("n_records").cast("long"))


# The model layer's column tests, in order: (model, column, test).
MODEL_COLUMN_TESTS = [
    ("stg_yellow_trips", "trip_sk", "not_null"),
    ("stg_yellow_trips", "trip_sk", "unique"),
    ("stg_yellow_trips", "pickup_at", "not_null"),
    ("stg_yellow_trips", "total_amount", "not_null"),
    ("int_trip_enriched", "trip_sk", "not_null"),
    ("int_trip_enriched", "trip_sk", "unique"),
    ("int_trip_enriched", "pickup_borough", "not_null"),
    ("mart_hourly_demand", "pickup_date", "not_null"),
    ("mart_hourly_demand", "pickup_hour", "not_null"),
    ("mart_hourly_demand", "trips", "not_null"),
    ("mart_zone_revenue", "pickup_zone", "not_null"),
    ("mart_zone_revenue", "gross_revenue", "not_null"),
    ("mart_airport_trips", "pickup_date", "not_null"),
]


def run_column_tests(models: Mapping[str, DataFrame], tests: Sequence[tuple[str, str, str]] = MODEL_COLUMN_TESTS) -> DataFrame:
    """(model, column_name, test, failed_rows, status) per test.

    not_null counts rows where the column is NULL; unique counts distinct non-NULL values
    held by more than one row (a value in three rows counts 1). All not_null tests of a
    model share one aggregate.
    """
    frames: list[DataFrame] = []
    for model in dict.fromkeys(m for m, _, _ in tests):
        df = models[model]
        nn = [c for m, c, t in tests if m == model and t == "not_null"]
        if nn:
            counts = not_null_counts(df, nn)
            frames.append(
                counts.select(
                    F.lit(model).alias("model"),
                    "column_name",
                    F.lit("not_null").alias("test"),
                    F.col("null_rows").alias("failed_rows"),
                )
            )
        for c in [c for m, c, t in tests if m == model and t == "unique"]:
            dupes = repeated_values(df, c).agg(F.count(F.lit(1)).alias("failed_rows"))
            frames.append(
                dupes.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "failed_rows")
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        F.col("model").cast("string"),
        F.col("column_name").cast("string"),
        F.col("test").cast("string"),
        F.col("failed_rows").cast("long"),
        _status(F.col("failed_rows")).alias("status"),
    )


# --- the report ----------------------------------------------------------------------

REPORT_METRICS = [
    "raw_rows",
    "clean_rows",
    "rejected_rows",
    "acceptance_rate_pct",
    "pickup_zones",
    "airport_trips",
    "gross_revenue",
]


def utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()


def quality_report(
    spark: SparkSession,
    gates: DataFrame,
    summary: DataFrame,
    mart_counts: DataFrame,
    generated_at: str | None = None,
) -> DataFrame:
    """One row: generated_at, overall status, ordered gate results, metrics, mart row counts.

    ``gates`` is :func:`run_quality_gates` output (with ``position``), ``summary`` the
    one-row run summary and ``mart_counts`` :func:`mart_row_counts` output. Every input is
    a handful of rows; they are folded into arrays, a struct and a map by aggregates.
    """
    checks = gates.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "name", "status", "failed_rows"))),
            lambda s: F.struct(s["name"].alias("name"), s["status"].alias("status"), s["failed_rows"].alias("failed_rows")),
        ).alias("checks"),
        F.when(F.count_if(F.col("status") != F.lit(PASS)) > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
    )
    metrics = summary.select(F.struct(*[F.col(m) for m in REPORT_METRICS]).alias("metrics"))
    counts = mart_counts.agg(F.map_from_entries(F.collect_list(F.struct("table_name", "rows"))).alias("mart_row_counts"))
    return spark.range(1).select(
        F.lit(generated_at or utc_now_iso()).alias("generated_at"),
        checks.select("status").scalar().alias("status"),
        checks.select("checks").scalar().alias("checks"),
        metrics.scalar().alias("metrics"),
        counts.scalar().alias("mart_row_counts"),
    )


def write_report_json(report: DataFrame, path: str) -> None:
    """Write the one-row report as JSON, keeping NULL fields as nulls."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
