"""Landing monthly deliveries into a ``<trip_type>/year=YYYY/month=MM`` Parquet tree.

* :func:`land_month` lands one month idempotently: a partition that already holds a
  non-empty Parquet file is skipped unless forced, an empty delivery fails before
  anything is written, and other partitions never change.
* :func:`land_all_months` lands every month present in a source, writing all missing
  months in one partitioned write; a rerun, or a run resumed after a stop, skips the
  months already landed.
* :func:`write_partitioned` replaces a whole root with ``year=/month=`` partitions.

Writes use Spark's dynamic partition overwrite: only the partitions present in the
data are replaced, and each is committed whole by the job commit, so a stopped run
leaves every partition either complete or absent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from farebox.sources import fs

TRIP_TYPES = ("yellow", "green", "fhvhv")

LANDING_SCHEMA = StructType(
    [
        StructField("trip_type", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
    ]
)

WRITTEN, SKIPPED = "written", "skipped"


def partition_path(root: str, trip_type: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/{trip_type}/year={year:04d}/month={month:02d}"


def _check(trip_type: str, year: int, month: int) -> None:
    if trip_type not in TRIP_TYPES:
        raise ValueError(f"trip_type must be one of {TRIP_TYPES}, got {trip_type!r}")
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    if int(year) < 1:
        raise ValueError(f"year must be positive, got {year}")


def _write_months(delivery: DataFrame, type_root: str, mode: str = "overwrite") -> None:
    """Write rows (with int ``year``, ``month``) under ``type_root`` as year=YYYY/month=MM."""
    data_cols = [c for c in delivery.columns if c not in ("year", "month")]
    out = delivery.select(
        *data_cols,
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
    )
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(type_root)
    )


def _partition_rows(spark: SparkSession, path: str) -> int:
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path).count()


def land_month(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    trip_type: str,
    year: int,
    month: int,
    force: bool = False,
) -> DataFrame:
    """Land the ``year``/``month`` delivery of ``source`` under ``root/trip_type``.

    ``source`` holds deliveries with int ``year`` and ``month`` columns (the filter on
    them reaches the Parquet scan). Returns one row: trip_type, year, month, status
    ('written' or 'skipped'), rows in the target partition afterwards. Raises
    ``ValueError`` on an empty delivery without writing anything.
    """
    _check(trip_type, year, month)
    target = partition_path(root, trip_type, year, month)
    if fs.has_file(spark, target, ".parquet") and not force:
        status, rows = SKIPPED, _partition_rows(spark, target)
    else:
        delivery = source.filter((F.col("year") == int(year)) & (F.col("month") == int(month)))
        if delivery.isEmpty():
            raise ValueError(f"Empty {trip_type} delivery for {year}-{month:02d}; nothing landed")
        _write_months(delivery, f"{root.rstrip('/')}/{trip_type}")
        status, rows = WRITTEN, _partition_rows(spark, target)
    return spark.createDataFrame([(trip_type, int(year), int(month), status, int(rows))], LANDING_SCHEMA)


def land_all_months(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | Sequence[DataFrame]],
    root: str,
    force: bool = False,
) -> DataFrame:
    """Land every (trip_type, year, month) delivery of ``sources``.

    ``sources`` maps a trip type to its delivery tables; a type may have several (for
    instance deliveries before and after a schema change), each landed with its own
    schema. A month must lie in one table of its type: landing it from two would lose the
    rows of one, so that raises ``ValueError`` before anything is written.

    Months are found with one aggregate per source (one row per month comes back to the
    driver). Months whose partition already holds a non-empty Parquet file are skipped
    unless ``force``; the rest of a trip type is written by a single partitioned job.
    Returns one row per month: trip_type, year, month, status, rows (for a written month
    its delivery row count, duplicates included; for a skipped one the rows its
    partition holds).
    """
    results = []
    pairs = [
        (trip_type, source)
        for trip_type, given in sources.items()
        for source in ([given] if isinstance(given, DataFrame) else list(given))
    ]
    found = []
    seen = set()
    for trip_type, source in pairs:
        _check(trip_type, 2000, 1)
        found.append(source.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")).collect())
        for m in found[-1]:
            if (key := (trip_type, m["year"], m["month"])) in seen:
                raise ValueError(f"Two {trip_type} tables hold deliveries of {m['year']}-{m['month']:02d}")
            seen.add(key)
    for (trip_type, source), months in zip(pairs, found, strict=True):
        todo, skipped = [], []
        for m in sorted(months, key=lambda r: (r["year"], r["month"])):
            key = (int(m["year"]), int(m["month"]))
            landed = fs.has_file(spark, partition_path(root, trip_type, *key), ".parquet")
            if landed and not force:
                skipped.append(key)
            else:
                todo.append(key)
                results.append((trip_type, *key, WRITTEN, int(m["rows"])))
        if skipped:
            # A skipped month reports what its partition holds, read in one aggregate.
            type_root = f"{root.rstrip('/')}/{trip_type}"
            held = {
                (int(r["year"]), int(r["month"])): int(r["rows"])
                for r in spark.read.option("pathGlobFilter", "*.parquet")
                .parquet(type_root)
                .groupBy("year", "month")
                .agg(F.count(F.lit(1)).alias("rows"))
                .collect()
            }
            results.extend((trip_type, *key, SKIPPED, held.get(key, 0)) for key in skipped)
        if todo:
            wanted = F.lit(False)
            for y, mo in todo:
                wanted = wanted | ((F.col("year") == y) & (F.col("month") == mo))
            _write_months(source.filter(wanted), f"{root.rstrip('/')}/{trip_type}")
    results.sort(key=lambda r: (r[0], r[1], r[2]))
    return spark.createDataFrame(results, LANDING_SCHEMA)


def land_tables(deliveries: Sequence[DataFrame], root: str) -> None:
    """Write whole delivery tables under a new ``root``, each with its own columns and types.

    A month that several tables hold gets the files of each. The tables are added to what lies
    there, so a stopped run is repeated with another root.
    """
    for delivery in deliveries:
        _write_months(delivery, root, "append")


def write_partitioned(df: DataFrame, root: str) -> None:
    """Write ``df`` as Parquet under ``root/year=YYYY/month=M``, replacing the root's content."""
    df.write.mode("overwrite").partitionBy("year", "month").parquet(root)
