"""Readers for trip deliveries and the zone lookup.

* :func:`read_table` opens one stored table by name under a data folder.
* :func:`align_by_name` unions deliveries whose file schemas drifted: columns match by
  name ignoring case, a missing column is NULL, numeric types widen.
* :func:`scan_evolving` reads several delivery paths that may differ in schema.
* :func:`scan_partitioned` reads a landed ``year=YYYY/month=MM`` tree.
* :func:`read_zone_lookup` reads the zone lookup from Parquet or headered CSV.

All readers are lazy: Catalyst prunes columns and pushes filters into the Parquet
scans of whatever query consumes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.functions.clock import wall_clock_from_nanos
from farebox.sources import fs

# Delivery partition columns, kept last when schemas are aligned.
PARTITION_COLUMNS = ("year", "month")

# Meter time columns of yellow and green deliveries. Read as longs (nanosecond files
# under spark.sql.legacy.parquet.nanosAsLong), they are turned back into wall-clock times.
METER_TIME_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
)

# Typed columns of the zone lookup.
ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", LongType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def align_by_name(frames: Sequence[DataFrame], trailing: Iterable[str] = PARTITION_COLUMNS) -> DataFrame:
    """Union ``frames`` by column name, ignoring case, widening types.

    The result keeps the first frame's spelling and order; a column that only later
    frames have is placed before the ``trailing`` partition columns. Rows are kept as
    they are, duplicates included. Type widening is Spark's own set-operation coercion
    (int and bigint give bigint, bigint and double give double); incompatible types
    fail, as a contracted field must not change meaning silently.
    """
    if not frames:
        raise ValueError("align_by_name needs at least one DataFrame")
    # Match names case-insensitively whatever spark.sql.caseSensitive says: every frame
    # takes the first-seen spelling of each name before the union.
    spelling: dict[str, str] = {}
    for frame in frames:
        for name in frame.columns:
            spelling.setdefault(name.lower(), name)
    renamed = [f.select(*[F.col(f"`{c}`").alias(spelling[c.lower()]) for c in f.columns]) for f in frames]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed)
    trailing_lower = [t.lower() for t in trailing]
    names = unioned.columns
    head = [n for n in names if n.lower() not in trailing_lower]
    tail = [n for t in trailing_lower for n in names if n.lower() == t]
    return unioned.select(*head, *tail)


#: What Spark reports when files hold one column with types that it cannot merge.
_UNLIKE = ("CANNOT_MERGE_SCHEMAS", "CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE")


@dataclass(frozen=True)
class Scan:
    """Folders or files of one delivery path whose columns have the same types, read as one table."""

    root: str
    paths: tuple[str, ...]
    rows: DataFrame

    @property
    def whole(self) -> bool:
        """True if the scan reads everything under its root, also what is yet to come."""
        return self.paths == (self.root,)


def scan_options(spark: SparkSession, root: str) -> dict[str, str]:
    """Reader options for a part of ``root``: every file's columns, and partition values from its folders."""
    options = {"mergeSchema": "true", "pathGlobFilter": "*.parquet"}
    return options | ({"basePath": root} if fs.is_dir(spark, root) else {})


def literal_pattern(path: str) -> str:
    """``path`` for readers that take patterns, so that its own braces, stars and the like mean themselves."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


def _read(spark: SparkSession, root: str, paths: Sequence[str], schema: StructType | None = None) -> Scan:
    reader = spark.read.options(**scan_options(spark, root))
    return Scan(root, tuple(paths), (reader.schema(schema) if schema else reader).parquet(*map(literal_pattern, paths)))


def _split_scans(spark: SparkSession, root: str, paths: Sequence[str]) -> list[Scan]:
    """Scans of ``paths`` that Spark can each merge; where types differ, halves are tried by themselves."""
    try:
        return [_read(spark, root, paths)]
    except (PySparkException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):  # no Parquet file here
            return []
        if not any(name in str(error) for name in _UNLIKE):
            raise
        while len(paths) == 1:
            if not (paths := fs.children(spark, paths[0])):
                raise
        half = len(paths) // 2
        return _split_scans(spark, root, paths[:half]) + _split_scans(spark, root, paths[half:])


def _joined_schema(first: Scan, second: Scan) -> StructType | None:
    """The columns of both scans, or None if they differ in a type or only one of them reads single files."""
    if first.paths[0].endswith(".parquet") or second.paths[0].endswith(".parquet"):
        return None
    fields = {f.name.lower(): f for f in first.rows.schema}
    for field in second.rows.schema:
        if fields.setdefault(field.name.lower(), field).dataType != field.dataType:
            return None
    return StructType(list(fields.values()))


def uniform_scans(spark: SparkSession, root: str) -> list[Scan]:
    """As few scans as possible that together read every Parquet file under ``root``.

    Spark reads the footers in one distributed job and merges their columns. Only if types
    clash does the caller look at folders, and at single files only where one folder holds
    unlike ones. Deliveries of a kind lie next to each other, so the number of jobs depends on
    how often the types changed and not on the number of deliveries.
    """
    if not fs.exists(spark, root):
        return []
    scans: list[Scan] = []
    for scan in _split_scans(spark, root, [root]):
        schema = _joined_schema(scans[-1], scan) if scans else None
        if schema is not None:
            scan = _read(spark, root, scans.pop().paths + scan.paths, schema)
        scans.append(scan)
    return scans


def _wall_clock_times(df: DataFrame, names: Iterable[str]) -> DataFrame:
    wanted = {n.lower() for n in names}
    cols = [
        wall_clock_from_nanos(F.col(f"`{f.name}`")).alias(f.name)
        if f.name.lower() in wanted and isinstance(f.dataType, LongType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def delivery_scans(spark: SparkSession, paths: Sequence[str]) -> list[list[Scan]]:
    """The scans of each path; fails with ``FileNotFoundError`` where a path has no Parquet file."""
    if not paths:
        raise ValueError("Reading deliveries needs at least one path")
    found = [uniform_scans(spark, path) for path in paths]
    for path, scans in zip(paths, found, strict=True):
        if not scans:
            raise FileNotFoundError(f"No Parquet trip files under {path}")
    return found


def aligned_scans(scans: Iterable[Sequence[Scan]], time_columns: Iterable[str] = METER_TIME_COLUMNS) -> DataFrame:
    """The rows of all scans as one table."""
    return align_by_name([_wall_clock_times(scan.rows, time_columns) for own in scans for scan in own])


def scan_evolving(
    spark: SparkSession, paths: Sequence[str], time_columns: Iterable[str] = METER_TIME_COLUMNS
) -> DataFrame:
    """Read Parquet deliveries whose schemas drifted over time as one table.

    ``paths`` are tables, files or landed ``year=/month=`` roots, whose partition values
    become columns. Every file counts with its own schema, also within a folder: columns
    that only some files have are NULL in the others. Files with types that Spark cannot
    merge are read in scans of their own and aligned with :func:`align_by_name`.

    Deliveries written with nanosecond timestamps can only be read with
    ``spark.sql.legacy.parquet.nanosAsLong`` on; their ``time_columns`` then arrive as
    longs and are turned into ``timestamp_ntz`` before the groups are aligned.
    """
    return aligned_scans(delivery_scans(spark, paths), time_columns)


def scan_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.parquet`` file under a landed root, with ``year``/``month`` from the folders.

    Partition values are parsed as integers (``month=01`` gives 1), and deliveries whose
    schemas differ are aligned by name as in :func:`scan_evolving`. Files not ending in
    ``.parquet``, such as partial downloads, are ignored. Fails with
    ``FileNotFoundError`` when the root holds no Parquet file.
    """
    return scan_evolving(spark, [root])


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup with columns ``LocationID bigint, Borough, Zone, service_zone string``.

    Reads Parquet, or a headered CSV when ``fmt`` is ``"csv"`` or the path ends in
    ``.csv`` (double quotes escape quotes, as the published lookup file writes them).
    Rows and text are kept exactly as stored: duplicate ids, case, trailing spaces and
    NULLs. Fails with ``FileNotFoundError`` when the lookup is absent.
    """
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"Zone lookup not found: {path}")
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, escape='"', mode="FAILFAST")  # columns by their header
    else:
        raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA.fields])
