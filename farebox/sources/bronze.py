"""The bronze layer: raw deliveries readable by name, straight from the files they came in.

The name stands for a view with one branch for every run of months whose files have the same
column types. A branch reads a range of months and not a list of files, and the ranges leave no
gap: the first starts before all months, the last never ends. A month landed later so appears
at the next read, without a copy of any trip. If it also brings new columns or types, naming
the deliveries again takes those in.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from farebox.sources.catalog import clear_name
from farebox.sources.tables import Scan, aligned_scans, delivery_scans, literal_pattern, scan_options

_MONTH_FOLDER = re.compile(r"/year=(\d{4})(?:/month=(\d{2}))?$")
FIRST_MONTH, LAST_MONTH = 0, 999_999  # as YYYYMM


def _digits_between(first: str, last: str) -> list[list[str]]:
    """Numbers of equal length from ``first`` to ``last`` as patterns, one item for each digit."""
    if not first:
        return [[]]
    if first[0] == last[0]:
        return [[first[0], *rest] for rest in _digits_between(first[1:], last[1:])]
    more = len(first) - 1
    found = [[first[0], *rest] for rest in _digits_between(first[1:], "9" * more)]
    if int(last[0]) - int(first[0]) > 1:
        found.append([f"[{int(first[0]) + 1}-{int(last[0]) - 1}]", *["[0-9]"] * more])
    return found + [[last[0], *rest] for rest in _digits_between("0" * more, last[1:])]


def month_pattern(first: int, last: int) -> str:
    """The ``year=YYYY/month=MM`` folders from ``first`` to ``last``, given as YYYYMM."""
    digits = _digits_between(f"{first:06d}", f"{last:06d}")
    return "{" + ",".join(f"year={''.join(d[:4])}/month={''.join(d[4:])}" for d in digits) + "}"


def _patterns(scans: Sequence[Scan]) -> list[str]:
    """One path pattern for each scan of a root; month folders are covered as ranges without gaps."""
    found, after = [], FIRST_MONTH
    for number, scan in enumerate(scans):
        months = [_MONTH_FOLDER.search(path) for path in scan.paths]
        if scan.whole:
            found.append(literal_pattern(scan.root))
        elif all(months):
            last = months[-1]
            until = int(last[1]) * 100 + int(last[2] or 99)
            found.append(f"{literal_pattern(scan.root)}/{month_pattern(after, LAST_MONTH if number == len(scans) - 1 else until)}")
            after = until + 1
        else:
            inner = [literal_pattern(path[len(scan.root.rstrip("/")) + 1 :]) for path in scan.paths]
            found.append(f"{literal_pattern(scan.root)}/{{{','.join(inner)}}}")
            if inside := _MONTH_FOLDER.search(scan.paths[-1].rpartition("/")[0]):
                after = int(inside[1]) * 100 + int(inside[2] or 99) + 1
    return found


def _columns(scan: Scan, wanted: StructType) -> str:
    """The wanted columns by name and type, NULL where the scan lacks them."""
    there = {field.name.lower(): field for field in scan.rows.schema}
    columns = []
    for field in wanted:
        own = there.get(field.name.lower())
        value = f"`{own.name}`" if own else "NULL"
        if own and isinstance(own.dataType, LongType) and isinstance(field.dataType, TimestampNTZType):
            # Nanoseconds, as files written by pandas hold them.
            value = f"timestampadd(MICROSECOND, ({value} - pmod({value}, 1000)) div 1000, TIMESTAMP_NTZ'1970-01-01')"
        columns.append(f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`")
    return ", ".join(columns)


def name_deliveries(spark: SparkSession, roots: Sequence[str], schema: str = "bronze", name: str = "yellow_trips") -> DataFrame:
    """Make every delivery under ``roots`` readable as ``schema.name`` and return the rows there now.

    ``roots`` are landed ``year=YYYY/month=MM`` trees, tables or files. Columns align as in
    :func:`~farebox.sources.tables.scan_evolving`; files not ending in ``.parquet`` are ignored.
    Where one month holds files of unlike types, those files are named one by one, and more
    files of that month need a new call. Fails with ``FileNotFoundError`` without any trips.
    """
    found = delivery_scans(spark, roots)
    rows, selects = aligned_scans(found), []
    for root, scans in zip(roots, found, strict=True):
        quoted = [f"'{key}' = '{value.replace(chr(39), chr(92) + chr(39))}'" for key, value in scan_options(spark, root).items()]
        for scan, pattern in zip(scans, _patterns(scans), strict=True):
            selects.append(f"SELECT {_columns(scan, rows.schema)} FROM parquet.`{pattern}` WITH ({', '.join(quoted)})")
    clear_name(spark, schema, name, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS " + " UNION ALL ".join(selects))
    return rows
