"""Helpers to compare query results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

# Tables a reference query may read, registered under these names.
TABLES = ("yellow_trips", "yellow_trips_drift", "green_trips", "taxi_zones")


def duckdb_rows(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a private in-process DuckDB with the tables as views; (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    try:
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows: Iterable[Iterable]) -> Counter:
    """Rows as a multiset of normalized tuples (floats to 9 places, times as ISO text)."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df: DataFrame, sql: str, data_dir: str) -> str | None:
    """None when the Spark result and the SQL agree as multisets (column names included)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return None
    only_s = list((a - b).items())[:3]
    only_d = list((b - a).items())[:3]
    return f"{sum((a - b).values())} rows only in spark e.g. {only_s}; {sum((b - a).values())} only in sql e.g. {only_d}"
