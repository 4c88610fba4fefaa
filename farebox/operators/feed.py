"""Checks on the delivery feed itself: how late rows arrive and how many are sent twice.

A monthly delivery carries trips whose pickup lies before its month (records that
arrived late), after it (meter clock faults) or nowhere (missing pickup time), and some
records are sent twice. Neither is a contract violation, but both explain why marts
show hours outside a delivery month and why counts exceed trips taken. A profile of
every column shows how values and schemas drift from one delivery to the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.operators.contract import PICKUP_TS
from farebox.workspace import settled

DELIVERY_KEYS = ["year", "month"]

# Rows that one task compares with each other to find repeated ones.
ROWS_COMPARED = 500_000

COPIES, ROW_HASH = "_copies", "_row_hash"


def delivery_lateness(raw: DataFrame, pickup: str = PICKUP_TS) -> DataFrame:
    """Per delivery month: rows whose pickup falls in, before or after that month, or is missing.

    ``max_days_late`` is the largest number of days from a late pickup's date to the
    first day of the delivery month (NULL when no row is late).
    """
    month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    next_month = F.add_months(month_start, 1)
    day = F.col(pickup).cast("date")
    late = day < month_start
    return (
        raw.groupBy(*DELIVERY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if((day >= month_start) & (day < next_month)).alias("in_month_rows"),
            F.count_if(late).alias("late_rows"),
            F.count_if(day >= next_month).alias("future_rows"),
            F.count_if(F.col(pickup).isNull()).alias("missing_pickup_rows"),
            F.max(F.when(late, F.datediff(month_start, day))).cast("int").alias("max_days_late"),
        )
    )


def _counted_copies(raw: DataFrame) -> DataFrame:
    """The distinct rows of every batch with their number of copies, in memory that one batch needs."""
    columns = raw.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Counted by place: names may repeat or clash with that of the count.
            table = pa.Table.from_batches([batch]).rename_columns([str(place) for place in range(len(columns))])
            found = table.group_by(table.column_names).aggregate([([], "count_all")])
            yield from found.select([*table.column_names, "count_all"]).rename_columns([*columns, COPIES]).to_batches()

    return raw.mapInArrow(count, StructType([*raw.schema.fields, StructField(COPIES, LongType())]))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per delivery month: rows, distinct rows and surplus copies of identical rows.

    Rows are compared on every column (NULLs equal). Copies are counted per batch before
    the shuffle, so even one record repeated a third of a month is no burden to one task. Then
    every task compares about ``ROWS_COMPARED`` rows, however many there are in all.
    """
    columns = [F.col(f"`{name}`") for name in raw.columns]
    tasks = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // ROWS_COMPARED))
    dealt = _counted_copies(raw).withColumn(ROW_HASH, F.xxhash64(*columns)).repartition(tasks, ROW_HASH)
    copies = dealt.groupBy(ROW_HASH, *columns).agg(F.sum(COPIES).alias(COPIES))
    return (
        copies.groupBy(*DELIVERY_KEYS)
        .agg(F.sum(COPIES).alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("surplus_copies", F.col("raw_rows") - F.col("distinct_rows"))
        .select(
            *DELIVERY_KEYS,
            F.col("raw_rows").cast("long"),
            F.col("distinct_rows").cast("long"),
            F.col("surplus_copies").cast("long"),
        )
    )


def _column_figures(delivered: DataFrame) -> DataFrame:
    """Per delivery and column: type, rows, NULL rows and the exact number of distinct values.

    Every value becomes a short row of its own and equal ones are counted before the
    shuffle, so a column with few values costs little and no row carries all columns.
    """
    values = []
    for f in delivered.schema.fields:
        if f.name.lower() in ("year", "month"):
            continue
        value = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            value = value + F.lit(0).cast(f.dataType)  # -0.0 becomes 0.0
        values.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                value.cast("string").alias("value"),
            )
        )
    keys = ["year", "month", "column_name", "data_type"]
    return (
        delivered.select("year", "month", F.inline(F.array(*values)))
        .groupBy(*keys, "value")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("times"))), F.lit(0)).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )
    )


def delivery_profile(tables: Sequence[DataFrame]) -> DataFrame:
    """Profile of every column of every delivery, and how its schema changed since the one before.

    Each of ``tables`` holds whole deliveries (``year``, ``month``) with columns and types of
    its own. Names match without regard to case and are spelled as in the first table that
    has them. A column that only the delivery before has is 'dropped': no type, all rows NULL.
    """
    spelling: dict[str, str] = {}
    for name in (name for table in tables for name in table.columns):
        spelling.setdefault(name.lower(), name)
    spelled = [t.select(*[F.col(f"`{c}`").alias(spelling[c.lower()]) for c in t.columns]) for t in tables]
    figures = settled(reduce(DataFrame.unionByName, [_column_figures(t) for t in spelled]), "profile")
    # One row per delivery and column from here on.
    figures = figures.withColumn("delivery", F.dense_rank().over(Window.orderBy("year", "month")))
    deliveries = figures.groupBy("delivery", "year", "month").agg(F.max("rows").alias("all_rows"))
    before = figures.select((F.col("delivery") + 1).alias("delivery"), "column_name", F.col("data_type").alias("type_before"))
    both = figures.drop("year", "month").join(before, ["delivery", "column_name"], "full").join(deliveries, "delivery")
    change = (
        F.when(F.col("delivery") == 1, "first")
        .when(F.col("type_before").isNull(), "added")
        .when(F.col("data_type").isNull(), "dropped")
        .when(F.col("data_type") != F.col("type_before"), "retyped")
        .otherwise("same")
    )
    return both.select(
        "year",
        "month",
        "column_name",
        "data_type",
        F.col("all_rows").alias("rows"),
        F.coalesce("null_rows", "all_rows").alias("null_rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        change.alias("change"),
    )
