"""Export marts as headered, comma-separated files in their published row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, TimestampNTZType, TimestampType


def plain_number(c: Column) -> Column:
    """A double as text in plain decimal notation (never exponent form); NULL stays NULL.

    The value is taken as its shortest decimal form, then trailing zeros are dropped:
    12345678.9 prints as ``12345678.9``, 0.0001 as ``0.0001``. NaN and infinities print
    as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    text = c.cast("decimal(38,12)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    special = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(special, c.cast("string")).otherwise(trimmed)


def csv_ready(df: DataFrame) -> DataFrame:
    """Cast every column to text as the export writes it: plain decimals, ISO times."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType, DecimalType)):
            cols.append(plain_number(c.cast("double")).alias(f.name))
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write ``df`` to ``path`` as one headered CSV file, rows in ``order_by`` order.

    Meant for marts and summaries, whose size is bounded by their grain: the sorted
    rows are gathered into a single file so readers see them in published order.
    Double quotes quote fields; NULL is an empty field. Earlier content is replaced.
    """
    one = df.repartition(1)
    # Sorted on the typed values; text keeps its outer spaces.
    out = csv_ready(one.sortWithinPartitions(*order_by) if order_by else one)
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def count_csv_rows(spark: SparkSession, path: str) -> int:
    """Data lines of a headered CSV export (the header excluded)."""
    return spark.read.option("header", "true").csv(path).count()
