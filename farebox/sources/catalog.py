"""Named tables in the session catalog (``layer.table``), replaced as a whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.session import warehouse_dir


def ensure_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")


def clear_name(spark: SparkSession, schema: str, name: str, kind: str) -> None:
    """Drop what ``schema.name`` stands for unless it is of ``kind``: ``"VIEW"`` or ``"TABLE"``."""
    ensure_schema(spark, schema)
    if spark.catalog.tableExists(f"{schema}.{name}"):
        there = "VIEW" if spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "TABLE"
        if there != kind:
            spark.sql(f"DROP {there} `{schema}`.`{name}`")


def materialize_table(df: DataFrame, schema: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as ``schema.name``, replacing any earlier table of that name; read it back.

    Every version is written to a folder of its own, and the name is pointed at it only
    once it is complete. A failed write so leaves the earlier table in place, readers of
    that table keep their files, and any application on the warehouse can replace it,
    whether or not its catalog knows the earlier version. Superseded folders are left to
    the warehouse's own retention.
    """
    spark = df.sparkSession
    full = f"`{schema}`.`{name}`"
    location = f"{warehouse_dir(spark)}/{schema}.db/{name}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(location)
    clear_name(spark, schema, name, "TABLE")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(f"{schema}.{name}", path=location, source=fmt)
    return spark.table(full)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` (a model kept as a view) and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
