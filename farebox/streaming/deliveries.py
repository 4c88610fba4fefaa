"""Incremental contract split of deliveries as they land, with Structured Streaming.

A file stream watches a landed ``year=YYYY/month=MM`` root. Each micro-batch holds the
Parquet files that arrived since the last one; it is split by the same nine rules as
the batch build and appended to an accepted and a quarantined Parquet table.

Exactly once: every batch writes its rows under its own ``batch_id`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces what it wrote
before instead of adding a second copy. The stream's checkpoint records which files were
consumed, so a restart continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farebox.operators.contract import accept_trips, quarantine_trips, split_counts


def append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, in place of those it wrote before."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def split_batch(batch: DataFrame, batch_id: int, accepted_path: str, rejected_path: str) -> None:
    """Split one micro-batch into its accepted and quarantined partitions ``batch_id=<id>``.

    Running it again for the same id replaces that batch's rows, so a replayed batch is
    written once.
    """
    # Both outputs read the batch; keep it for the second write instead of rereading its
    # files (lost blocks are recomputed from the same files).
    batch.persist()
    try:
        append_batch(accept_trips(batch), batch_id, accepted_path)
        append_batch(quarantine_trips(batch), batch_id, rejected_path)
    finally:
        batch.unpersist()


def landed_stream(
    spark: SparkSession, landed_root: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The delivery files under ``landed_root`` as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landed_root)


def start_batches(
    stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint_location: str, available_now: bool
) -> StreamingQuery:
    """Start giving each micro-batch and its id to ``take``, once for all present files or for good."""
    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_contract_split(
    spark: SparkSession,
    landed_root: str,
    schema: StructType,
    accepted_path: str,
    rejected_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental split of ``landed_root`` and return the running query.

    ``schema`` is the delivery schema including the int ``year`` and ``month``
    partition columns. With ``available_now`` the query processes every file present
    and stops; otherwise it keeps watching for new files.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        split_batch(batch, batch_id, accepted_path, rejected_path)

    stream = landed_stream(spark, landed_root, schema, max_files_per_trigger)
    return start_batches(stream, split, checkpoint_location, available_now)


def split_totals(spark: SparkSession, accepted_path: str, rejected_path: str) -> DataFrame:
    """Per delivery month: rows the stream accepted and quarantined so far."""
    accepted = spark.read.parquet(accepted_path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("clean_rows"))
    rejected = spark.read.parquet(rejected_path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return accepted.join(rejected, ["year", "month"], "full").select(
        "year",
        "month",
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
    )


def reconcile_stream(spark: SparkSession, landed: DataFrame, accepted_path: str, rejected_path: str) -> DataFrame:
    """Per month: raw rows landed, rows the stream accepted and quarantined, and the difference."""
    raw = split_counts(landed, ["year", "month"]).select("year", "month", "raw_rows")
    out = raw.join(split_totals(spark, accepted_path, rejected_path), ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        "raw_rows",
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
    ).withColumn("difference", F.col("raw_rows") - F.col("clean_rows") - F.col("rejected_rows"))
