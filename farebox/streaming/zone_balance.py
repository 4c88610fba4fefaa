"""Cabs that left and reached each zone, hour by hour, kept current while trips arrive.

A file stream watches a landed ``year=YYYY/month=MM`` root. Every micro-batch leaves its own
departures and arrivals per zone and hour, and the balance is their sum. A late trip therefore
corrects its hours however old they are, and no state has to be held for hours long past. A
batch replayed after a failure replaces its sums, so no trip counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farebox.functions.casting import to_int
from farebox.functions.clock import hour_start
from farebox.operators.contract import DROPOFF_TS, PICKUP_TS, accept_trips
from farebox.streaming.deliveries import append_batch, landed_stream, start_batches


def zone_movements(raw: DataFrame) -> DataFrame:
    """``location_id, hour_start, pickups, dropoffs`` of the accepted trips among ``raw``.

    A trip counts as a pickup where and when it started and as a dropoff where and when it
    ended. Repeated rows count each.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def movement(zone: str, ts: str, pickups: Column, dropoffs: Column) -> Column:
        return F.struct(
            to_int(raw, zone).alias("location_id"),
            hour_start(ts).alias("hour_start"),
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
        )

    ends = F.array(movement("PULocationID", PICKUP_TS, one, none), movement("DOLocationID", DROPOFF_TS, none, one))
    return _summed(accept_trips(raw).select(F.inline(ends)))


def _summed(movements: DataFrame) -> DataFrame:
    return movements.groupBy("location_id", "hour_start").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )


def start_zone_balance(
    spark: SparkSession,
    landed_root: str,
    schema: StructType,
    movements_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start following ``landed_root`` and return the running query.

    With ``available_now`` it takes every file present and stops; otherwise it keeps watching.
    Started again with the same checkpoint, it goes on where it stopped.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        append_batch(zone_movements(batch), batch_id, movements_path)

    stream = landed_stream(spark, landed_root, schema, max_files_per_trigger)
    return start_batches(stream, count, checkpoint_location, available_now)


def zone_balance(spark: SparkSession, movements_path: str) -> DataFrame:
    """``location_id, hour_start, pickups, dropoffs, net_cabs`` from all trips followed so far.

    ``net_cabs`` is positive where more cabs arrived than left.
    """
    total = _summed(spark.read.parquet(movements_path))
    return total.withColumn("net_cabs", F.col("dropoffs") - F.col("pickups"))
