"""How many trips are under way at once, to size the fleet for each hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import wall_clock_micros

HOUR = 3_600_000_000  # microseconds


def _div(number: Column, by: int) -> Column:
    return F.call_function("div", number - F.pmod(number, F.lit(by)), F.lit(by))


def cabs_in_use(trips: DataFrame) -> DataFrame:
    """Greatest and mean number of trips under way, per pickup zone and clock hour and for all zones.

    ``trips`` holds ``pickup_at, dropoff_at, pickup_location_id``; a trip runs from its pickup up
    to its dropoff, which no longer counts. The row of all zones has a NULL zone. Each hour
    starts with the trips already under way, so hours are summed apart; and changes at the same
    moment are added up first, so a busy hour is a short list of moments and not of trips.
    """
    start, end = wall_clock_micros("pickup_at"), wall_clock_micros("dropoff_at")
    hours = (
        trips.select(F.col("pickup_location_id").alias("zone"), start.alias("start"), end.alias("end"))
        .where("end > start")
        .withColumn("hour", F.explode(F.sequence(_div(F.col("start"), HOUR), _div(F.col("end") - 1, HOUR))))
    )
    begin = F.greatest("start", F.col("hour") * HOUR)
    stop = F.least("end", (F.col("hour") + 1) * HOUR)
    changes = F.array(
        F.struct(begin.alias("at"), F.lit(1).cast("long").alias("change"), (stop - begin).alias("spent")),
        F.struct(stop.alias("at"), F.lit(-1).cast("long").alias("change"), F.lit(0).cast("long").alias("spent")),
    )
    sums = [F.sum("change").alias("change"), F.sum("spent").alias("spent")]
    moments = hours.select("zone", "hour", F.inline(changes)).groupBy("zone", "hour", "at").agg(*sums)
    everywhere = moments.groupBy("hour", "at").agg(*sums).withColumn("zone", F.lit(None).cast("int"))
    running = F.sum("change").over(Window.partitionBy("zone", "city", "hour").orderBy("at"))
    both = moments.withColumn("city", F.lit(False)).unionByName(everywhere.withColumn("city", F.lit(True)))
    peaks = both.withColumn("under_way", running).groupBy("zone", "city", "hour").agg(
        F.max("under_way").alias("peak_trips"), F.sum("spent").alias("spent")
    )
    # Hundredths of an hour, halves up, in whole numbers.
    hundredths = F.call_function("div", F.col("spent").cast("decimal(20,0)") * 200 + HOUR, F.lit(2 * HOUR))
    return peaks.select(
        F.col("zone").alias("pickup_location_id"),
        F.timestamp_add("HOUR", F.col("hour"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("hour_start"),
        "peak_trips",
        (hundredths.cast("double") / 100).alias("avg_trips"),
    )
