"""How long a trip will take, estimated at pickup from the trips of earlier deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import clock_hour
from farebox.operators.contract import accept_trips
from farebox.operators.curate import typed_trips
from farebox.workspace import settled

# What shifts a trip's duration, broadest first. Each effect explains what the ones before left over.
EFFECTS = (
    ("pickup_location_id",),
    ("dropoff_location_id",),
    ("pickup_location_id", "dropoff_location_id"),
    ("weekday", "hour"),
)

# Trips without any shift that every effect is averaged with, so that a few trips prove little.
PRIOR_TRIPS = 20

_KEYS = ["pickup_location_id", "dropoff_location_id", "weekday", "hour"]


def _learned_effects(trips: DataFrame, mean: Column) -> list[DataFrame]:
    """One table per entry of EFFECTS: its keys, and the minutes they add to the mean.

    Trips are first summed per route and hour of the week, so the windows below run over a
    table that the number of zones bounds, however many trips there are.
    """
    cells = settled(
        trips.groupBy(*_KEYS).agg(F.sum("duration_minutes").alias("minutes"), F.count(F.lit(1)).alias("trips")),
        "durations",
    )
    left = cells.withColumn("left", F.col("minutes") - F.col("trips") * mean)
    tables = []
    for place, keys in enumerate(EFFECTS):
        own = Window.partitionBy(*keys)
        effect = F.sum("left").over(own) / (F.sum("trips").over(own) + PRIOR_TRIPS)
        left = left.withColumn("effect", effect).withColumn("left", F.col("left") - F.col("trips") * F.col("effect"))
        tables.append(left.groupBy(*keys).agg(F.first("effect").alias(f"effect_{place}")))
    return tables


def estimate_trip_minutes(raw: DataFrame) -> DataFrame:
    """Real and estimated minutes for every accepted trip of the latest delivery.

    The estimate is the mean duration of earlier deliveries' trips plus what the two zones,
    the route and the hour of the week add to it. It needs only what is known at pickup.
    Zones never seen before add nothing. It is never negative, and 0 without earlier trips.
    """
    delivery = F.struct("year", "month")
    latest = raw.agg(F.max(delivery)).first()[0]
    if latest is None:
        latest = (0, 0)
    held_out = (F.col("year") == latest[0]) & (F.col("month") == latest[1])

    def timed(rows: DataFrame) -> DataFrame:
        return typed_trips(accept_trips(rows)).select(
            "pickup_at",
            "pickup_location_id",
            "dropoff_location_id",
            "duration_minutes",
            F.weekday("pickup_at").alias("weekday"),
            clock_hour("pickup_at").alias("hour"),
        )

    earlier = timed(raw.where(~held_out))
    mean = F.lit(earlier.agg(F.avg("duration_minutes")).first()[0] or 0.0)
    known = timed(raw.where(held_out))
    for keys, table in zip(EFFECTS, _learned_effects(earlier, mean), strict=True):
        known = known.join(table, list(keys), "left")
    shifts = [F.coalesce(f"effect_{place}", F.lit(0.0)) for place in range(len(EFFECTS))]
    return known.select(
        "pickup_at",
        "pickup_location_id",
        "dropoff_location_id",
        "duration_minutes",
        F.greatest(reduce(Column.__add__, shifts, mean), F.lit(0.0)).alias("estimated_minutes"),
    )
