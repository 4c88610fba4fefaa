"""Hourly demand of a delivery month, forecast from the deliveries before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import calendar_date, clock_hour
from farebox.operators.contract import PICKUP_TS, accept_trips


def forecast_hourly_demand(raw: DataFrame) -> DataFrame:
    """Trips and predicted trips for every hour of the latest delivery's calendar month.

    The forecast is the mean demand of the hour of day times the mean demand of the weekday,
    over the overall mean. All three are taken over every hour of the earlier deliveries'
    months, hours without trips included, so the latest delivery's own trips change no
    prediction. Without earlier deliveries the forecast is 0; without any delivery there
    are no rows. Trips are reduced to one row per hour before anything else happens.
    """
    delivery = F.struct("year", "month")
    latest = raw.agg(F.max(delivery).alias("latest")).scalar()
    months = raw.select("year", "month").distinct()
    first_day = F.make_date("year", "month", F.lit(1))
    calendar = (
        months.select(
            (delivery == latest).alias("held_out"),
            F.explode(F.sequence(first_day, F.last_day(first_day))).alias("pickup_date"),
        )
        .withColumn("pickup_hour", F.explode(F.sequence(*[F.lit(h).cast("long") for h in (0, 23)])))
    )
    counts = (
        accept_trips(raw)
        .groupBy("year", "month", calendar_date(PICKUP_TS).alias("pickup_date"), clock_hour(PICKUP_TS).alias("pickup_hour"))
        .count()
        .withColumn("earlier", delivery != latest)
        .groupBy("pickup_date", "pickup_hour")
        .agg(F.sum("count").alias("trips"), F.sum(F.when(F.col("earlier"), F.col("count"))).alias("known"))
    )
    hours = calendar.join(counts, ["pickup_date", "pickup_hour"], "left")
    learned = F.when(~F.col("held_out"), F.coalesce("known", F.lit(0)))

    def mean_over(*keys: Column | str) -> Column:
        return F.avg(learned).over(Window.partitionBy(*keys))

    # One row per hour of the deliveries' months: the window over all of them stays small.
    predicted = F.try_divide(
        mean_over("pickup_hour") * mean_over(F.dayofweek("pickup_date")), mean_over(F.lit(0))
    )
    return (
        hours.withColumn("predicted_trips", F.coalesce(predicted, F.lit(0.0)))
        .where("held_out")
        .select("pickup_date", "pickup_hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "predicted_trips")
    )
