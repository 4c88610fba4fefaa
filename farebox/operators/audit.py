"""Checks on what was charged: fares far above their route's usual one, and trips that were refunded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.casting import to_int
from farebox.functions.clock import calendar_date
from farebox.functions.exact import non_finite
from farebox.operators.contract import DROPOFF_TS, PICKUP_TS, accept_trips

ROUTE = ["pickup_location_id", "dropoff_location_id"]

# Fares as decimals: a double's shortest form has at most 17 digits.
FARE = "decimal(30,17)"


def usual_fares(trips: DataFrame) -> DataFrame:
    """``route_trips`` and the two middle fares of every route, exactly.

    Equal fares of a route are counted first. The running count then goes over its different
    fares only, so a route with very many trips is no burden.
    """
    counts = trips.groupBy(*ROUTE, "fare").agg(F.count(F.lit(1)).alias("trips"))
    route = Window.partitionBy(*ROUTE)
    placed = counts.select(
        *ROUTE, "fare", F.sum("trips").over(route.orderBy("fare")).alias("upto"), F.sum("trips").over(route).alias("route_trips")
    )
    # Places of the middle trips, the same one twice if their number is odd.
    low, high = F.floor((F.col("route_trips") + 1) / 2), F.floor(F.col("route_trips") / 2) + 1
    return placed.groupBy(*ROUTE, "route_trips").agg(
        F.min(F.when(F.col("upto") >= low, F.col("fare"))).alias("low"),
        F.min(F.when(F.col("upto") >= high, F.col("fare"))).alias("high"),
    )


def fare_outliers(raw: DataFrame, times: int = 3) -> DataFrame:
    """Accepted trips that cost more than ``times`` the median fare between the same two zones.

    The way back is a route of its own. Fares are compared exactly in their decimal form, so a
    fare of just ``times`` the usual one is not listed. NaN and infinite fares take no part.
    """
    accepted = accept_trips(raw).where(~non_finite("fare_amount"))
    trips = accepted.select(
        F.col(PICKUP_TS).cast("timestamp_ntz").alias("pickup_at"),
        to_int(accepted, "PULocationID").alias("pickup_location_id"),
        to_int(accepted, "DOLocationID").alias("dropoff_location_id"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("fare_amount").cast("double").cast(FARE).alias("fare"),
    )
    middle = F.col("low") + F.col("high")
    return (
        trips.join(usual_fares(trips), ROUTE)
        .where(F.col("fare") * 2 > middle * times)
        .select("pickup_at", *ROUTE, "trip_distance", "fare_amount", "route_trips", (middle / 2).cast("double").alias("usual_fare"))
    )


def net_revenue(raw: DataFrame) -> DataFrame:
    """Revenue per pickup date of accepted trips, with and without those that a refund cancels.

    A refund is a row with a negative total. It cancels one trip with the same vendor, times,
    zones and distance whose fare and total are its own, negated; as many are paired as possible
    and none twice. All that decides whether a trip is accepted is equal within a pair's
    group, so counting both sides of a group replaces pairing its rows. Rows with a NULL or NaN
    in those columns are never paired.
    """
    same = ["VendorID", PICKUP_TS, DROPOFF_TS, "PULocationID", "DOLocationID", "trip_distance"]
    amounts = ["fare_amount", "total_amount"]
    refund = F.col("total_amount") < 0
    whole = F.lit(True)
    for name in [*same, *amounts]:
        whole = whole & F.col(name).isNotNull()
    for name in ["trip_distance", *amounts]:
        whole = whole & ~F.isnan(F.col(name).cast("double"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        columns = (F.sum(F.lit(1).cast("long") if name == own else F.lit(0).cast("long")).alias(own) for own in ("trips", "refunds"))
        return rows.groupBy(*same, *amounts).agg(*columns)

    trips = counted(accept_trips(raw), "trips")
    refunds = counted(raw.where(refund & whole).withColumns({name: -F.col(name) for name in amounts}), "refunds")
    groups = trips.unionByName(refunds).groupBy(*same, *amounts).agg(F.sum("trips").alias("trips"), F.sum("refunds").alias("refunds"))
    cancelled = F.least("trips", "refunds")
    total = F.col("total_amount").cast("double").cast("decimal(22,18)")  # accepted totals have at most four digits

    def revenue(number: str) -> Column:
        return F.round(F.sum(total * F.col(number).cast("decimal(12,0)")), 2).cast("double")

    return (
        groups.where("trips > 0")
        .withColumn("cancelled", cancelled)
        .withColumn("kept", F.col("trips") - F.col("cancelled"))
        .groupBy(calendar_date(PICKUP_TS).alias("pickup_date"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("cancelled").alias("cancelled_trips"),
            revenue("trips").alias("gross_revenue"),
            revenue("kept").alias("net_revenue"),
        )
    )
