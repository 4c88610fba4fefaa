"""Comparisons built on trips and marts: zone against zone, cab type against cab type, release against release."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.exact import exact_mean_rounded, exact_ratio_rounded, exact_sum_rounded
from farebox.operators.marts import ZONE_KEYS, zone_revenue

FLOW_KEYS = [*ZONE_KEYS, "dropoff_borough", "dropoff_zone"]

# Keys that a published mart may have; a mart without one of them has NULL there.
MART_KEYS = {"pickup_date": "date", "pickup_hour": "long", "pickup_borough": "string", "pickup_zone": "string"}


def zone_flows(enriched: DataFrame) -> DataFrame:
    """Trips from each named zone to each other, with the flow back and the share of the pickup zone.

    Both directions of a pair of zones lie in one window of at most two rows, so the flow
    back needs no join. ``return_trips`` is 0 without a flow back, and equals ``trips``
    within one zone.
    """
    flows = enriched.groupBy(*FLOW_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean_rounded("duration_minutes", 2).alias("avg_duration_minutes"),
        exact_sum_rounded("total_amount", 2).alias("gross_revenue"),
    )
    start = F.struct(F.col("pickup_borough").alias("borough"), F.col("pickup_zone").alias("zone"))
    end = F.struct(F.col("dropoff_borough").alias("borough"), F.col("dropoff_zone").alias("zone"))
    pair = Window.partitionBy(F.least(start, end), F.greatest(start, end))
    from_zone = Window.partitionBy(*ZONE_KEYS)
    back = F.when(start == end, F.col("trips")).otherwise(F.sum("trips").over(pair) - F.col("trips"))
    return (
        flows.withColumns({"return_trips": back, "started": F.sum("trips").over(from_zone)})
        .withColumn("pickup_share_pct", exact_ratio_rounded(F.col("trips") * 100, "started", 2))
        .select(*FLOW_KEYS, "trips", "return_trips", "pickup_share_pct", "avg_duration_minutes", "gross_revenue")
    )


def fleet_comparison(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow and green trips and revenue side by side per pickup zone.

    ``clean`` holds typed trips of both cab types with ``cab_type``. A type without trips
    in a zone has 0 trips and 0 revenue there.
    """
    each = [
        zone_revenue(clean.where(F.col("cab_type") == cab), zones).select(
            *ZONE_KEYS, F.lit(cab).alias("cab_type"), "trips", "gross_revenue"
        )
        for cab in ("yellow", "green")
    ]

    def of(cab: str, measure: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("cab_type") == cab, F.col(measure))), F.lit(0))

    side_by_side = each[0].unionByName(each[1]).groupBy(*ZONE_KEYS).agg(
        of("yellow", "trips").cast("long").alias("yellow_trips"),
        of("green", "trips").cast("long").alias("green_trips"),
        of("yellow", "gross_revenue").cast("double").alias("yellow_revenue"),
        of("green", "gross_revenue").cast("double").alias("green_revenue"),
    )
    both = F.col("yellow_trips") + F.col("green_trips")
    return side_by_side.withColumn("green_share_pct", exact_ratio_rounded(F.col("green_trips") * 100, both, 2))


def _figures(mart: str, df: DataFrame, release: str) -> DataFrame:
    """One row per mart row and measure, with every key that any mart has."""
    measures = [c for c in df.columns if c not in MART_KEYS and c != "pickup_day_name"]
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    keys = [(F.col(k) if k in df.columns else F.lit(None)).cast(t).alias(k) for k, t in MART_KEYS.items()]
    return df.select(F.lit(mart).alias("mart"), *keys, F.lit(release).alias("release"), F.inline(F.array(*pairs)))


def release_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Every mart figure that ``new`` adds, restates or no longer has, against ``old``.

    Both map a mart's name to its rows. Figures of both releases meet by grouping, which
    takes NULL keys as equal; NULL equals NULL and NaN equals NaN as values.
    """
    both = reduce(
        DataFrame.unionByName,
        [_figures(mart, df, side) for side, marts in (("old", old), ("new", new)) for mart, df in marts.items()],
    )

    def value(side: str) -> Column:
        return F.max(F.when(F.col("release") == side, F.col("value"))).alias(f"{side}_value")

    met = both.groupBy("mart", *MART_KEYS, "measure").agg(
        value("old"),
        value("new"),
        F.bool_or(F.col("release") == "old").alias("was"),
        F.bool_or(F.col("release") == "new").alias("stays"),
    )
    change = F.when(~F.col("was"), "added").when(~F.col("stays"), "removed").otherwise("restated")
    return (
        met.where(~F.col("was") | ~F.col("stays") | ~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumn("change", change)
        .select("mart", *MART_KEYS, "measure", "change", "old_value", "new_value")
    )
