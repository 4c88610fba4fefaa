"""Gold marts and the run summary.

Every measure is an exact sum or mean rounded once, halves away from zero
(:mod:`farebox.functions.exact`), so a mart does not change when the data is
re-partitioned. Aggregates are ordinary ``groupBy().agg()`` with map-side partial
aggregation; the groups are few (date × hour, zone names, dates), so no group key is
hot after the partial step even when one pickup zone holds a large share of trips.

The zone mart pre-aggregates trips per pickup id before joining the lookup, so the join
and the final shuffle see one row per id per task rather than one per trip; lookup
duplicates then repeat a whole id's partial sums, which is exactly what repeating each
of its trips would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.exact import (
    exact_mean_rounded,
    exact_parts,
    exact_ratio_rounded,
    exact_sum_rounded,
    mean_from_parts,
    mean_of_ratio_rounded,
    merge_exact_parts,
    safe_ratio,
    sum_from_parts,
)
from farebox.operators.enrich import UNKNOWN

HOURLY_KEYS = ["pickup_date", "pickup_hour", "pickup_day_name"]
ZONE_KEYS = ["pickup_borough", "pickup_zone"]

# Keys of each level at which demand is summed up.
DEMAND_LEVELS = {
    "city": [],
    "day": ["pickup_date"],
    "hour": ["pickup_date", "pickup_hour"],
    "zone": ["pickup_location_id"],
    "zone_day": ["pickup_date", "pickup_location_id"],
    "zone_hour": ["pickup_date", "pickup_hour", "pickup_location_id"],
}

HOURLY_COLUMNS = [*HOURLY_KEYS, "trips", "passengers", "avg_duration_minutes", "avg_trip_distance", "gross_revenue"]
ZONE_COLUMNS = [*ZONE_KEYS, "trips", "gross_revenue", "tips", "avg_trip_distance", "avg_ticket"]
AIRPORT_DAILY_COLUMNS = ["pickup_date", "airport_trips", "airport_revenue", "avg_tip_rate", "avg_duration_minutes"]
AIRPORT_ZONE_COLUMNS = [
    "pickup_date",
    *ZONE_KEYS,
    "airport_trips",
    "airport_revenue",
    "avg_tip_rate",
    "avg_duration_minutes",
]
SUMMARY_COLUMNS = [
    "raw_rows",
    "clean_rows",
    "rejected_rows",
    "pickup_zones",
    "airport_trips",
    "gross_revenue",
    "acceptance_rate_pct",
    "completed_at",
]


def _hourly_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("passenger_count").cast("long")).alias("passengers"),
        exact_mean_rounded("duration_minutes", 2).alias("avg_duration_minutes"),
        exact_mean_rounded("trip_distance", 2).alias("avg_trip_distance"),
        exact_sum_rounded("total_amount", 2).alias("gross_revenue"),
    ]


def hourly_demand(clean: DataFrame) -> DataFrame:
    """Trips, passengers, mean duration and distance, and revenue per pickup date and hour.

    Hours without trips have no row; ``passengers`` is NULL when every count is NULL.
    """
    return clean.groupBy(*HOURLY_KEYS).agg(*_hourly_measures()).select(*HOURLY_COLUMNS)


def hourly_demand_enriched(enriched: DataFrame) -> DataFrame:
    """:func:`hourly_demand` over enriched rows (a trip repeated per lookup match counts each time)."""
    return hourly_demand(enriched)


def trip_parts(clean: DataFrame) -> DataFrame:
    """Partial sums per clock hour, pickup zone and airport flag, from which all three gold marts follow.

    Parts of several deliveries can be put together with a plain union: sums are kept exact and
    rounded only in the marts. A delivery has at most its hours times its zones of them,
    however many trips it brings.
    """
    return clean.groupBy(*HOURLY_KEYS, "pickup_location_id", "is_airport_trip").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("passenger_count").cast("long")).alias("passengers"),
        *exact_parts("duration_minutes", "duration"),
        *exact_parts("trip_distance", "distance"),
        *exact_parts("total_amount", "total"),
        *exact_parts("tip_amount", "tip"),
        *exact_parts(safe_ratio("tip_amount", "total_amount"), "rate"),
    )


def _merged(parts: DataFrame, keys: list[str], *prefixes: str) -> DataFrame:
    merged = [column for prefix in prefixes for column in merge_exact_parts(prefix)]
    return parts.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"), *merged)


def hourly_demand_from_parts(parts: DataFrame) -> DataFrame:
    """:func:`hourly_demand` of the trips behind ``parts``."""
    return _merged(parts, HOURLY_KEYS, "duration", "distance", "total").select(
        *HOURLY_KEYS,
        "trips",
        "passengers",
        mean_from_parts("duration", 2).alias("avg_duration_minutes"),
        mean_from_parts("distance", 2).alias("avg_trip_distance"),
        sum_from_parts("total", 2).alias("gross_revenue"),
    )


def demand_levels_from_parts(parts: DataFrame) -> DataFrame:
    """Demand of the trips behind ``parts`` at every level, from the whole city to a zone's single hours.

    ``level`` names the level (a key of DEMAND_LEVELS); key columns that it does not use are NULL.
    Only the parts are repeated for each level, not the trips. Without trips there are no rows.
    """
    used = sorted({key for keys in DEMAND_LEVELS.values() for key in keys})
    level = F.lit(None).cast("string")
    for name, keys in DEMAND_LEVELS.items():
        unused = int("".join("01"[key not in keys] for key in used), 2)
        level = F.when(F.col("unused") == unused, name).otherwise(level)
    prefixes = ("duration", "distance", "total", "tip")
    merged = parts.groupingSets([[F.col(key) for key in keys] for keys in DEMAND_LEVELS.values()], *used).agg(
        F.grouping_id().alias("unused"),
        F.sum("trips").alias("trips"),
        F.sum("passengers").alias("passengers"),
        *[column for prefix in prefixes for column in merge_exact_parts(prefix)],
    )
    return merged.select(
        level.alias("level"),
        "pickup_date",
        "pickup_hour",
        "pickup_location_id",
        "trips",
        "passengers",
        mean_from_parts("duration", 2).alias("avg_duration_minutes"),
        mean_from_parts("distance", 2).alias("avg_trip_distance"),
        sum_from_parts("total", 2).alias("gross_revenue"),
        sum_from_parts("tip", 2).alias("tips"),
    )


def zone_revenue_from_parts(parts: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`zone_revenue` of the trips behind ``parts``."""
    return _named_zones(_merged(parts, ["pickup_location_id"], "total", "tip", "distance"), zones)


def airport_daily_from_parts(parts: DataFrame) -> DataFrame:
    """:func:`airport_daily` of the trips behind ``parts``."""
    airport = parts.where(F.col("is_airport_trip") == 1)
    return _merged(airport, ["pickup_date"], "total", "rate", "duration").select(
        "pickup_date",
        F.col("trips").alias("airport_trips"),
        sum_from_parts("total", 2).alias("airport_revenue"),
        mean_from_parts("rate", 4).alias("avg_tip_rate"),
        mean_from_parts("duration", 2).alias("avg_duration_minutes"),
    )


def zone_revenue(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, tips, mean distance and mean ticket per pickup borough and zone name.

    Each trip counts once per lookup row of its pickup id (an id listed twice counts
    twice); no match or a NULL name gives 'Unknown'. Groups are the names exactly as
    stored, so ids sharing both names merge.
    """
    per_id = clean.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        *exact_parts("total_amount", "total"),
        *exact_parts("tip_amount", "tip"),
        *exact_parts("trip_distance", "distance"),
    )
    return _named_zones(per_id, zones)


def _named_zones(per_id: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone mart from partial sums per pickup id."""
    side = zones.select(F.col("LocationID").alias("__id"), F.col("Borough").alias("__b"), F.col("Zone").alias("__z"))
    named = per_id.join(side, F.col("pickup_location_id") == F.col("__id"), "left").select(
        F.coalesce(F.col("__b"), F.lit(UNKNOWN)).alias("pickup_borough"),
        F.coalesce(F.col("__z"), F.lit(UNKNOWN)).alias("pickup_zone"),
        "*",
    )
    merged = named.groupBy(*ZONE_KEYS).agg(
        F.sum("trips").alias("trips"),
        *merge_exact_parts("total"),
        *merge_exact_parts("tip"),
        *merge_exact_parts("distance"),
    )
    return merged.select(
        *ZONE_KEYS,
        F.col("trips").cast("long").alias("trips"),
        sum_from_parts("total", 2).alias("gross_revenue"),
        sum_from_parts("tip", 2).alias("tips"),
        mean_from_parts("distance", 2).alias("avg_trip_distance"),
        mean_from_parts("total", 2).alias("avg_ticket"),
    )


def zone_revenue_enriched(enriched: DataFrame) -> DataFrame:
    """Zone revenue over enriched rows' own names (a trip repeats per dropoff match too)."""
    return enriched.groupBy(*ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum_rounded("total_amount", 2).alias("gross_revenue"),
        exact_sum_rounded("tip_amount", 2).alias("tips"),
        exact_mean_rounded("trip_distance", 2).alias("avg_trip_distance"),
        exact_mean_rounded("total_amount", 2).alias("avg_ticket"),
    ).select(*ZONE_COLUMNS)


def airport_daily(clean: DataFrame) -> DataFrame:
    """Airport trips per pickup date: count, revenue, mean tip rate, mean duration.

    The tip rate is the mean of the unrounded tip / total over trips with a non-zero
    total (zero-total trips still count as trips); NULL when no such trip exists.
    """
    return (
        clean.filter(F.col("is_airport_trip") == 1)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("airport_trips"),
            exact_sum_rounded("total_amount", 2).alias("airport_revenue"),
            mean_of_ratio_rounded("tip_amount", "total_amount", 4).alias("avg_tip_rate"),
            exact_mean_rounded("duration_minutes", 2).alias("avg_duration_minutes"),
        )
        .select(*AIRPORT_DAILY_COLUMNS)
    )


def airport_by_zone(enriched: DataFrame) -> DataFrame:
    """Airport trip measures per pickup date, borough and zone over enriched rows.

    The tip rate is the mean of the already rounded per-trip ``tip_rate``, NULLs
    skipped. The pickup zone need not be an airport.
    """
    return (
        enriched.filter(F.col("is_airport_trip") == 1)
        .groupBy("pickup_date", *ZONE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("airport_trips"),
            exact_sum_rounded("total_amount", 2).alias("airport_revenue"),
            exact_mean_rounded("tip_rate", 4).alias("avg_tip_rate"),
            exact_mean_rounded("duration_minutes", 2).alias("avg_duration_minutes"),
        )
        .select(*AIRPORT_ZONE_COLUMNS)
    )


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``column`` (never an estimate)."""
    return df.agg(F.count_distinct(column).cast("long").alias(name))


def distinct_pickup_zones(clean: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup zone ids, known to the lookup or not."""
    return distinct_count(clean, "pickup_location_id", "pickup_zones")


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates next to each other in one row.

    Each frame becomes scalar subqueries; the optimizer merges subqueries over the same
    aggregate, so every input is still aggregated once.
    """
    spark = one_row_frames[0].sparkSession
    cols = [f.select(c).scalar().alias(c) for f in one_row_frames for c in f.columns]
    return spark.range(1).select(*cols)


def run_summary(raw: DataFrame, clean: DataFrame, rejected: DataFrame, completed_at: Column | None = None) -> DataFrame:
    """One row: raw/clean/rejected counts, pickup zones, airport trips, revenue, acceptance rate.

    Each input is aggregated once to a single row; the three one-row results are put
    side by side as scalar subqueries. Revenue is NULL without clean rows, the rate NULL
    without raw rows.
    """
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_stats = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("pickup_location_id").cast("long").alias("pickup_zones"),
        F.count_if(F.col("is_airport_trip") == 1).alias("airport_trips"),
        exact_sum_rounded("total_amount", 2).alias("gross_revenue"),
    )
    rejected_rows = rejected.agg(F.count(F.lit(1)).alias("rejected_rows"))
    row = side_by_side(raw_rows, clean_stats, rejected_rows)
    rate = exact_ratio_rounded(F.col("clean_rows") * 100, "raw_rows", 2)
    return row.select(
        F.col("raw_rows").cast("long"),
        F.col("clean_rows").cast("long"),
        F.col("rejected_rows").cast("long"),
        F.col("pickup_zones").cast("long"),
        F.col("airport_trips").cast("long"),
        F.col("gross_revenue").cast("double"),
        rate.alias("acceptance_rate_pct"),
        (completed_at if completed_at is not None else F.current_timestamp()).alias("completed_at"),
    )


def with_position(mart: DataFrame, order: list[Column]) -> DataFrame:
    """``mart`` with ``position`` = 1..N in ``order``.

    Only for marts, whose size is bounded by their grain (hours in the data, zone
    names), not by the number of trips: the global window runs in one task.
    """
    return mart.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def revenue_leaderboard(zone_mart: DataFrame) -> DataFrame:
    """Zone revenue rows ranked by rounded gross revenue, highest first; every row kept.

    Rows with equal revenue take consecutive positions, here ordered by borough and zone.
    """
    return with_position(zone_mart, [F.desc_nulls_last("gross_revenue"), F.asc("pickup_borough"), F.asc("pickup_zone")])


def hourly_demand_chronological(hourly_mart: DataFrame) -> DataFrame:
    """Hourly demand rows with ``position`` in (pickup_date, pickup_hour) order."""
    return with_position(hourly_mart, [F.asc("pickup_date"), F.asc("pickup_hour")])
