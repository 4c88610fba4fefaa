"""Zone lookups and trip labels: the enriched trip table.

Zone names come from a left join on the lookup id. A missing match or a NULL name
becomes ``'Unknown'``; an id listed twice in the lookup multiplies the trip's rows, as
an equi-join does. Spark broadcasts the lookup while its bytes lie below the session's
threshold, so the trip side then does not shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.exact import exact_ratio_rounded
from farebox.operators.curate import CLEAN_COLUMNS

UNKNOWN = "Unknown"

# Labels of the payment type codes; every other code, NULL included, is 'Other'.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash"}
OTHER_PAYMENT = "Other"

ENRICHED_COLUMNS = [
    *CLEAN_COLUMNS,
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "payment_method",
    "tip_rate",
]


def _zone_side(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias(f"__{prefix}_id"),
        F.col("Borough").alias(f"__{prefix}_borough"),
        F.col("Zone").alias(f"__{prefix}_zone"),
    )


def _join_zone(trips: DataFrame, side: DataFrame, id_col: str, prefix: str) -> DataFrame:
    joined = trips.join(side, F.col(id_col) == F.col(f"__{prefix}_id"), "left")
    return (
        joined.withColumn(f"{prefix}_borough", F.coalesce(F.col(f"__{prefix}_borough"), F.lit(UNKNOWN)))
        .withColumn(f"{prefix}_zone", F.coalesce(F.col(f"__{prefix}_zone"), F.lit(UNKNOWN)))
        .drop(f"__{prefix}_id", f"__{prefix}_borough", f"__{prefix}_zone")
    )


def lookup_zone(trips: DataFrame, zones: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """``trips`` plus ``<prefix>_borough`` and ``<prefix>_zone`` from the lookup.

    One output row per lookup match (an unmatched id keeps its single row); names are
    kept exactly as stored, and a missing match or NULL name becomes 'Unknown'. Spark
    broadcasts a lookup whose bytes lie below its own threshold, else it shuffles.
    """
    return _join_zone(trips, _zone_side(zones, prefix), id_col, prefix)


def lookup_pickup_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    return lookup_zone(clean, zones, "pickup_location_id", "pickup")


def lookup_both_zones(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff names from the same lookup: one row per pair of matches."""
    return lookup_zone(lookup_pickup_zone(clean, zones), zones, "dropoff_location_id", "dropoff")


def payment_method(payment_type: Column | str = "payment_type") -> Column:
    """'Credit card' for 1, 'Cash' for 2, 'Other' for anything else including NULL."""
    pt = F.col(payment_type) if isinstance(payment_type, str) else payment_type
    label = F.when(pt == F.lit(1), F.lit(PAYMENT_LABELS[1])).when(pt == F.lit(2), F.lit(PAYMENT_LABELS[2]))
    return label.otherwise(F.lit(OTHER_PAYMENT))


def tip_rate(tip: Column | str = "tip_amount", total: Column | str = "total_amount") -> Column:
    """Tip as a share of the total charge, four places, halves away from zero; NULL for a zero total."""
    return exact_ratio_rounded(tip, total, 4)


def enrich_columns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``trips`` with both zone names, the payment label and the tip rate."""
    return lookup_both_zones(trips, zones).select(
        *trips.columns,
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        payment_method().alias("payment_method"),
        tip_rate().alias("tip_rate"),
    )


def enrich_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """The 18 staged columns, both zone names, the payment label and the tip rate."""
    return enrich_columns(staged.select(*CLEAN_COLUMNS), zones)


def unresolved_zone_ids(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by clean trips that have no lookup row, per role, with trip counts.

    Trips are first counted per (role, id) — a partial aggregate, so the shuffle carries
    one row per id per task whatever the skew — and only those counts are anti-joined
    against the lookup's ids. Ids with a lookup row, even one with NULL names, are not
    listed.
    """
    roles = clean.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id")
    counted = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select(F.col("LocationID").alias("location_id")).distinct()
    return counted.join(known, "location_id", "left_anti").select(
        F.col("role").cast("string"), F.col("location_id").cast("int"), F.col("trips").cast("long")
    )
