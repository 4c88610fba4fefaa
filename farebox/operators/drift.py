"""How differently a delivery's amounts are distributed from those of the deliveries before it.

A delivery is summarised once, as one quantile sketch of fixed size for each column. Sketches of
several deliveries merge into one, so no earlier trip is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WATCHED = ("trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount")

# Size of a sketch: shares are right to about a thousandth, whatever the number of trips.
SKETCH_SIZE = 3000

# Distributions are compared at this many quantiles of each side.
QUANTILES = 1000


def value_sketches(delivery: DataFrame, columns: Sequence[str] = WATCHED) -> DataFrame:
    """``column_name, value_count, sketch`` for each column, in one pass; NULL and NaN are no values."""
    measures = []
    for name in columns:
        value = F.col(name).cast("double")
        value = F.when(~F.isnan(value), value)
        measures += [F.count(value).alias(f"{name}_count"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(f"{name}_sketch")]
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_count").alias("value_count"), F.col(f"{name}_sketch").alias("sketch"))
        for name in columns
    ]
    return delivery.agg(*measures).select(F.inline(F.array(*rows)))


def greatest_shifts(one: DataFrame, other: DataFrame) -> DataFrame:
    """``column_name, shift``: the greatest difference between the shares of both sides' values up to some number.

    Equally spaced quantiles stand for each side's values: so many of them lie at or below a
    number as the share of values that do. Columns that one side lacks have no row.
    """
    ranks = F.array(*(F.lit(k / QUANTILES) for k in range(1, QUANTILES + 1)))
    quantiles = F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value")
    steps = [side.select("column_name", quantiles, F.lit(sign).alias("step")) for side, sign in ((one, 1), (other, -1))]
    upto = F.sum("step").over(Window.partitionBy("column_name").orderBy("value"))  # two thousand rows at most
    apart = steps[0].unionByName(steps[1]).groupBy("column_name", "value").agg(F.sum("step").alias("step")).withColumn("apart", F.abs(upto))
    in_both = one.select("column_name").join(other.select("column_name"), "column_name")
    return apart.groupBy("column_name").agg((F.max("apart") / QUANTILES).alias("shift")).join(in_both, "column_name")


def judged_shift(now: DataFrame, earlier: DataFrame, most: float = 0.1) -> DataFrame:
    """``column_name, value_count, shift, status`` of a delivery's sketches against all ``earlier`` ones.

    ``shift`` is NULL, which passes, if either side has no values.
    """
    before = earlier.where("value_count > 0").groupBy("column_name").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    shifts = greatest_shifts(now.where("value_count > 0"), before)
    status = F.when(F.col("shift") > most, "FAIL").otherwise("PASS").alias("status")
    return now.join(shifts, "column_name", "left").select("column_name", "value_count", "shift", status)
