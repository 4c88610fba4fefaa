"""Two rules beyond the contract, without which real feeds fail the release gates.

The contract accepts trips inside one clock minute and trips from zones that the lookup
cannot name; the gates refuse a release that holds them. With these rules such trips are
quarantined instead, each with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import minute_boundaries
from farebox.operators.contract import DROPOFF_TS, PICKUP_TS, Rule, contract_rules
from farebox.operators.enrich import UNKNOWN

# Raw trips carry this column while the rules are applied.
NAMED = "__pickup_zone_named"


def with_named_zones(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """``raw`` with a flag that is true if every lookup row of the pickup zone has a name."""
    named = F.coalesce(F.col("Zone") != UNKNOWN, F.lit(False))
    per_id = zones.groupBy(F.col("LocationID").alias("__zone_id")).agg(F.bool_and(named).alias(NAMED))
    joined = raw.join(per_id, F.col("PULocationID") == F.col("__zone_id"), "left")
    return joined.withColumn(NAMED, F.coalesce(NAMED, F.lit(False))).drop("__zone_id")


def release_rules() -> list[Rule]:
    """The contract's rules and the two stricter ones, for trips with :func:`with_named_zones`."""
    return [
        *contract_rules(),
        Rule("duration_under_1_minute", F.coalesce(minute_boundaries(PICKUP_TS, DROPOFF_TS) == 0, F.lit(False))),
        Rule("unnamed_pickup_zone", F.col("PULocationID").isNotNull() & ~F.col(NAMED)),
    ]
