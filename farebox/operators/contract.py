"""The trip data contract: nine rules that split raw trips into accepted and quarantined.

Rules test raw values, before any cast, with inclusive bounds. Each rule is a named
Column that is true when the row breaks it and never NULL, so the accepted and
quarantined sets are exact complements derived from one list. NaN compares greater
than every number (Spark's ordering), so a NaN distance or total breaks its rule and a
NaN fare passes. Passenger count, tip, tolls, payment type, rate code and unknown zone
ids are not checked.

Both splits are single narrow projections plus a filter: no shuffle, and the filter runs
inside the Parquet scan's whole-stage-codegen span.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import minute_boundaries

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"

# Contract limits (inclusive).
MAX_DURATION_MINUTES = 360
MIN_DISTANCE, MAX_DISTANCE = 0.1, 100.0
MIN_FARE = 0.0
MIN_TOTAL, MAX_TOTAL = 0.0, 1000.0

REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """A contract rule: its reason string and the Column that is true when a row breaks it."""

    reason: str
    broken: Column


def _outside(c: Column, low: float, high: float) -> Column:
    return c.isNull() | ~c.between(F.lit(low), F.lit(high))


def contract_rules(
    pickup: str = PICKUP_TS,
    dropoff: str = DROPOFF_TS,
    max_duration: int = MAX_DURATION_MINUTES,
    distance_range: tuple[float, float] = (MIN_DISTANCE, MAX_DISTANCE),
    min_fare: float = MIN_FARE,
    total_range: tuple[float, float] = (MIN_TOTAL, MAX_TOTAL),
) -> list[Rule]:
    """The nine rules in reason order. Every predicate is non-NULL."""
    p, d = F.col(pickup), F.col(dropoff)
    fare = F.col("fare_amount")
    return [
        Rule("missing_pickup_at", p.isNull()),
        Rule("missing_dropoff_at", d.isNull()),
        Rule("invalid_time_order", F.coalesce(d <= p, F.lit(False))),
        Rule(f"duration_over_{max_duration}_minutes", F.coalesce(minute_boundaries(p, d) > max_duration, F.lit(False))),
        Rule("invalid_distance", _outside(F.col("trip_distance"), *distance_range)),
        Rule("invalid_fare", fare.isNull() | (fare < F.lit(min_fare))),
        Rule("invalid_total", _outside(F.col("total_amount"), *total_range)),
        Rule("missing_pickup_location", F.col("PULocationID").isNull()),
        Rule("missing_dropoff_location", F.col("DOLocationID").isNull()),
    ]


# Reason strings of the nine rules at their default limits, in rule order.
RULE_REASONS = [
    "missing_pickup_at",
    "missing_dropoff_at",
    "invalid_time_order",
    "duration_over_360_minutes",
    "invalid_distance",
    "invalid_fare",
    "invalid_total",
    "missing_pickup_location",
    "missing_dropoff_location",
]


def any_broken(rules: list[Rule] | None = None) -> Column:
    rules = rules or contract_rules()
    out = rules[0].broken
    for r in rules[1:]:
        out = out | r.broken
    return out


def broken_count(rules: list[Rule] | None = None) -> Column:
    """Number of rules a row breaks, 0..9."""
    rules = rules or contract_rules()
    return sum((r.broken.cast("int") for r in rules[1:]), rules[0].broken.cast("int"))


def rejection_reason(rules: list[Rule] | None = None) -> Column:
    """All broken rules' reasons in rule order joined by '; ' (empty when none)."""
    rules = rules or contract_rules()
    return F.concat_ws(REASON_SEPARATOR, *[F.when(r.broken, F.lit(r.reason)) for r in rules])


def accept_trips(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows that break no rule, every column unchanged; duplicates are kept."""
    return raw.filter(~any_broken(rules))


def quarantine_trips(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows that break any rule, unchanged and uncast, plus ``rejection_reason``."""
    rules = rules or contract_rules()
    return raw.filter(any_broken(rules)).withColumn("rejection_reason", rejection_reason(rules))


def rejection_reason_counts(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per rule: how many quarantined rows break it, and for how many it is the only reason.

    One pass over the raw rows with two conditional counts per rule in a single global
    aggregate (partial counts per task, one tiny merge), then an unpivot to nine rows.
    Rules never broken still get a row with zeros.
    """
    rules = rules or contract_rules()
    n_broken = broken_count(rules)
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.broken).alias(f"b{i}"))
        aggs.append(F.count_if(r.broken & (n_broken == 1)).alias(f"s{i}"))
    wide = raw.agg(*aggs)
    stack_args = ", ".join(f"'{r.reason}', {i + 1}, b{i}, s{i}" for i, r in enumerate(rules))
    return wide.selectExpr(
        f"stack({len(rules)}, {stack_args}) as (reason, position, rejected_rows, sole_reason_rows)"
    ).select(
        F.col("reason").cast("string"),
        F.col("position").cast("int"),
        F.col("rejected_rows").cast("long"),
        F.col("sole_reason_rows").cast("long"),
    )


def distinct_rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Exact number of distinct ``rejection_reason`` strings (0 for no rows)."""
    return rejected.agg(F.count_distinct("rejection_reason").cast("long").alias("distinct_reasons"))


def split_counts(raw: DataFrame, by: list[str], rules: list[Rule] | None = None) -> DataFrame:
    """Per group of ``by``: raw, accepted and quarantined row counts and their difference.

    Accepted rows are counted with the accept predicate and quarantined rows with the
    reason string, so the difference column checks the two sides against each other.
    """
    rules = rules or contract_rules()
    reason = rejection_reason(rules)
    return (
        raw.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~any_broken(rules)).alias("clean_rows"),
            F.count_if(reason != F.lit("")).alias("rejected_rows"),
        )
        .withColumn("difference", F.col("raw_rows") - F.col("clean_rows") - F.col("rejected_rows"))
    )
