"""Exact decimal sums, means and ratios with half-away-from-zero rounding.

Money, distance and rate columns arrive as doubles. Summing doubles gives a result
that depends on row order (and so on partitioning), and rounding a double such as
1.005 to two places gives 1.0 because the stored binary value lies just below the
tie. Published marts must not change when a cluster re-partitions the data, so every
rounded measure here is computed on decimals:

* each double is taken as its shortest decimal form, which Spark's double-to-decimal
  cast gives;
* a value that is a whole number of 10^-6 units, as dollars, miles and rates are, adds to
  a sum of units. That sum is exact, independent of order, and runs on two 64-bit integers;
* whatever such units cannot hold adds to a second, wider decimal sum. Which of the two a
  value joins depends only on whether its units give back the value itself;
* the two sums are joined and rounded once, halves away from zero, and only then become a
  double.

Everything is a built-in Column expression, so it stays inside whole-stage codegen and
aggregates partially on the map side like any ``sum``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units are millionths: inputs are dollars and miles with two decimals, rates with four.
UNIT_SCALE = 6
UNITS = float(10**UNIT_SCALE)

# Units beyond 2^53 have no exact double, so they cannot give back their value.
MOST_UNITS = float(2**53)

# Units are summed in two halves, so that neither sum leaves 64 bits before 2^36 rows.
LOW_BITS = 27

# The wider sum: 20 digits before the point and 18 after it.
WIDE = "decimal(38,18)"
# One digit less before the point, so that two of them add up without losing the last place.
TERM = "decimal(37,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_finite(c: Column | str) -> Column:
    """True for NaN and +/-infinity, false otherwise (NULL stays NULL)."""
    x = _col(c)
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def _units(x: Column) -> Column:
    """The value in millionths, rounded to a whole number."""
    return F.rint(x.cast("double") * UNITS)


def _holds(x: Column) -> Column:
    """True if the value is exactly its whole number of units."""
    units = _units(x)
    return (F.abs(units) <= MOST_UNITS) & (units / UNITS == x.cast("double"))


def _finite(x: Column) -> Column:
    return F.when(~non_finite(x.cast("double")), x)


def unit_sum(c: Column | str) -> Column:
    """Aggregate: the sum of all values that are whole units, as a count of units."""
    x = _finite(_col(c))
    units = F.when(_holds(x), _units(x).cast("long"))
    high, low = (F.coalesce(F.sum(half), F.lit(0)) for half in (F.shiftright(units, LOW_BITS), units.bitwiseAND((1 << LOW_BITS) - 1)))
    return (high.cast("decimal(19,0)") * F.lit(1 << LOW_BITS).cast("decimal(9,0)") + low.cast("decimal(19,0)")).cast("decimal(28,0)")


def rest_sum(c: Column | str) -> Column:
    """Aggregate: the sum of all other finite values, to 18 places."""
    x = _finite(_col(c))
    return F.coalesce(F.sum(F.when(~_holds(x), x.cast(WIDE))), F.lit(0).cast(WIDE))


def _total(units: Column, rest: Column) -> Column:
    """Both sums joined: units have six places, so nothing is lost at eighteen."""
    return (units.cast("decimal(28,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast(TERM) + rest.cast(TERM)


def _rounded(value: Column, places: int) -> Column:
    return F.round(value, places).cast("double")


def _mean(total: Column, count: Column, places: int) -> Column:
    """total / count rounded half away from zero, decided in whole numbers and not on a cut quotient.

    ``floor(|total| * 10^places / count + 1/2)`` equals ``(floor(|total| * 2 * 10^places) + count)
    div (2 * count)``. The total's whole part and its fraction are scaled apart, so that no
    product has more digits than a decimal holds.
    """
    scale = F.lit(2 * 10**places).cast("decimal(8,0)")
    size = F.abs(total)
    scaled = F.floor(size) * scale + F.floor((size % F.lit(1).cast("decimal(1,0)")) * scale) + count.cast("decimal(19,0)")
    twice = F.nullif(count * 2, F.lit(0)).cast("decimal(19,0)")
    exact = F.call_function("div", scaled, twice).cast("double") / F.lit(float(10**places))
    return F.when((total < 0) & (exact != 0), -exact).otherwise(exact)


def exact_sum_rounded(c: Column | str, places: int) -> Column:
    """Aggregate: r<places>(sum of c); NULL when every value is NULL.

    NaN or an infinity anywhere in the group makes the result the plain double sum
    (NaN or infinite), as an exact sum of such values would be.
    """
    x = _col(c)
    exact = F.when(F.count(x) > 0, _rounded(_total(unit_sum(x), rest_sum(x)), places))
    return F.when(F.max(non_finite(x)), F.sum(x)).otherwise(exact)


def exact_mean_rounded(c: Column | str, places: int) -> Column:
    """Aggregate: r<places>(mean of the non-NULL values of c); NULL when none is present."""
    x = _col(c)
    exact = F.when(F.count(x) > 0, _mean(_total(unit_sum(x), rest_sum(x)), F.count(x), places))
    return F.when(F.max(non_finite(x)), F.avg(x)).otherwise(exact)


def exact_ratio_rounded(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """Row-level r<places>(numerator / denominator); NULL when the denominator is 0 or NULL.

    Whole units are divided as 64-bit integers, which decides every tie exactly; all other
    operands are divided as doubles, whose ratio has no decimal ties to lose.
    """
    num, den = _col(numerator), _col(denominator)
    whole = _holds(num) & _holds(den) & (F.abs(_units(num)) < 2.0**62 / (2 * 10**places))
    n, d = _units(num).cast("long") * (10**places), _units(den).cast("long")
    magnitude = F.call_function("div", 2 * F.abs(n) + F.abs(d), 2 * F.abs(d)).cast("double") / F.lit(float(10**places))
    signed = F.when(((n < 0) != (d < 0)) & (magnitude != 0), -magnitude).otherwise(magnitude)
    return (
        F.when(den.isNull() | num.isNull() | (den == 0), F.lit(None).cast("double"))
        .when(whole, signed)
        .otherwise(F.round(F.try_divide(num, den), places))
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator; NULL where the denominator is 0 or NULL."""
    return F.when(_col(denominator) != 0, F.try_divide(_col(numerator), _col(denominator)))


def mean_of_ratio_rounded(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """Aggregate: r<places>(mean of numerator/denominator over rows with a non-zero denominator).

    Rows whose denominator is 0 or NULL are left out of the mean; NULL when none remain.
    Each quotient is kept to 18 places, so their sum does not depend on the order of rows.
    """
    return exact_mean_rounded(safe_ratio(numerator, denominator), places)


def round_half_away(c: Column | str, places: int) -> Column:
    """Row-level rounding of a double to ``places``, halves away from zero.

    The value is taken as its shortest decimal form first, so 1.005 rounds to 1.01.
    Non-finite values pass through unchanged.
    """
    x = _col(c)
    return F.when(non_finite(x), x).otherwise(_rounded(_finite(x).cast(WIDE), places))


# Decomposable form of the exact aggregates. A first aggregate keeps, per group, both sums,
# the count of non-NULL values, a non-finite flag and the plain double sum; groups can then
# be merged (after a join that repeats them, for instance) by summing those parts, and
# rounded at the end. Used to pre-aggregate before a join so the join sees one row per key
# instead of one per trip.


def exact_parts(c: Column | str, prefix: str) -> list[Column]:
    """Aggregate columns ``<prefix>_units, _rest, _n, _bad, _plain`` for a later merge."""
    x = _col(c)
    return [
        unit_sum(x).alias(f"{prefix}_units"),
        rest_sum(x).alias(f"{prefix}_rest"),
        F.count(x).cast("long").alias(f"{prefix}_n"),
        F.max(non_finite(x)).alias(f"{prefix}_bad"),
        F.sum(x).alias(f"{prefix}_plain"),
    ]


def merge_exact_parts(prefix: str) -> list[Column]:
    """Aggregate columns that merge :func:`exact_parts` rows of several groups."""
    sums = [F.sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in ("units", "rest", "n", "plain")]
    return [*sums, F.max(f"{prefix}_bad").alias(f"{prefix}_bad")]


def sum_from_parts(prefix: str, places: int) -> Column:
    """r<places> of the merged sum; NULL when no value was present."""
    exact = _rounded(_total(F.col(f"{prefix}_units"), F.col(f"{prefix}_rest")), places)
    return F.when(F.col(f"{prefix}_bad"), F.col(f"{prefix}_plain")).when(F.col(f"{prefix}_n") > 0, exact)


def mean_from_parts(prefix: str, places: int) -> Column:
    """r<places> of the merged mean; NULL when no value was present."""
    n = F.col(f"{prefix}_n")
    exact = _mean(_total(F.col(f"{prefix}_units"), F.col(f"{prefix}_rest")), n, places)
    return F.when(F.col(f"{prefix}_bad"), F.col(f"{prefix}_plain") / n.cast("double")).when(n > 0, exact)
