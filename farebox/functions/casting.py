"""Casts with the rounding rules the trip contract fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _is_fractional(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType, DecimalType))


def to_int(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as int.

    A fractional value is rounded half to even first (2.5 -> 2, 2.7 -> 3), as the
    warehouse the contract was written for casts; integral input is cast directly. A
    value outside int range (or NaN) fails the job instead of turning into NULL.
    """
    c = F.col(name)
    value = F.bround(c, 0) if _is_fractional(df.schema[name].dataType) else c
    # Checked here as well, so the failure does not depend on the session's ANSI setting.
    in_range = value.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return F.when(c.isNull() | in_range, value.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} out of int range: "), c.cast("string")))
    ).cast("int")
