"""Column-expression helpers shared by the operators: exact rounding, wall-clock time, casts."""

from farebox.functions.casting import to_int
from farebox.functions.clock import (
    WEEKDAY_NAMES,
    calendar_date,
    clock_hour,
    clock_minute,
    minute_boundaries,
    weekday_name,
)
from farebox.functions.exact import (
    exact_mean_rounded,
    exact_ratio_rounded,
    exact_sum_rounded,
    mean_of_ratio_rounded,
    round_half_away,
)

__all__ = [
    "WEEKDAY_NAMES",
    "calendar_date",
    "clock_hour",
    "clock_minute",
    "exact_mean_rounded",
    "exact_ratio_rounded",
    "exact_sum_rounded",
    "mean_of_ratio_rounded",
    "minute_boundaries",
    "round_half_away",
    "to_int",
    "weekday_name",
]
