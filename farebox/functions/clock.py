"""Wall-clock calendar and duration expressions.

Trip times are meter readings without a time zone (``timestamp_ntz``). Spark applies
the session zone when a timestamp function returns a zoned ``timestamp`` (as
``date_trunc`` does), so a daylight-saving night can turn a 20-minute trip into 80.
Every expression here reads the wall-clock fields directly (date, hour, minute), which
never involve a zone, so results are the same whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (ISO day of week 1..7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_minute(ts: Column | str) -> Column:
    """Minutes from 1970-01-01 00:00 to the start of the clock minute holding ``ts``.

    Seconds and fractions are dropped, so two readings inside one clock minute share a
    value. ``unix_timestamp`` of a ``timestamp_ntz`` reads its wall-clock seconds with no
    zone involved; it truncates toward zero, so readings before 1970 take the slower
    path through the calendar date, hour and minute fields, which floors correctly.
    """
    t = _col(ts).cast("timestamp_ntz")
    seconds = F.unix_timestamp(t)
    fast = F.call_function("div", seconds - F.pmod(seconds, F.lit(60)), F.lit(60))
    fields = F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t).cast("long") * 60 + F.minute(t).cast("long")
    return F.when(t >= F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), fast).otherwise(fields)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Clock-minute boundaries crossed from ``start`` to ``end`` (negative if end is earlier).

    10:00:50 to 10:01:10 is 1; 10:00:05 to 10:00:55 is 0.
    """
    return clock_minute(end) - clock_minute(start)


def calendar_date(ts: Column | str) -> Column:
    return _col(ts).cast("date")


def clock_hour(ts: Column | str) -> Column:
    """Hour 0-23 of the wall-clock reading, as bigint."""
    return F.hour(_col(ts)).cast("long")


def hour_start(ts: Column | str) -> Column:
    """The first moment of the wall-clock hour that holds ``ts``, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", clock_hour(ts), calendar_date(ts).cast("timestamp_ntz"))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name of the reading's calendar date ('Monday' .. 'Sunday')."""
    iso_day = F.dayofweek(calendar_date(ts))  # 1 = Sunday .. 7 = Saturday
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, ((iso_day + 5) % 7 + 1).cast("int"))


def wall_clock_from_nanos(nanos: Column | str) -> Column:
    """A ``timestamp_ntz`` from nanoseconds since 1970-01-01 00:00 on the wall clock.

    Parquet files written with nanosecond timestamps are read as such longs when
    ``spark.sql.legacy.parquet.nanosAsLong`` is on. Sub-microsecond digits are dropped
    (floored, also before 1970); adding microseconds to an NTZ value involves no zone.
    """
    n = _col(nanos).cast("long")
    micros = F.call_function("div", n - F.pmod(n, F.lit(1000)), F.lit(1000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock; no zone is involved."""
    since = _col(ts).cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
