"""Date and time arithmetic on wall-clock timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps in the daylight saving gap. These expressions avoid that conversion. Hourly data is keyed
by the *clock hour*, the number of whole hours since 1970-01-01 00:00: an integer key is cheap to
sort and shuffle, and consecutive hours differ by exactly one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
SUNDAY, SATURDAY = 1, 7


def timestamp_ntz_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal such as ``2025-04-01`` or ``2025-04-01 06:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of whole days, for timestamp arithmetic or duration comparisons."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def hours(num_hours: int) -> Column:
    """Return an interval of whole hours."""
    return F.expr(f"INTERVAL {num_hours:d} HOURS")


def add_hours(timestamp: ColumnOrName, num_hours: ColumnOrName) -> Column:
    """Add ``num_hours`` to a wall-clock timestamp. A date is treated as midnight."""
    return as_column(timestamp).cast("timestamp_ntz") + hours(1) * as_column(num_hours)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def clock_hour(timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the clock hour that contains ``timestamp``."""
    return F.unix_date(F.to_date(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)


def hour_start(hour: ColumnOrName = "clock_hour") -> Column:
    """Return the start timestamp of a clock hour."""
    return add_hours(timestamp_ntz_literal("1970-01-01"), hour)


def date_of(hour: ColumnOrName = "clock_hour") -> Column:
    """Return the date of a clock hour."""
    return F.date_from_unix_date(F.floor(as_column(hour) / HOURS_PER_DAY).cast("int"))


def hour_of_day(hour: ColumnOrName = "clock_hour") -> Column:
    """Return the hour of day (0 to 23) of a clock hour."""
    return F.pmod(hour, HOURS_PER_DAY)


def all_hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and nulls."""
    return F.when(F.dayofweek(timestamp).isin(SUNDAY, SATURDAY), 1).otherwise(0)


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the day-level calendar columns. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    return {
        "day_of_week": F.dayofweek(timestamp),
        "month": F.month(timestamp),
        "is_weekend": is_weekend(timestamp),
    }
