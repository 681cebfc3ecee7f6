"""Exact sums and rounding of measurements, using fixed-point arithmetic on doubles.

Meters report at most four decimal places. Summing such values as doubles depends on row order,
which can change a rounded figure or a peak hour between runs; casting each value to a decimal is
about twice as slow. Values are therefore scaled to *units* of 0.0001. Integers sum exactly as
doubles up to 2**53 units (900 billion kWh), which is also the point where a double can no longer
represent four decimal places. Beyond that, a sum loses precision but cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column

DECIMALS = 4
UNITS_PER_ONE = 10.0**DECIMALS


def to_units(value: ColumnOrName) -> Column:
    """Scale a value to fixed-point units, without truncating digits beyond four decimal places."""
    value = as_column(value)
    scaled = value * UNITS_PER_ONE
    rounded = F.rint(scaled)
    return F.when(rounded / UNITS_PER_ONE == value, rounded).otherwise(scaled)


def to_units_or_zero(value: ColumnOrName) -> Column:
    """Scale a value to fixed-point units, treating null as 0."""
    return F.coalesce(to_units(value), F.lit(0.0))


def from_units(units: ColumnOrName) -> Column:
    """Convert fixed-point units back to the original scale."""
    return as_column(units) / UNITS_PER_ONE


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an order-independent sum, or null if there are none."""
    return from_units(F.sum(to_units(value)))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an order-independent, unrounded mean."""
    return from_units(F.avg(to_units(value)))


def round_units(units: ColumnOrName, places: int) -> Column:
    """Convert fixed-point units to the original scale, rounding half away from zero."""
    return F.round(as_column(units) / 10.0 ** (DECIMALS - places)) / 10.0**places


def round_mean(total_units: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Return the mean on the original scale, rounded half away from zero; null if ``count`` is 0.

    Only one division happens before rounding, so ties fall exactly on .5.
    """
    divisor = as_column(count) * 10.0 ** (DECIMALS - places)
    return F.round(F.try_divide(total_units, divisor)) / 10.0**places
