"""Standard household profiles: expected meter readings by hour, date and temperature.

Every ``date`` argument also accepts a timestamp. A profile is null if an input it needs is null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column
from gridtally.functions.clock import is_weekend

DAYS_PER_YEAR = 365

# Daily load shape: a constant baseline plus two Gaussians of (height, centre hour, width in hours).
BASE_SHARE = 0.25
MORNING_PEAK = (0.35, 8, 2.0)
EVENING_PEAK = (0.55, 19, 2.5)

# Annual temperature curve, with days counted from 0 on 1 January.
MEAN_TEMPERATURE_C = 9.0
TEMPERATURE_SWING_C = 9.0
COLDEST_DAY = 15

# Sensitivity of demand to temperature and day of the week.
HEATING_BELOW_C = 10
HEATING_PER_DEGREE = 0.02
COOLING_ABOVE_C = 24
COOLING_PER_DEGREE = 0.015
WEEKEND_FACTOR = 0.85

# Yield of a standard rooftop solar installation.
SOLAR_PEAK_KWH = 1.8
SUNRISE_HOUR = 6
SUNSET_HOUR = 18
SUNNIEST_DAY = 172


def _gaussian(hour: Column, height: float, centre: float, width: float) -> Column:
    return height * F.exp(F.pow(hour - centre, 2) / (-2 * width * width))


def _annual_cosine(date: ColumnOrName, peak_day: int) -> Column:
    return F.cos((F.dayofyear(date) - (peak_day + 1)) * (math.tau / DAYS_PER_YEAR))


def _positive_part(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)


def load_shape(hour: ColumnOrName) -> Column:
    """Return the fraction of its base load a household draws at an hour of day, capped at 1."""
    hour = as_column(hour)
    fraction = (
        BASE_SHARE + _gaussian(hour, *MORNING_PEAK) + _gaussian(hour, *EVENING_PEAK)
    )
    return F.when(hour.isNotNull(), F.least(fraction, F.lit(1.0)))


def seasonal_temperature(date: ColumnOrName) -> Column:
    """Return the typical outdoor temperature for the time of year."""
    return MEAN_TEMPERATURE_C - TEMPERATURE_SWING_C * _annual_cosine(date, COLDEST_DAY)


def heating_degrees(temperature: ColumnOrName) -> Column:
    """Return the degrees below the heating threshold, floored at 0."""
    return _positive_part(HEATING_BELOW_C - as_column(temperature))


def cooling_degrees(temperature: ColumnOrName) -> Column:
    """Return the degrees above the cooling threshold, floored at 0."""
    return _positive_part(as_column(temperature) - COOLING_ABOVE_C)


def weekday_factor(date: ColumnOrName) -> Column:
    """Return the day-of-week demand multiplier, relative to a working day."""
    return F.when(is_weekend(date) == 1, WEEKEND_FACTOR).when(F.isnotnull(date), 1.0)


def demand_factor(date: ColumnOrName, temperature: ColumnOrName) -> Column:
    """Return the demand multiplier, relative to a mild working day."""
    heating = HEATING_PER_DEGREE * heating_degrees(temperature)
    cooling = COOLING_PER_DEGREE * cooling_degrees(temperature)
    return (1 + heating + cooling) * weekday_factor(date)


def standard_load(
    date: ColumnOrName, hour: ColumnOrName, temperature: ColumnOrName
) -> Column:
    """Return the expected consumption per kWh of a household's base load."""
    return load_shape(hour) * demand_factor(date, temperature)


def solar_profile(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the expected hourly solar output; exactly 0 at sunrise, at sunset and at night."""
    hour = as_column(hour)
    elevation = F.sin((hour - SUNRISE_HOUR) * (math.pi / (SUNSET_HOUR - SUNRISE_HOUR)))
    seasonal_factor = (1 + _annual_cosine(date, SUNNIEST_DAY)) / 2
    is_dark = (hour <= SUNRISE_HOUR) | (hour >= SUNSET_HOUR)
    return F.when(is_dark, 0.0).otherwise(SOLAR_PEAK_KWH * elevation * seasonal_factor)
