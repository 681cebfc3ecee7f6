"""Predicates and derived measures over the standard reading and meter register columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column
from gridtally.functions.exact import to_units_or_zero

CLEAN_FLAG, FAULT_FLAG = 0, 1
PLAUSIBLE_TEMPERATURE_C = (-40, 50)
PLAUSIBLE_VOLTAGE_V = (100, 400)


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, (F.isnotnull(name) for name in columns))


def is_clean() -> Column:
    """Return true if the meter flagged the reading as clean."""
    return F.col("fault_flag") == CLEAN_FLAG


def is_faulty() -> Column:
    """Return true if the meter flagged the reading as a dropout or a spike."""
    return F.col("fault_flag") == FAULT_FLAG


def is_usable() -> Column:
    """Return true for a clean reading with non-null consumption."""
    return is_clean() & all_not_null("consumption_kwh")


def is_dropout() -> Column:
    """Return true if the reading has zero consumption."""
    return F.col("consumption_kwh") == 0


def has_plausible_temperature() -> Column:
    """Return true if the temperature is within the plausible outdoor range."""
    return F.col("temperature_c").between(*PLAUSIBLE_TEMPERATURE_C)


def is_out_of_service(date: ColumnOrName) -> Column:
    """Return true before ``installed_on`` and on or after ``removed_on``, ignoring null bounds."""
    date = as_column(date)
    return F.coalesce(
        (date < F.col("installed_on")) | (date >= F.col("removed_on")), F.lit(False)
    )


def net_load_units() -> Column:
    """Return a household's net load in fixed-point units: consumption plus EV minus solar.

    Null measures count as 0, and the result is negative when the household exports to the grid.
    """
    return (
        to_units_or_zero("consumption_kwh")
        + to_units_or_zero("ev_charging_kwh")
        - to_units_or_zero("solar_generation_kwh")
    )
