"""Unrounded, mergeable partial aggregates (tallies) of readings, used by all standard reports.

A partial aggregate holds sums in exact units, value counts and maxima. A single reading is a valid
partial aggregate, and partial aggregates roll up to any coarser grain without losing precision.
Reports therefore give the same results from raw readings, from an hourly table shared across a
batch, or from a stored summary merged with new data, and never take an average of averages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import to_units
from gridtally.functions.readings import is_faulty

_MERGE_FUNCTIONS = {
    "readings": F.sum,
    "consumption_units": F.sum,
    "consumption_values": F.sum,
    "largest_kwh": F.max,
    "solar_units": F.sum,
    "ev_units": F.sum,
    "temperature_units": F.sum,
    "temperature_values": F.sum,
    "faults": F.sum,
    "checksum": F.sum,
}


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate keyed by ``clock_hour``, ``date`` and ``hour``.

    Spark prunes any aggregate columns that the downstream report does not use.
    """
    return readings.withColumns(
        {
            "clock_hour": clock.clock_hour(),
            "date": F.to_date("timestamp"),
            "hour": F.hour("timestamp"),
            "readings": F.lit(1).cast("long"),
            "consumption_units": to_units("consumption_kwh"),
            "consumption_values": F.isnotnull("consumption_kwh").cast("long"),
            "largest_kwh": F.col("consumption_kwh"),
            "solar_units": to_units("solar_generation_kwh"),
            "ev_units": to_units("ev_charging_kwh"),
            "temperature_units": to_units("temperature_c"),
            "temperature_values": F.isnotnull("temperature_c").cast("long"),
        }
    )


def build_merge_exprs(tallies: DataFrame) -> list[Column]:
    """Build merge expressions for the partial aggregate columns present in the input."""
    return [
        _MERGE_FUNCTIONS[name](name).alias(name)
        for name in tallies.columns
        if name in _MERGE_FUNCTIONS
    ]


def merge_partial_aggregates(tallies: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates by ``keys``. Null keys form their own groups."""
    return tallies.groupBy(*keys).agg(*build_merge_exprs(tallies))


def aggregate_hourly(tallies: DataFrame, *keys: str) -> DataFrame:
    """Roll up by clock hour and ``keys``. Output size does not grow with the number of meters."""
    merged = merge_partial_aggregates(tallies, "clock_hour", *keys)
    return merged.withColumns({"date": clock.date_of(), "hour": clock.hour_of_day()})


def aggregate_hourly_with_faults(readings: DataFrame) -> DataFrame:
    """Aggregate by clock hour, region and fault flag, keeping each faulty reading as its own row.

    Faulty readings retain all their columns in the ``fault`` struct, so a single scan can produce
    both the reports and the quarantine. ``readings`` must come directly from that scan, not from a
    shuffle, so that a retried task assigns the same fault ids as the first attempt.
    """
    fault_cols = {
        "fault_no": F.when(is_faulty(), F.monotonically_increasing_id()),
        "fault": F.when(is_faulty(), F.struct(*readings.columns)),
    }
    tallies = to_partial_aggregates(readings.withColumns(fault_cols))
    return aggregate_hourly(tallies, "region", "fault_flag", *fault_cols).drop(
        "fault_no"
    )
