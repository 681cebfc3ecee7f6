"""Daily feature and label tables for training the peak demand models.

Pass ``by`` to aggregate each grid segment, such as a region, independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import from_units, round_units
from gridtally.functions.readings import all_not_null
from gridtally.operators.joins import null_safe_join
from gridtally.operators.tallies import aggregate_hourly, build_merge_exprs
from gridtally.operators.weather import get_day_ahead_temperatures

PEAK_LABEL = "peak_grid_demand_kwh"

# The daily total includes the peak hour, so these give a same-day estimate, not a forecast.
SAME_DAY_FEATURES = (
    "temperature_c",
    "day_of_week",
    "month",
    "is_weekend",
    "total_daily_kwh",
)

DAY_AHEAD_FEATURES = (
    "forecast_temperature_c",
    "day_of_week",
    "month",
    "is_weekend",
    "previous_peak_kwh",
)


def get_first_temperatures(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each date's first temperature, ordered by meter ID (nulls last), timestamp and value.

    Selecting the first row requires a sort. Each meter has one temperature per day, so a hash
    pre-aggregation reduces the sort input by a factor of 24.
    """
    first_row = F.min(
        F.struct(F.isnull("meter_id"), "meter_id", "timestamp", "temperature_c")
    )
    return (
        readings.filter(all_not_null("timestamp", "temperature_c"))
        .groupBy(*by, F.to_date("timestamp").alias("date"), "meter_id", "temperature_c")
        .agg(F.min("timestamp").alias("timestamp"))
        .groupBy(*by, "date")
        .agg(first_row["temperature_c"].alias("first_temperature"))
    )


def compute_daily_stats(
    tallies: DataFrame,
    temperature: str | DataFrame = "first",
    by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute total consumption, maximum reading, temperature and calendar columns per date.

    Args:
        temperature: ``"first"`` uses ``get_first_temperatures``, which is independent of row order.
            Merged tallies lose that detail, so pass the precomputed DataFrame for them instead.
            ``"mean"`` averages over all readings.
        extra_aggs: additional aggregates over each day's tallies, keyed by output column name.
    """
    if not isinstance(temperature, DataFrame) and temperature not in ("first", "mean"):
        raise ValueError(f"temperature must be 'first' or 'mean', not {temperature!r}.")
    daily_df = (
        tallies.filter(all_not_null("date"))
        .groupBy(*by, "date")
        .agg(
            *build_merge_exprs(tallies),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )
    temperature_expr = from_units(
        F.try_divide("temperature_units", "temperature_values")
    )
    if temperature != "mean":
        first_temperatures = (
            get_first_temperatures(tallies, by)
            if temperature == "first"
            else temperature
        )
        daily_df = null_safe_join(daily_df, first_temperatures, [*by, "date"], "left")
        temperature_expr = F.col("first_temperature")
    return daily_df.select(
        *by,
        "date",
        round_units("consumption_units", 2).alias("total_daily_kwh"),
        F.round("largest_kwh", 4).alias("peak_reading_kwh"),
        temperature_expr.alias("temperature_c"),
        *[expr.alias(name) for name, expr in clock.calendar_columns("date").items()],
        *extra_aggs,
    )


def to_peak_labels(peaks: DataFrame) -> DataFrame:
    """Convert the daily peak report to training labels."""
    return peaks.select("date", F.col("total_grid_load_kwh").alias(PEAK_LABEL))


def daily_features(
    tallies: DataFrame, temperature: str | DataFrame = "first", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``compute_daily_stats`` with the daily peak as the label. Rows with nulls are kept.

    Daily rows are rolled up from hourly aggregates, so the peak needs no second scan or join.
    """
    if temperature == "first":
        temperature = get_first_temperatures(tallies, by)
    peak = round_units(F.max("consumption_units"), 2)
    return compute_daily_stats(
        aggregate_hourly(tallies, *by), temperature, by, **{PEAK_LABEL: peak}
    )


def build_day_ahead_features(labels: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each daily peak with the ``DAY_AHEAD_FEATURES`` available the previous evening."""
    previous_peaks = labels.select(
        F.date_add("date", 1).alias("date"),
        F.col(PEAK_LABEL).alias("previous_peak_kwh"),
    )
    joined = labels.join(previous_peaks, "date").join(
        get_day_ahead_temperatures(forecasts), "date"
    )
    return joined.withColumns(clock.calendar_columns("date"))
