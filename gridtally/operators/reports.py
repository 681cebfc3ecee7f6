"""Standard reports built from partial aggregates (tallies) of clean readings.

Rows are not deduplicated. A null date, hour or region forms its own group, and strings are compared
exactly. Each metric ignores nulls in its own input column and is null if all values are null.
Load means household consumption: EV charging is not added and solar output is not subtracted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.exact import (
    exact_sum,
    from_units,
    round_mean,
    round_units,
    to_units,
)
from gridtally.operators.tallies import merge_partial_aggregates

TREND_ROWS = 30


def summary_metrics() -> list[Column]:
    """Build the daily regional summary's rounded metrics from merged partial aggregates."""
    return [
        round_units("consumption_units", 2).alias("total_consumption_kwh"),
        round_mean("consumption_units", "consumption_values", 4).alias(
            "avg_consumption_kwh"
        ),
        F.round("largest_kwh", 4).alias("peak_meter_consumption_kwh"),
        round_units("solar_units", 2).alias("total_solar_kwh"),
        round_units("ev_units", 2).alias("total_ev_kwh"),
        round_mean("temperature_units", "temperature_values", 2).alias(
            "avg_temperature_c"
        ),
    ]


def daily_region_summary(tallies: DataFrame) -> DataFrame:
    """Compute energy totals, mean and peak consumption, and mean temperature by date and region."""
    return merge_partial_aggregates(tallies, "date", "region").select(
        "date", "region", *summary_metrics()
    )


def hourly_load_profile(tallies: DataFrame) -> DataFrame:
    """Compute mean consumption per reading by region and hour of day, across all dates."""
    mean = round_mean("consumption_units", "consumption_values", 4)
    return merge_partial_aggregates(tallies, "region", "hour").select(
        "region", "hour", mean.alias("avg_consumption_kwh")
    )


def hourly_grid_load(tallies: DataFrame) -> DataFrame:
    """Compute the total grid load for each date and hour in the input."""
    return merge_partial_aggregates(tallies, "date", "hour").select(
        "date", "hour", round_units("consumption_units", 2).alias("total_grid_load_kwh")
    )


def peak_demand_per_day(grid_load: DataFrame) -> DataFrame:
    """Return each date's peak row from ``hourly_grid_load``, breaking ties by earliest hour."""
    peak_window = Window.partitionBy("date").orderBy(
        F.desc("total_grid_load_kwh"), "hour"
    )
    ranked = grid_load.withColumn("place", F.row_number().over(peak_window))
    return ranked.filter(F.col("place") == 1).drop("place")


def daily_system_totals(summary: DataFrame) -> DataFrame:
    """Sum consumption per date from *rounded* regional totals, to match the regional report."""
    total = F.coalesce(exact_sum("total_consumption_kwh"), F.lit(0.0))
    dated_rows = summary.filter(F.isnotnull("date"))
    return dated_rows.groupBy("date").agg(total.alias("total_consumption_kwh"))


def daily_consumption_trend(
    totals: DataFrame, window_size: int = TREND_ROWS
) -> DataFrame:
    """Add ``rolling_30d``, the trailing mean of up to ``window_size`` daily totals.

    Dates without readings are not counted. An unpartitioned window is safe because the input has
    one row per date, regardless of the number of meters.
    """
    trailing_window = Window.orderBy("date").rowsBetween(
        1 - window_size, Window.currentRow
    )
    mean = F.avg(to_units("total_consumption_kwh")).over(trailing_window)
    return totals.withColumn("rolling_30d", from_units(mean))


def region_profile_series(profile: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Pivot the load profiles of ``regions`` into one column per region, named in lowercase."""
    pivot_exprs = [
        F.max(F.when(F.col("region") == region, F.col("avg_consumption_kwh"))).alias(
            region.lower()
        )
        for region in regions
    ]
    filtered = profile.filter(F.col("region").isin(*regions) & F.isnotnull("hour"))
    return filtered.groupBy("hour").agg(*pivot_exprs)
