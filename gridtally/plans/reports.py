"""Standard reports and source tables for the dashboard charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import reports
from gridtally.operators.quality import clean_readings
from gridtally.operators.tallies import to_partial_aggregates
from gridtally.sources.exports import write_report
from gridtally.sources.tables import load_feed
from gridtally.sources.workspace import resolve_output_location

CHARTED_REGIONS = ("Aldervane", "Brunmarsh", "Corvenna", "Dunwerth", "Eskerholt")


def _load_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_partial_aggregates(clean_readings(load_feed(spark, data_dir)))


def daily_region_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export consumption, solar output, EV charging and temperature per date and region."""
    summary = reports.daily_region_summary(_load_partial_aggregates(spark, data_dir))
    location = resolve_output_location(spark, output, "daily_region_summary")
    return write_report(summary, location, ["date", "region"])


def hourly_load_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the mean consumption per reading for each region and hour of day."""
    profile = reports.hourly_load_profile(_load_partial_aggregates(spark, data_dir))
    location = resolve_output_location(spark, output, "hourly_load_profile")
    return write_report(profile, location, ["region", "hour"])


def hourly_grid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total household load across the grid for each hour."""
    return reports.hourly_grid_load(_load_partial_aggregates(spark, data_dir))


def peak_demand_per_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each day's peak hour and peak grid load."""
    peaks = reports.peak_demand_per_day(hourly_grid_load(spark, data_dir))
    location = resolve_output_location(spark, output, "peak_demand_per_day")
    return write_report(peaks, location, ["date"], single_file=True)


def daily_system_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system-wide consumption per date by summing the billed regional totals."""
    return reports.daily_system_totals(
        reports.daily_region_summary(_load_partial_aggregates(spark, data_dir))
    )


def daily_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption and its rolling mean over the last 30 reported days."""
    return reports.daily_consumption_trend(daily_system_totals(spark, data_dir))


def region_profile_series(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = CHARTED_REGIONS
) -> DataFrame:
    """Pivot the hourly load profiles of the given regions into one column per region."""
    profile = reports.hourly_load_profile(_load_partial_aggregates(spark, data_dir))
    return reports.region_profile_series(profile, regions)
