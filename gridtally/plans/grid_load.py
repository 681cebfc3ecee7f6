"""Grid planning jobs: peaks, ramps, load duration and weather sensitivity."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import grid_load, households, sketches
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.operators.quality import clean_readings
from gridtally.sources.tables import load_feed, load_table


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(load_feed(spark, data_dir))


def net_load_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak and trough of net load (consumption plus EV charging minus solar)."""
    return grid_load.net_load_extremes(_load_clean_readings(spark, data_dir))


def regional_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of the daily system peak, along with its own peak."""
    return grid_load.regional_peak_shares(_load_clean_readings(spark, data_dir))


def top_peak_contributors(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top meters by load in each day's peak hour, as demand response candidates."""
    return grid_load.top_peak_contributors(
        _load_clean_readings(spark, data_dir), places
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours in which each region's load is at or above each level."""
    return grid_load.load_duration_curve(_load_clean_readings(spark, data_dir))


def daily_grid_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest hour-over-hour increase and decrease in grid load for each day."""
    return grid_load.daily_grid_ramps(_load_clean_readings(spark, data_dir))


def demand_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly coincident peak with the sum of its household peaks."""
    register_df = load_table(spark, data_dir, "meter_register")
    return households.demand_diversity(
        get_latest_meter_hours(load_feed(spark, data_dir)), register_df
    )


def overnight_charging_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each region's EV charging to the lowest-load night hours to estimate peak reduction."""
    return grid_load.overnight_charging_plan(_load_clean_readings(spark, data_dir))


def monthly_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy by meter, region and system, with a grand total."""
    return grid_load.monthly_energy_rollup(_load_clean_readings(spark, data_dir))


def temperature_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by outdoor temperature band, region and weekday or weekend."""
    return grid_load.temperature_load_curve(_load_clean_readings(spark, data_dir))


def approx_load_profile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentile bands around the hourly regional load profile."""
    return sketches.load_profile_bands(_load_clean_readings(spark, data_dir))
