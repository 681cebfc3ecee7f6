"""Hourly load models at the meter, region and grid level."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.models import hourly, robust, sequence
from gridtally.models.peak import split_by_cutoff
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.operators.quality import clean_readings
from gridtally.sources.tables import load_feed, load_table
from gridtally.sources.workspace import materialize

TRAINING_CUTOFF = "2025-06-01"


def meter_hourly_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast every meter's hourly consumption a day ahead, starting at ``cutoff``."""
    return hourly.meter_hourly_forecast(
        get_latest_meter_hours(load_feed(spark, data_dir)), cutoff
    )


def week_ahead_regional_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast a week of regional hourly load per meter from ``cutoff``, with prediction bands."""
    clean_df = clean_readings(load_feed(spark, data_dir))
    regions = load_table(spark, data_dir, "service_regions")
    return hourly.week_ahead_regional_forecast(clean_df, regions, cutoff)


def robust_regional_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of each region's hourly household load that is robust to unflagged outliers."""
    clean_df = clean_readings(load_feed(spark, data_dir))
    return robust.robust_regional_load_model(
        clean_df, load_table(spark, data_dir, "service_regions")
    )


def sequence_model_load_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast hourly grid load a day ahead with a recurrent network, starting at ``cutoff``."""
    clean_df = clean_readings(load_feed(spark, data_dir))
    examples = sequence.build_sequence_examples(
        clean_df, load_table(spark, data_dir, "weather_forecasts")
    )
    train_df, scoring_df = split_by_cutoff(materialize(examples), cutoff)
    return sequence.forecast_grid_load(
        sequence.fit_sequence_model(train_df), scoring_df
    )
