"""Point-in-time selection and accuracy metrics for temperature forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.exact import exact_mean
from gridtally.functions.readings import has_plausible_temperature, all_not_null
from gridtally.operators.messages import last_per_key


def get_day_ahead_temperatures(forecasts: DataFrame) -> DataFrame:
    """For each date, average the latest regional forecasts issued before that date."""
    eligible = forecasts.filter(
        all_not_null("temperature_c")
        & (F.to_date("issued_at") < F.col("forecast_date"))
    )
    latest = last_per_key(
        eligible,
        ["forecast_date", "region"],
        ["issued_at", "forecast_id"],
        ["temperature_c"],
    )
    return latest.groupBy(F.col("forecast_date").alias("date")).agg(
        exact_mean("temperature_c").alias("forecast_temperature_c")
    )


def compute_forecast_errors(clean_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute forecast bias and mean absolute error by region and lead time in days.

    Forecasts are deduplicated and compared with the mean of the region's plausible temperature
    readings on the forecast date.
    """
    actuals = (
        clean_df.filter(has_plausible_temperature())
        .groupBy("region", F.to_date("timestamp").alias("forecast_date"))
        .agg(exact_mean("temperature_c").alias("measured_c"))
    )
    error = F.col("temperature_c") - F.col("measured_c")
    lead_days = F.datediff("forecast_date", F.to_date("issued_at"))
    return (
        forecasts.filter(all_not_null("temperature_c"))
        .distinct()
        .join(actuals, ["region", "forecast_date"])
        .groupBy("region", lead_days.alias("lead_days"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias_c"),
            F.avg(F.abs(error)).alias("mae_c"),
        )
    )
