"""Per-household sensitivity of consumption to cold weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.exact import exact_mean
from gridtally.functions.profiles import heating_degrees
from gridtally.functions.readings import (
    has_plausible_temperature,
    is_usable,
    all_not_null,
)
from gridtally.operators.messages import distinct_messages
from gridtally.schema import READING_KEY


def meter_heating_sensitivity(
    feed: DataFrame, min_messages: int = 20, min_days: int = 14
) -> DataFrame:
    """Fit a least-squares regression of daily mean consumption on heating degrees for each meter.

    Days with fewer than ``min_messages`` are excluded, as their mean would be biased towards
    certain hours. A meter needs at least ``min_days`` days and non-constant heating degrees.
    """
    readings = feed.filter(
        is_usable() & all_not_null(*READING_KEY) & has_plausible_temperature()
    )
    readings = readings.withColumn("date", F.to_date("timestamp"))
    daily_df = (
        distinct_messages(
            readings, "meter_id", "date", "consumption_kwh", "temperature_c"
        )
        .groupBy("meter_id", "date")
        .agg(
            F.count("*").alias("messages"),
            exact_mean("consumption_kwh").alias("load"),
            heating_degrees(exact_mean("temperature_c")).alias("cold"),
        )
        .filter(F.col("messages") >= min_messages)
    )
    slope = F.regr_slope("load", "cold")
    residual_variance = F.var_pop("load") - slope * F.covar_pop("load", "cold")
    models = daily_df.groupBy("meter_id").agg(
        F.count("*").alias("days"),
        F.regr_intercept("load", "cold").alias("base_kwh"),
        slope.alias("kwh_per_degree"),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse_kwh"),
        (F.min("cold") < F.max("cold")).alias("varies"),
    )
    return models.filter(F.col("varies") & (F.col("days") >= min_days)).drop("varies")
