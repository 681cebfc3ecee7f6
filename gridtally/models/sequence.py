"""Day-ahead grid load forecasting with a single RNN trained on every meter's history.

Spark builds examples from the readings and hash-partitions them into shards of bounded size. In
each epoch, every shard trains its own copy of the weights and Spark averages the copies, so only
one vector of about a thousand values is collected. The grid forecast is the sum of the per-meter
forecasts, each weighted by its expected delivery rate, plus an uplift for new meters.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock, profiles
from gridtally.functions.draws import DEFAULT_SEED
from gridtally.functions.exact import (
    from_units,
    round_units,
    to_units,
    to_units_or_zero,
)
from gridtally.functions.readings import all_not_null
from gridtally.models import NoTrainingDataError
from gridtally.models.recurrent import encode, initial_weights, predict, train
from gridtally.operators.weather import get_day_ahead_temperatures
from gridtally.sources.tables import estimate_num_partitions
from gridtally.sources.workspace import cached

HISTORY_DAYS = 7
EXAMPLES_PER_SHARD = 10_000


class SequenceModel(NamedTuple):
    """Network weights and the scaling factors that aggregate meter forecasts to grid level.

    ``delivered`` is the fraction of hours delivered, indexed by days since the last reading.
    ``uplift`` is the ratio of total load to the load of meters that have history.
    """

    weights: np.ndarray
    delivered: list[float]
    uplift: float


def _daily_loads(clean_df: DataFrame) -> DataFrame:
    """Sum readings into 24 hourly ``loads`` per meter and date, with null for missing hours."""
    hour, load = F.col("hour"), F.col("load")
    hourly_sums = [F.sum(F.when(hour == h, load)) for h in range(clock.HOURS_PER_DAY)]
    return (
        clean_df.where(all_not_null("timestamp", "consumption_kwh"))
        .withColumns({"hour": F.hour("timestamp"), "load": to_units("consumption_kwh")})
        .groupBy("meter_id", F.to_date("timestamp").alias("date"))
        .agg(
            F.transform(F.array(hourly_sums), lambda total: from_units(total)).alias(
                "loads"
            )
        )
    )


def _exogenous_features(date: Column, temperature: Column) -> Column:
    temperature = F.coalesce(temperature, profiles.seasonal_temperature(date))
    heating = profiles.heating_degrees(temperature)
    cooling = profiles.cooling_degrees(temperature)
    return F.array(clock.is_weekend(date).cast("double"), heating / 10, cooling / 10)


def _temperature_forecast_windows(forecasts_df: DataFrame) -> DataFrame:
    """Build a date-to-forecast ``temperatures`` map for the window ending on each ``target``."""
    target_dates = F.sequence("date", F.date_add("date", HISTORY_DAYS - 1))
    entries = F.collect_list(F.struct("date", "forecast_temperature_c"))
    return (
        get_day_ahead_temperatures(forecasts_df)
        .withColumn("target", F.explode(target_dates))
        .groupBy("target")
        .agg(F.map_from_entries(entries).alias("temperatures"))
    )


def build_sequence_examples(clean_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Build one example per meter and ``date`` with readings on that day or the previous seven.

    ``history`` holds the hourly loads of the previous days, ``conditions`` the weather forecast and
    calendar features for the day after each, and ``actual`` the loads on the date itself. Readings
    with a null meter id form their own series, so all series sum to the grid load. ``days_since``
    counts days since the last reading, and is 0 for a new or returning meter with no history.
    """
    date, target = F.col("date"), F.col("target")
    meter_window = Window.partitionBy("meter_id").orderBy("date")
    history_window = meter_window.rowsBetween(1 - HISTORY_DAYS, 1)
    recent_loads = F.collect_list(F.struct("date", "loads")).over(history_window)
    # Each day with readings generates the examples for all dates up to the meter's next such day.
    last_target = F.least(
        F.date_add(date, HISTORY_DAYS), F.lead(date).over(meter_window)
    )
    has_history = F.datediff(date, F.lag(date).over(meter_window)) <= HISTORY_DAYS
    first_target = F.when(has_history, F.date_add(date, 1)).otherwise(date)
    null_loads = F.array_repeat(F.lit(None).cast("double"), clock.HOURS_PER_DAY)

    def get_loads(day: Column) -> Column:
        return F.coalesce(F.try_element_at("recent", day), null_loads)

    def get_next_day_features(day: Column) -> Column:
        next_day = F.date_add(day, 1)
        return _exogenous_features(next_day, F.try_element_at("temperatures", next_day))

    past_days = F.array(
        [F.date_sub(target, offset) for offset in range(HISTORY_DAYS, 0, -1)]
    )
    # Broadcast the forecasts (one row per date). Shuffling by date would put all meters'
    # histories in one task.
    weather_df = F.broadcast(_temperature_forecast_windows(forecasts_df))
    return (
        _daily_loads(clean_df)
        .repartition(estimate_num_partitions(clean_df), "meter_id")
        .withColumn("recent", F.map_from_entries(recent_loads))
        .withColumn("targets", F.sequence(first_target, last_target))
        .withColumn("target", F.explode("targets"))
        .join(weather_df, "target", "left")
        .select(
            "meter_id",
            target.alias("date"),
            F.datediff(target, date).alias("days_since"),
            F.flatten(F.transform(past_days, get_loads)).alias("history"),
            F.flatten(F.transform(past_days, get_next_day_features)).alias(
                "conditions"
            ),
            get_loads(target).alias("actual"),
        )
    )


def _estimate_coverage(examples_df: DataFrame) -> tuple[list[float], float]:
    loads_df = examples_df.select("days_since", F.explode("actual").alias("load"))
    share = F.count("load") / F.count("*")
    total = F.sum(to_units_or_zero("load"))
    stats = {
        row[0]: row[1:]
        for row in loads_df.groupBy("days_since").agg(share, total).collect()
    }
    shares, totals = zip(
        *(stats.get(days, (0.0, 0.0)) for days in range(HISTORY_DAYS + 1))
    )
    return [0.0, *shares[1:]], (
        sum(totals) / sum(totals[1:]) if sum(totals[1:]) > 0 else 1.0
    )


def fit_sequence_model(
    examples_df: DataFrame,
    epochs: int = 4,
    learning_rate: float = 0.004,
    seed: int = DEFAULT_SEED,
) -> SequenceModel:
    """Train on all observed hours that have history, with linear learning rate decay."""
    coverage = _estimate_coverage(examples_df)
    examples_df = examples_df.where(
        (F.col("days_since") > 0) & F.exists("actual", F.isnotnull)
    )
    num_shards = math.ceil(examples_df.count() / EXAMPLES_PER_SHARD)
    if not num_shards:
        raise NoTrainingDataError("No meter has readings before the cut-off.")
    train_df = examples_df.withColumn(
        "shard", F.pmod(F.xxhash64("meter_id", "date"), num_shards)
    )
    weights = initial_weights(seed)
    with cached(train_df.repartition(2 * num_shards, "shard")) as sharded_df:
        for epoch in range(epochs):
            weights = _train_epoch(
                sharded_df, weights, learning_rate * (1 - epoch / epochs), seed + epoch
            )
    return SequenceModel(weights, *coverage)


def _train_epoch(
    sharded_df: DataFrame, weights: np.ndarray, learning_rate: float, seed: int
) -> np.ndarray:
    def train_shard(pdf):
        shard_weights = train(
            weights, pdf.sort_values(["meter_id", "date"]), learning_rate, seed
        )
        return pd.DataFrame(
            {"position": range(len(shard_weights)), "weight": shard_weights}
        )

    weights_df = sharded_df.groupBy("shard").applyInPandas(
        train_shard, "position int, weight double"
    )
    mean_weights = (
        weights_df.groupBy("position").agg(F.round(F.avg("weight"), 9)).collect()
    )
    return np.array([weight for _, weight in sorted(mean_weights)])


def forecast_grid_load(model: SequenceModel, examples_df: DataFrame) -> DataFrame:
    """Return hourly predicted and actual grid load, up to the day after the last readings.

    ``actual_kwh`` sums all clean readings and is null for hours without any. ``meters`` is the
    number of meters with history to forecast from.
    """
    weights = model.weights
    days_since = F.col("days_since")

    @F.pandas_udf("array<double>")
    def predict_next_day(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(list(predict(weights, encode(pdf))))

    scored_df = examples_df.withColumn(
        "predicted", predict_next_day(F.struct("history", "conditions"))
    )
    hourly_loads = F.posexplode(F.arrays_zip("actual", "predicted")).alias(
        "hour", "load"
    )
    coverage_factor = model.uplift * F.get(F.lit(model.delivered), days_since)
    last_forecast_date = examples_df.where(days_since <= 1).agg(F.max("date")).scalar()
    return (
        scored_df.where(F.col("date") <= last_forecast_date)
        .select("date", days_since, hourly_loads)
        .groupBy("date", "hour")
        .agg(
            F.count_if(days_since > 0).alias("meters"),
            round_units(F.sum(to_units("load.actual")), 2).alias("actual_kwh"),
            F.round(F.sum(coverage_factor * F.col("load.predicted")), 2).alias(
                "predicted_kwh"
            ),
        )
        .select(
            clock.add_hours("date", "hour").alias("hour_start"),
            "meters",
            "actual_kwh",
            "predicted_kwh",
        )
    )
