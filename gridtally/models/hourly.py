"""Hourly load forecasts: day-ahead per meter and week-ahead per region."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.functions import clock, profiles
from gridtally.functions.clock import HOURS_PER_WEEK
from gridtally.functions.exact import exact_mean
from gridtally.functions.readings import all_not_null
from gridtally.models import NoTrainingDataError
from gridtally.models.least_squares import fit_per_group
from gridtally.operators.messages import filter_usable_hours
from gridtally.sources.workspace import materialize

# Number of preceding days in a meter's short-term and long-term baselines.
BASELINE_WINDOWS = {"recent_habit": 4, "settled_habit": 12}
METER_FEATURES = (*BASELINE_WINDOWS, "carry_over", "newcomer")

# Cap on the previous day's relative deviation from baseline; any excess is assumed to be a fault.
MAX_CARRY_OVER = 0.3


def _seasonal_keys() -> dict[str, Column]:
    return {
        "hour": clock.hour_of_day(),
        "is_weekend": clock.is_weekend(clock.date_of()),
    }


def _trimmed_mean(window: WindowSpec) -> Column:
    """Return the mean excluding the minimum and maximum, to ignore a single dropout or spike."""
    value = F.col("consumption_kwh")
    count = F.count("*").over(window)
    total = F.sum(value).over(window)
    extremes = F.min(value).over(window) + F.max(value).over(window)
    return F.when(count > 2, (total - extremes) / (count - 2)).when(
        count > 0, total / count
    )


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add ``METER_FEATURES`` and ``last_week_kwh`` in one shuffle, using only earlier dates."""
    seasonal_window = Window.partitionBy("meter_id", "hour", "is_weekend").orderBy(
        "clock_hour"
    )
    last_week_window = seasonal_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    baselines = {
        name: _trimmed_mean(seasonal_window.rowsBetween(-days, -1))
        for name, days in BASELINE_WINDOWS.items()
    }

    baseline = F.col("settled_habit")
    deviation = F.try_divide("consumption_kwh", baseline) - 1
    clipped_deviation = F.signum(deviation) * F.least(
        F.abs(deviation), F.lit(MAX_CARRY_OVER)
    )
    previous_day_window = (
        Window.partitionBy("meter_id").orderBy("day").rangeBetween(-1, -1)
    )
    standard_profile = profiles.load_shape("hour") * profiles.weekday_factor(
        clock.date_of()
    )
    return (
        hourly_df.repartition("meter_id")
        .withColumns({**_seasonal_keys(), "day": F.unix_date(clock.date_of())})
        .withColumns(
            {
                **baselines,
                "last_week_kwh": F.max("consumption_kwh").over(last_week_window),
            }
        )
        .withColumn(
            "carry_over", baseline * F.avg(clipped_deviation).over(previous_day_window)
        )
        .withColumn("newcomer", F.when(baseline.isNull(), standard_profile))
        .fillna(0, METER_FEATURES)
        .drop("hour", "is_weekend", "day")
    )


def meter_hourly_forecast(hourly_df: DataFrame, cutoff: str) -> DataFrame:
    """Forecast each usable ``get_latest_meter_hours`` row from ``cutoff`` on, using earlier dates.

    A single regression is trained on all meters before the cutoff. Its features are the meter's
    baselines for that hour and day type, and the previous day's deviation from baseline as a proxy
    for weather. Cold-start meters with no baseline get the standard load shape, scaled to the
    cold-start days in the training set. ``last_week_kwh`` is the seasonal naive benchmark.
    """
    hourly_df = materialize(_with_lag_features(filter_usable_hours(hourly_df)))
    is_train = F.col("clock_hour") < clock.clock_hour(
        clock.timestamp_ntz_literal(cutoff)
    )
    model = fit_per_group(
        hourly_df.filter(is_train), [], METER_FEATURES, "consumption_kwh"
    ).first()
    if not model.train_rows:
        raise NoTrainingDataError(f"There is no usable hour before {cutoff}.")
    terms = (
        weight * F.col(name) for name, weight in zip(METER_FEATURES, model.coefficients)
    )
    return hourly_df.filter(~is_train).select(
        "meter_id",
        clock.hour_start().alias("hour_start"),
        F.col("consumption_kwh").alias("actual_kwh"),
        "last_week_kwh",
        F.round(sum(terms, F.lit(model.intercept)), 4).alias("predicted_kwh"),
    )


def _seasonal_forecasts(history: DataFrame, profile_weeks: int) -> DataFrame:
    """Forecast load by day type and hour for each ``week`` from the preceding ``profile_weeks``.

    The forecast is the median profile of those weeks, scaled by the latest week's ratio to it.
    """
    week = F.col("week")
    group_keys = ["region", "week", "is_weekend", "hour"]
    lagged = history.withColumn(
        "lead", F.explode(F.lit(list(range(1, profile_weeks + 1))))
    )
    lagged = lagged.withColumn("week", week + F.col("lead")).repartition(
        "region", "week"
    )
    level = F.median(F.when(F.col("lead") == 1, F.try_divide("actual_kwh", "profile")))
    return (
        lagged.withColumn(
            "profile", F.median("actual_kwh").over(Window.partitionBy(*group_keys))
        )
        .withColumn(
            "level",
            F.coalesce(level.over(Window.partitionBy("region", week)), F.lit(1.0)),
        )
        .groupBy(*group_keys)
        .agg(F.max(F.col("profile") * F.col("level")).alias("predicted_kwh"))
    )


def week_ahead_regional_forecast(
    clean_readings: DataFrame,
    regions: DataFrame,
    cutoff: str,
    coverage: float = 0.9,
    profile_weeks: int = 4,
    min_hours: int = 2 * HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast each service region's mean load per reading for the 168 hours from ``cutoff``.

    Prediction intervals use the ``coverage`` quantile of the relative errors in a backtest over the
    last ``profile_weeks`` weeks; older errors reflect a different season. All steps after the first
    aggregation operate on one row per region and hour.
    """
    first_hour = clock.clock_hour(clock.timestamp_ntz_literal(cutoff))
    hourly_loads = materialize(
        clean_readings.filter(all_not_null("timestamp", "consumption_kwh"))
        .groupBy("region", clock.clock_hour().alias("clock_hour"))
        .agg(exact_mean("consumption_kwh").alias("actual_kwh"))
        .join(regions, "region", "left_semi")
    )
    calendar_cols = {
        "week": F.floor((F.col("clock_hour") - first_hour) / HOURS_PER_WEEK),
        **_seasonal_keys(),
    }
    history = hourly_loads.withColumns(calendar_cols).filter(F.col("week") < 0)
    forecasts = _seasonal_forecasts(history, profile_weeks)
    join_keys = ["region", *calendar_cols]

    predicted = F.col("predicted_kwh")
    relative_error = F.abs(F.try_divide("actual_kwh", predicted) - 1)
    recent_error = F.when(F.col("week") >= -profile_weeks, relative_error)
    region_stats = (
        history.join(forecasts, join_keys, "left")
        .groupBy("region")
        .agg(
            F.count("*").alias("hours"),
            F.median("actual_kwh").alias("typical_kwh"),
            F.coalesce(F.percentile(recent_error, coverage), F.lit(1.0)).alias(
                "margin"
            ),
        )
        .filter(F.col("hours") >= min_hours)
    )
    margin = F.abs(predicted) * F.col("margin")
    forecast_hours = F.sequence(first_hour, first_hour + HOURS_PER_WEEK - 1)
    return (
        region_stats.withColumn("clock_hour", F.explode(forecast_hours))
        .withColumns(calendar_cols)
        .join(forecasts, join_keys, "left")
        .withColumn("predicted_kwh", F.coalesce(predicted, "typical_kwh"))
        .join(hourly_loads, ["region", "clock_hour"], "left")
        .select(
            "region",
            clock.hour_start().alias("hour_start"),
            "actual_kwh",
            predicted,
            (predicted - margin).alias("lower_kwh"),
            (predicted + margin).alias("upper_kwh"),
        )
    )
