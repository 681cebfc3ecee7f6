"""Household consumption, EV charging and solar generation metrics.

``meter_hours`` comes from ``messages.get_latest_meter_hours``: the latest message per meter-hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock, profiles
from gridtally.functions.exact import exact_sum, from_units, to_units
from gridtally.functions.readings import is_clean, all_not_null
from gridtally.operators.messages import distinct_messages, filter_usable_hours
from gridtally.operators.runs import aggregate_hourly_runs


def _month_start() -> Column:
    return clock.month_start(clock.date_of()).alias("month_start")


def meter_load_factor(meter_hours: DataFrame) -> DataFrame:
    """Return total energy, peak hour and load factor (mean / peak) per meter and month."""
    total = exact_sum("consumption_kwh")
    peak = F.max("consumption_kwh")
    peak_hour = F.min_by(
        "clock_hour", F.struct(-F.col("consumption_kwh"), "clock_hour")
    )
    return (
        filter_usable_hours(meter_hours)
        .groupBy("meter_id", _month_start())
        .agg(
            F.count("*").alias("hours"),
            total.alias("total_kwh"),
            peak.alias("peak_kwh"),
            clock.hour_start(peak_hour).alias("peak_at"),
            F.when(peak > 0, total / F.count("*") / peak).alias("load_factor"),
        )
    )


def meter_consumption_trend(meter_hours: DataFrame, window_days: int = 30) -> DataFrame:
    """Compare each meter's mean hourly consumption per date with its trailing mean.

    The trailing window covers ``window_days`` calendar days, including the current date.
    """
    daily = (
        filter_usable_hours(meter_hours)
        .groupBy("meter_id", clock.date_of().alias("date"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(to_units("consumption_kwh")).alias("total"),
        )
    )
    meter_window = Window.partitionBy("meter_id").orderBy(F.unix_date("date"))
    trailing_window = meter_window.rangeBetween(1 - window_days, 0)
    daily = daily.withColumn(
        "trailing",
        F.sum("total").over(trailing_window) / F.sum("hours").over(trailing_window),
    )
    trailing_mean = F.col("trailing")
    return daily.select(
        "meter_id",
        "date",
        "hours",
        from_units("total").alias("total_kwh"),
        from_units(trailing_mean).alias("trailing_mean_kwh"),
        F.when(
            trailing_mean > 0, F.col("total") / F.col("hours") / trailing_mean
        ).alias("ratio"),
    )


def smoothed_meter_baselines(
    meter_hours: DataFrame, alpha: float = 0.2, max_difference_kwh: float = 1.0
) -> DataFrame:
    """Compute a spike-resistant, exponentially smoothed baseline per meter and hour of day.

    Each day's value updates the level by ``alpha`` times the difference, whose magnitude is first
    clipped to ``max_difference_kwh``. Clipping makes the updates order-dependent, so each series
    (one value per day) is folded in chronological order.
    """

    def update_level(level: Column, value: Column) -> Column:
        limit = F.lit(max_difference_kwh)
        return level + alpha * F.greatest(-limit, F.least(limit, value - level))

    series = F.sort_array(F.collect_list(F.struct("clock_hour", "consumption_kwh")))
    values = F.col("series.consumption_kwh")
    return (
        filter_usable_hours(meter_hours)
        .groupBy("meter_id", clock.hour_of_day().alias("hour"))
        .agg(
            F.count("*").alias("observations"),
            clock.date_of(F.max("clock_hour")).alias("last_date"),
            series.alias("series"),
        )
        .withColumn("baseline_kwh", F.aggregate(values, values[0], update_level))
        .drop("series")
    )


def ev_charging_sessions(meter_hours: DataFrame) -> DataFrame:
    """Sessionize consecutive hours in which a meter's clean readings show EV charging."""
    return aggregate_hourly_runs(
        meter_hours.filter(is_clean() & (F.col("ev_charging_kwh") > 0)),
        ["meter_id"],
        exact_sum("ev_charging_kwh").alias("energy_kwh"),
        F.max("ev_charging_kwh").alias("max_hour_kwh"),
    )


def solar_self_consumption(meter_hours: DataFrame) -> DataFrame:
    """Return solar self-consumption, grid exports and grid imports per generating meter and month.

    Demand is consumption plus EV charging. Null and negative energy values are treated as 0.
    """

    def to_non_negative_units(measure: str) -> Column:
        return F.greatest(to_units(measure), F.lit(0.0))

    demand = to_non_negative_units("consumption_kwh") + to_non_negative_units(
        "ev_charging_kwh"
    )
    solar = to_non_negative_units("solar_generation_kwh")
    monthly = (
        filter_usable_hours(meter_hours)
        .groupBy("meter_id", _month_start())
        .agg(
            F.sum(solar).alias("solar"),
            F.sum(demand).alias("demand"),
            F.sum(F.least(demand, solar)).alias("self_used"),
        )
    )
    self_used = F.col("self_used")
    return monthly.filter(F.col("solar") > 0).select(
        "meter_id",
        "month_start",
        from_units("solar").alias("generated_kwh"),
        from_units(self_used).alias("self_used_kwh"),
        from_units(F.col("solar") - self_used).alias("exported_kwh"),
        from_units(F.col("demand") - self_used).alias("imported_kwh"),
        (self_used / F.col("solar")).alias("self_use_share"),
    )


def standard_profile_deviation(
    feed: DataFrame, register: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compare actual consumption with the household's standard load profile per meter and month.

    Each clean message is counted once. Household size scales the profile by a constant, so the
    squared error expands into sums that are independent of it. These are aggregated first, so the
    register is joined to one row per meter and month instead of to every reading.
    """
    required_columns = ("meter_id", "timestamp", "consumption_kwh", "temperature_c")
    messages = distinct_messages(
        feed.filter(is_clean() & all_not_null(*required_columns)), *required_columns
    )
    actual = F.col("consumption_kwh")
    standard = F.col("standard")
    expected = profiles.standard_load("timestamp", F.hour("timestamp"), "temperature_c")
    monthly = (
        messages.withColumn("standard", expected)
        .groupBy("meter_id", clock.month_start("timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            exact_sum(actual).alias("actual_kwh"),
            F.sum(standard).alias("standard"),
            F.avg(actual * actual).alias("actual_squared"),
            F.avg(actual * standard).alias("product"),
            F.avg(standard * standard).alias("standard_squared"),
        )
    )
    households = register.filter(all_not_null("household_scale")).join(
        regions, "region"
    )
    scale = F.col("base_load_kwh") * F.col("household_scale")
    mean_squared_error = (
        F.col("actual_squared")
        - 2 * scale * F.col("product")
        + scale * scale * F.col("standard_squared")
    )
    return monthly.join(households, "meter_id").select(
        "meter_id",
        "month_start",
        "readings",
        "actual_kwh",
        (scale * standard).alias("expected_kwh"),
        F.sqrt(F.greatest(mean_squared_error, F.lit(0.0))).alias("rmse_kwh"),
    )


def demand_diversity(meter_hours: DataFrame, register: DataFrame) -> DataFrame:
    """Compare the coincident peak with the sum of meter peaks per registered region and month.

    Households do not peak together, so a network is sized for ``peak_per_meter_kwh`` rather than
    each household's maximum. ``coincidence`` is the ratio of the two, or null unless the individual
    peaks sum to more than 0. Hourly sums and per-meter maxima are computed in a single pass.
    """
    meter_hours = filter_usable_hours(meter_hours).join(
        register.select("meter_id", "region"), "meter_id"
    )
    keys = ["region", "month_start"]
    is_hourly_group = F.grouping("meter_id") == 1
    load = to_units("consumption_kwh")
    peaks = (
        meter_hours.select("*", _month_start())
        .groupingSets(
            [[*keys, "clock_hour"], [*keys, "meter_id"]],
            *keys,
            "clock_hour",
            "meter_id"
        )
        .agg(
            F.when(is_hourly_group, F.sum(load)).alias("joint"),
            F.when(~is_hourly_group, F.max(load)).alias("own"),
        )
    )
    coincident_peak = F.max("joint")
    sum_of_peaks = F.sum("own")
    meter_count = F.count("own")
    return peaks.groupBy(*keys).agg(
        meter_count.alias("meters"),
        from_units(coincident_peak).alias("joint_peak_kwh"),
        from_units(sum_of_peaks).alias("own_peaks_kwh"),
        from_units(coincident_peak / meter_count).alias("peak_per_meter_kwh"),
        F.when(sum_of_peaks > 0, coincident_peak / sum_of_peaks).alias("coincidence"),
    )
