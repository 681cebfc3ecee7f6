"""Grid load metrics for capacity and stability planning.

All functions take clean readings and count every row, including duplicates. Sums are exact, and
ties are broken by earliest hour. Readings are pre-aggregated to hourly or monthly sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column, clock
from gridtally.functions.exact import (
    from_units,
    round_units,
    to_units,
    to_units_or_zero,
)
from gridtally.functions.readings import net_load_units, all_not_null
from gridtally.operators import ranking
from gridtally.operators.tallies import (
    aggregate_hourly,
    merge_partial_aggregates,
    build_merge_exprs,
    to_partial_aggregates,
)
from gridtally.sources.tables import create_literal_df
from gridtally.sources.workspace import materialize


def _aggregate_metered_readings(clean_readings: DataFrame) -> DataFrame:
    return to_partial_aggregates(
        clean_readings.filter(all_not_null("timestamp", "consumption_kwh"))
    )


def value_at_max(value: ColumnOrName, measure: ColumnOrName) -> Column:
    """Return an aggregate for ``value`` at the earliest ``hour`` with the highest ``measure``."""
    return value_at_min(value, -as_column(measure))


def value_at_min(value: ColumnOrName, measure: ColumnOrName) -> Column:
    """Return an aggregate for ``value`` at the earliest ``hour`` with the lowest ``measure``."""
    return F.min_by(value, F.struct(measure, "hour"))


def net_load_extremes(clean_readings: DataFrame) -> DataFrame:
    """Return daily net load extremes, with EV energy at the peak and solar energy at the trough."""
    hourly = (
        clean_readings.filter(all_not_null("timestamp"))
        .groupBy(
            F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")
        )
        .agg(
            from_units(F.sum(net_load_units())).alias("net"),
            from_units(F.sum(to_units_or_zero("ev_charging_kwh"))).alias("ev"),
            from_units(F.sum(to_units_or_zero("solar_generation_kwh"))).alias("solar"),
        )
    )
    return hourly.groupBy("date").agg(
        value_at_max("hour", "net").alias("peak_hour"),
        F.max("net").alias("peak_net_kwh"),
        value_at_max("ev", "net").alias("ev_at_peak_kwh"),
        value_at_min("hour", "net").alias("trough_hour"),
        F.min("net").alias("trough_net_kwh"),
        value_at_min("solar", "net").alias("solar_at_trough_kwh"),
    )


def regional_peak_shares(clean_readings: DataFrame) -> DataFrame:
    """Return each region's load and share in the daily system peak hour, and its own daily peak."""
    hourly = merge_partial_aggregates(
        _aggregate_metered_readings(clean_readings), "date", "hour", "region"
    ).repartition("date")
    system_units = F.sum("consumption_units").over(Window.partitionBy("date", "hour"))
    system_peak = value_at_max(
        F.struct("hour", "system_units"), round_units("system_units", 2)
    )
    hourly = hourly.withColumn("system_units", system_units).withColumn(
        "peak", system_peak.over(Window.partitionBy("date"))
    )
    is_peak = F.col("hour") == F.col("peak.hour")
    coincident_load = F.sum(F.when(is_peak, F.col("consumption_units")).otherwise(0.0))
    return hourly.groupBy("date", "region").agg(
        F.max("peak.hour").alias("system_peak_hour"),
        from_units(coincident_load).alias("coincident_kwh"),
        F.try_divide(coincident_load, F.max("peak.system_units")).alias("peak_share"),
        value_at_max("hour", "consumption_units").alias("own_peak_hour"),
        from_units(F.max("consumption_units")).alias("own_peak_kwh"),
    )


def top_peak_contributors(clean_readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` meters by consumption in each daily peak hour, with their load share.

    The daily peak hours are collected first and applied as a filter, so only 1/24 of the readings
    are aggregated per meter.
    """
    readings = _aggregate_metered_readings(clean_readings)
    peak = F.struct("clock_hour", F.col("consumption_units").alias("system_units"))
    daily_peaks = materialize(
        aggregate_hourly(readings)
        .groupBy("date")
        .agg(value_at_max(peak, round_units("consumption_units", 2)).alias("peak"))
        .select("peak.*")
    )
    is_peak = F.col("clock_hour").isin(
        [row.clock_hour for row in daily_peaks.collect()]
    )
    rank_window = Window.partitionBy("clock_hour").orderBy(
        F.desc("meter_kwh"), "meter_id"
    )
    return (
        merge_partial_aggregates(
            readings.filter(is_peak & all_not_null("meter_id")),
            "clock_hour",
            "meter_id",
        )
        .withColumn("meter_kwh", from_units("consumption_units"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(daily_peaks, "clock_hour")
        .select(
            clock.date_of().alias("date"),
            "place",
            clock.hour_of_day().alias("peak_hour"),
            "meter_id",
            "meter_kwh",
            F.try_divide("consumption_units", "system_units").alias("peak_share"),
        )
    )


def load_duration_curve(clean_readings: DataFrame) -> DataFrame:
    """For each region and hour, count the hours at or above its load and sum the excess energy."""
    load = F.col("consumption_units")
    cumulative_window = Window.partitionBy("region").orderBy(load.desc())
    region_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hours_at_or_above = F.count("*").over(cumulative_window)
    return merge_partial_aggregates(
        _aggregate_metered_readings(clean_readings), "region", "clock_hour"
    ).select(
        "region",
        clock.hour_start().alias("hour_start"),
        from_units(load).alias("load_kwh"),
        hours_at_or_above.alias("hours_at_or_above"),
        (hours_at_or_above / F.count("*").over(region_window)).alias("share_of_hours"),
        from_units(
            F.sum(load).over(cumulative_window) - hours_at_or_above * load
        ).alias("energy_above_kwh"),
    )


def daily_grid_ramps(clean_readings: DataFrame) -> DataFrame:
    """Return the maximum and minimum hour-over-hour load change for each date.

    Each hour's load is emitted once for that hour and once, negated, for the next. Summing hours
    that have both rows gives the ramp and avoids an unpartitioned window over the time series.
    """
    hour = F.col("clock_hour")
    load = F.col("consumption_units")
    signed_loads = F.stack(F.lit(2), hour, load, hour + 1, -load).alias(
        "clock_hour", "change"
    )
    ramps = (
        aggregate_hourly(_aggregate_metered_readings(clean_readings))
        .select(signed_loads)
        .groupBy(clock.date_of().alias("date"), clock.hour_of_day().alias("hour"))
        .agg(from_units(F.sum("change")).alias("ramp"), F.count("*").alias("sides"))
        .filter(F.col("sides") == 2)
    )
    return ramps.groupBy("date").agg(
        F.count("*").alias("ramps"),
        value_at_max("hour", "ramp").alias("max_ramp_hour"),
        F.max("ramp").alias("max_ramp_kwh"),
        value_at_min("hour", "ramp").alias("min_ramp_hour"),
        F.min("ramp").alias("min_ramp_kwh"),
    )


def overnight_charging_plan(
    clean_readings: DataFrame, start_hour: int = 18, end_hour: int = 6
) -> DataFrame:
    """Return the load and a valley-filling overnight EV charging schedule per region and hour.

    A night runs from ``start_hour`` to ``end_hour`` (exclusive). Its charging is reallocated to its
    lowest-load hours until they reach a common level (water-filling). Filling only the k lowest
    hours never underestimates that level, so it is the minimum over all k. Daytime charging is
    unchanged.
    """
    base_load = to_units_or_zero("consumption_kwh") - to_units_or_zero(
        "solar_generation_kwh"
    )
    ev_load = F.greatest(to_units_or_zero("ev_charging_kwh"), F.lit(0.0))
    hourly = (
        clean_readings.filter(all_not_null("timestamp"))
        .groupBy("region", clock.clock_hour().alias("clock_hour"))
        .agg(F.sum(base_load).alias("base"), F.sum(ev_load).alias("ev"))
    )
    hours_since_start = clock.hour_of_day(F.col("clock_hour") - start_hour)
    is_night = hours_since_start < (end_hour - start_hour) % clock.HOURS_PER_DAY
    # Each daytime hour forms its own period, so its charging is not reallocated.
    period_start = F.col("clock_hour") - F.when(is_night, hours_since_start).otherwise(
        0
    )
    period_window = Window.partitionBy("region", "start")
    cumulative_window = period_window.orderBy("base")
    fill_level = (
        F.sum("ev").over(period_window) + F.sum("base").over(cumulative_window)
    ) / F.count("*").over(cumulative_window)
    planned_load = F.greatest(F.min("filled").over(period_window), "base")
    return (
        hourly.withColumn("start", period_start)
        .withColumn("filled", fill_level)
        .select(
            "region",
            clock.hour_start().alias("hour_start"),
            from_units("base").alias("base_kwh"),
            from_units("ev").alias("ev_kwh"),
            from_units(planned_load - F.col("base")).alias("planned_ev_kwh"),
            from_units(planned_load).alias("planned_load_kwh"),
        )
    )


def monthly_energy_rollup(clean_readings: DataFrame) -> DataFrame:
    """Roll up monthly energy by meter, region and system, plus a grand total, tagged by ``level``.

    Subtotals are rolled up from meter-level aggregates to avoid replicating readings per level.
    """
    keys = ["month_start", "region", "meter_id"]
    timestamped = clean_readings.filter(all_not_null("timestamp"))
    readings = to_partial_aggregates(timestamped).withColumn(
        "month_start", clock.month_start("timestamp")
    )
    meter_totals = merge_partial_aggregates(readings, *keys).withColumn(
        "counted_id", F.col("meter_id")
    )
    # An empty rollup has no grand total, so add a zero-count row; its other levels are dropped.
    placeholder = create_literal_df(
        clean_readings.sparkSession, [{"readings": 0}], "readings bigint"
    )
    meter_totals = meter_totals.unionByName(placeholder, allowMissingColumns=True)
    level = (
        F.when(F.grouping("month_start") == 1, "total")
        .when(F.grouping("region") == 1, "system")
        .when(F.grouping("meter_id") == 1, "region")
        .otherwise("meter")
    )
    totals = meter_totals.rollup(*keys).agg(
        level.alias("level"),
        F.count_distinct("counted_id").alias("meters"),
        *build_merge_exprs(meter_totals),
    )
    return totals.filter("readings > 0 OR level = 'total'").select(
        "level",
        *keys,
        "readings",
        "meters",
        from_units("consumption_units").alias("consumption_kwh"),
        from_units("solar_units").alias("solar_kwh"),
        from_units("ev_units").alias("ev_kwh"),
    )


def temperature_load_curve(clean_readings: DataFrame, band_width: int = 2) -> DataFrame:
    """Return mean and exact p95 consumption by region, weekend flag and temperature band.

    The percentile is computed from a histogram whose size is bounded by the meters' resolution.
    """
    keys = ["region", "is_weekend", "band_c"]
    band = F.floor(F.col("temperature_c") / band_width) * band_width
    histogram = (
        clean_readings.filter(
            all_not_null("timestamp", "consumption_kwh", "temperature_c")
        )
        .withColumns(
            {"is_weekend": clock.is_weekend("timestamp"), "band_c": band.cast("int")}
        )
        .groupBy(*keys, "consumption_kwh")
        .count()
    )
    total = F.sum(to_units("consumption_kwh") * F.col("count"))
    return (
        ranking.with_running_count(histogram, keys, "consumption_kwh")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("readings"),
            from_units(total / F.sum("count")).alias("mean_kwh"),
            ranking.percentile("consumption_kwh", 95).alias("p95_kwh"),
        )
    )
