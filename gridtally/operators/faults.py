"""Meter fault detection from fault flags and reading values. Each message is counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import from_units, to_units
from gridtally.functions.readings import is_dropout, is_faulty, all_not_null
from gridtally.operators import ranking
from gridtally.operators.joins import salted_join
from gridtally.operators.messages import (
    count_messages,
    distinct_messages,
    count_messages_where,
    filter_usable_hours,
)
from gridtally.operators.runs import aggregate_hourly_runs
from gridtally.schema import READING_KEY
from gridtally.session import shuffle_partitions
from gridtally.sources.workspace import materialize


def meter_fault_ranking(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Rank meters that flagged a fault by fault rate within their registered region."""
    fault_exprs = {
        "faulty": is_faulty(),
        "sign": F.when(is_faulty(), F.signum("consumption_kwh")),
    }
    readings = feed.filter(all_not_null("meter_id")).withColumns(fault_exprs)
    faulty, sign = F.col("faulty"), F.col("sign")
    fault_rates = (
        count_messages(readings, "meter_id", *fault_exprs)
        .groupBy("meter_id")
        .agg(
            F.sum("messages").alias("readings"),
            count_messages_where(faulty).alias("faults"),
            count_messages_where(sign == 0).alias("dropouts"),
            count_messages_where(sign > 0).alias("spikes"),
            (count_messages_where(faulty) / F.sum("messages")).alias("fault_rate"),
            F.max(F.when(faulty, F.col("latest"))).alias("last_fault_at"),
        )
        .filter(F.col("faults") > 0)
    )
    meters = register.select("meter_id", "region").join(
        fault_rates, "meter_id", "right"
    )
    rank_order = [F.desc("fault_rate"), "meter_id"]
    ranked = ranking.with_row_number(meters, ["region"], rank_order, "region_rank")
    return ranked.select(*meters.columns, F.col("region_rank").cast("int"))


def fault_episodes(feed: DataFrame) -> DataFrame:
    """Return each meter's runs of consecutive fault-flagged hours and the gaps between them."""
    faults = feed.filter(is_faulty() & all_not_null(*READING_KEY))
    hourly_faults = (
        distinct_messages(faults, *READING_KEY, "consumption_kwh")
        .groupBy("meter_id", clock.clock_hour().alias("clock_hour"))
        .agg(F.count("*").alias("readings"), F.count_if(is_dropout()).alias("dropouts"))
    )
    episodes = aggregate_hourly_runs(
        hourly_faults,
        ["meter_id"],
        F.sum("readings").alias("readings"),
        F.sum("dropouts").alias("dropouts"),
    )
    previous_end = F.lag("last_hour").over(
        Window.partitionBy("meter_id").orderBy("first_hour")
    )
    gap_hours = (
        clock.seconds_between(previous_end, "first_hour") / clock.SECONDS_PER_HOUR
    )
    return episodes.withColumn("hours_since_previous", gap_hours.cast("long"))


def stuck_meter_runs(
    meter_hours: DataFrame, min_hours: int = 6, tasks: int | None = None
) -> DataFrame:
    """Find runs of consecutive usable hours in which a meter reports identical consumption.

    ``meter_hours`` is the output of ``get_latest_meter_hours``. It is repartitioned by meter into
    ``tasks`` partitions, defaulting to the session's shuffle partition count.
    """
    # One shuffle by meter serves both the window and the grouping into runs.
    partitioned = filter_usable_hours(meter_hours).repartition(
        tasks or shuffle_partitions(meter_hours.sparkSession), "meter_id"
    )
    runs = aggregate_hourly_runs(
        partitioned, ["meter_id", "consumption_kwh"], min_hours=min_hours
    )
    return runs.select(
        "meter_id", "first_hour", "last_hour", "hours", "consumption_kwh"
    )


def detect_dropouts_and_spikes(
    feed: DataFrame, spike_factor: int = 3, min_messages: int = 5
) -> DataFrame:
    """Find messages with zero consumption or a spike over the baseline, regardless of fault flag.

    The baseline is the exact median per meter, month and hour of day. Most groups are pruned using
    only their min and max, and the rows of the remaining groups are read from the feed once.
    Medians are computed from histograms and joined back only to rows that could be outliers given
    their group's minimum.
    """
    group_keys = ["meter_id", "month_start", "hour"]
    value = F.col("value")
    baseline = F.col("baseline")
    readings = feed.filter(all_not_null(*READING_KEY, "consumption_kwh")).select(
        "message_id",
        *READING_KEY,
        "consumption_kwh",
        F.coalesce(is_faulty(), F.lit(False)).alias("flagged"),
        clock.month_start("timestamp").alias("month_start"),
        F.hour("timestamp").alias("hour"),
        to_units("consumption_kwh").alias("value"),
    )

    def is_outlier_candidate(amount: Column) -> Column:
        return (F.col("lowest") <= 0) | (amount >= spike_factor * F.col("lowest"))

    group_stats = readings.groupBy(*group_keys).agg(
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.count("*").alias("rows"),
    )
    candidate_groups = materialize(
        group_stats.filter(is_outlier_candidate(F.col("highest")))
    )
    group_readings = salted_join(
        readings, candidate_groups, group_keys, ["message_id"], weight="rows"
    )
    group_readings = materialize(group_readings.drop("highest", "rows"))
    histogram = group_readings.groupBy(*group_keys, "value").agg(
        F.count_distinct("message_id").alias("count")
    )
    baselines = materialize(
        ranking.with_running_count(histogram, group_keys, "value")
        .groupBy(*group_keys, "group_rows")
        .agg(ranking.median(value).alias("baseline"))
        .filter((F.col("group_rows") >= min_messages) & (baseline > 0))
    )
    anomaly_type = F.when(value == 0, "dropout").when(
        value >= spike_factor * baseline, "spike"
    )
    candidates = group_readings.filter(is_outlier_candidate(value))
    anomalies = (
        salted_join(
            candidates, baselines, group_keys, ["message_id"], weight="group_rows"
        )
        .withColumns({"baseline_kwh": from_units(baseline), "kind": anomaly_type})
        .filter(all_not_null("kind"))
    )
    return distinct_messages(
        anomalies, *READING_KEY, "consumption_kwh", "baseline_kwh", "kind", "flagged"
    )
