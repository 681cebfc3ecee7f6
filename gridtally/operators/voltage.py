"""Voltage quality of clean readings, measured against 230 V plus or minus ten percent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import exact_mean
from gridtally.functions.readings import is_clean, all_not_null
from gridtally.operators.joins import salted_join
from gridtally.operators.messages import distinct_messages
from gridtally.operators.runs import with_run_id
from gridtally.schema import READING_KEY
from gridtally.sources.workspace import materialize

LOWEST_V, HIGHEST_V = 207, 253
COMPLIANT_PERCENT = 95


def weekly_voltage_quality(feed: DataFrame) -> DataFrame:
    """Count out-of-band readings and check compliance per meter and week (starting Monday)."""
    readings = feed.filter(
        is_clean() & all_not_null(*READING_KEY, "voltage_v")
    ).withColumn("week_start", F.trunc(F.to_date("timestamp"), "week"))
    voltage = F.col("voltage_v")
    in_band_count = F.count_if(voltage.between(LOWEST_V, HIGHEST_V))
    return (
        distinct_messages(readings, "meter_id", "week_start", "voltage_v")
        .groupBy("meter_id", "week_start")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(voltage < LOWEST_V).alias("under_band"),
            F.count_if(voltage > HIGHEST_V).alias("over_band"),
            F.min(voltage).alias("min_v"),
            F.max(voltage).alias("max_v"),
            exact_mean(voltage).alias("mean_v"),
            (in_band_count * 100 >= F.count("*") * COMPLIANT_PERCENT).alias(
                "compliant"
            ),
        )
    )


def regional_voltage_events(feed: DataFrame) -> DataFrame:
    """Find runs of hours when most of a region's readings are below (sag) or above (swell) the band.

    Meter ids and voltages are shuffled only for out-of-band readings.
    """
    voltage = F.col("voltage_v")
    readings = feed.filter(
        is_clean() & all_not_null(*READING_KEY, "region", "voltage_v")
    ).withColumns(
        {
            "clock_hour": clock.clock_hour(),
            "kind": F.when(voltage < LOWEST_V, "sag").when(
                voltage > HIGHEST_V, "swell"
            ),
        }
    )
    hour_keys = ["region", "clock_hour"]
    event_keys = ["region", "clock_hour", "kind"]
    outliers = distinct_messages(
        readings.filter(~voltage.between(LOWEST_V, HIGHEST_V)),
        *event_keys,
        "meter_id",
        "voltage_v"
    )
    totals = readings.groupBy(*hour_keys).agg(
        F.count_distinct("message_id").alias("readings")
    )
    event_hours = (
        outliers.groupBy(*event_keys)
        .count()
        .join(totals, hour_keys)
        .filter(F.col("count") * 2 > F.col("readings"))
    )
    events = materialize(with_run_id(event_hours, ["region", "kind"]))
    extreme_voltage = F.when(F.col("kind") == "sag", F.min(voltage)).otherwise(
        F.max(voltage)
    )
    return (
        salted_join(outliers, events, event_keys, ["message_id"], weight="count")
        .groupBy("region", "kind", "run")
        .agg(
            clock.hour_start(F.min("clock_hour")).alias("first_hour"),
            (F.max("clock_hour") - F.min("clock_hour") + 1).cast("long").alias("hours"),
            F.count_distinct("meter_id").alias("meters_affected"),
            extreme_voltage.alias("extreme_v"),
        )
        .select("region", "first_hour", "kind", "hours", "meters_affected", "extreme_v")
    )
