"""Detect and aggregate runs of consecutive hours (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock


def with_run_id(hourly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, an id for each sequence of consecutive hours within a key.

    The input must have one row per key and ``clock_hour``, which also bounds the window size.
    """
    window = Window.partitionBy(*keys).orderBy("clock_hour")
    return hourly_df.withColumn(
        "run", F.col("clock_hour") - F.row_number().over(window)
    )


def aggregate_hourly_runs(
    hourly_df: DataFrame, keys: Sequence[str], *aggregates: Column, min_hours: int = 1
) -> DataFrame:
    """Aggregate each run to its keys, ``first_hour``, ``last_hour``, ``hours`` and ``aggregates``.

    Runs shorter than ``min_hours`` are dropped.
    """
    hourly_df = with_run_id(hourly_df, keys)
    if min_hours > 1:
        # Drop isolated hours early, as each would otherwise use task memory as its own group.
        hour = F.col("clock_hour")
        window = Window.partitionBy(*keys).orderBy("clock_hour")
        previous_hour = F.lag(hour).over(window)
        next_hour = F.lead(hour).over(window)
        has_neighbour = (previous_hour == hour - 1) | (next_hour == hour + 1)
        hourly_df = hourly_df.withColumn("has_neighbour", has_neighbour).filter(
            "has_neighbour"
        )
    runs = hourly_df.groupBy(*keys, "run").agg(
        clock.hour_start(F.min("clock_hour")).alias("first_hour"),
        clock.hour_start(F.max("clock_hour")).alias("last_hour"),
        F.count("*").alias("hours"),
        *aggregates,
    )
    return runs.filter(F.col("hours") >= min_hours).drop("run")
