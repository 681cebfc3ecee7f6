"""Disclosure control: load aggregates that can be shared without exposing any household."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import from_units, to_units
from gridtally.operators.messages import filter_usable_hours
from gridtally.sources.workspace import materialize

AGGREGATION_LEVELS = {
    "tariff": ("region", "tariff_code"),
    "region_rest": ("region",),
    "system_rest": (),
}


def _roll_up_groups(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.groupBy("clock_hour", *keys).agg(
        F.sum("meters").alias("meters"),
        F.sum("load").alias("load"),
        F.max("top").alias("top"),
    )


def shareable_load(
    meter_hours: DataFrame, register: DataFrame, min_meters: int = 3
) -> DataFrame:
    """Aggregate the hourly consumption of registered meters into groups that are safe to release.

    A group is safe if it has at least ``min_meters`` meters and none exceeds half of its total.
    Unsafe groups are rolled up to the next of the ``AGGREGATION_LEVELS`` and suppressed after the
    last. No meter is counted twice in an hour, which prevents differencing attacks.
    """
    load = to_units("consumption_kwh")
    meter_loads = (
        filter_usable_hours(meter_hours)
        .filter(load >= 0)
        .join(register.select("meter_id", *AGGREGATION_LEVELS["tariff"]), "meter_id")
        .withColumns({"meters": F.lit(1), "load": load, "top": load})
    )
    is_safe = (F.col("meters") >= min_meters) & (2 * F.col("top") <= F.col("load"))
    remaining = materialize(_roll_up_groups(meter_loads, *AGGREGATION_LEVELS["tariff"]))
    released = []
    for level, keys in AGGREGATION_LEVELS.items():
        groups = _roll_up_groups(remaining, *keys)
        released.append(groups.filter(is_safe).withColumn("level", F.lit(level)))
        remaining = groups.filter(~is_safe)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), released
    ).select(
        clock.hour_start().alias("hour_start"),
        "level",
        *AGGREGATION_LEVELS["tariff"],
        "meters",
        from_units("load").alias("consumption_kwh"),
    )
