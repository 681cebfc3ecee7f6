"""Data quality checks that separate clean, faulty and invalid readings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock, exact
from gridtally.functions.readings import (
    PLAUSIBLE_VOLTAGE_V,
    has_plausible_temperature,
    is_clean,
    is_faulty,
    all_not_null,
)
from gridtally.operators.messages import deduplicate_feed
from gridtally.schema import READING_COLUMNS

# Log message template, formatted with the row returned by ``fault_summary``.
LOAD_MESSAGE = (
    "Loaded %(total_rows)d rows and quarantined %(faulty_rows)d (%(fault_pct)s %%)"
)


def with_calendar_columns(
    readings: DataFrame, timestamp_col: str = "timestamp"
) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Sunday is 1), ``month``, ``date`` and ``is_weekend``."""
    return readings.withColumns(
        {
            "hour": F.hour(timestamp_col),
            "day_of_week": F.dayofweek(timestamp_col),
            "month": F.month(timestamp_col),
            "date": F.to_date(timestamp_col),
            "is_weekend": clock.is_weekend(timestamp_col),
        }
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return rows flagged 0. Faulty rows are excluded from all reports and models, not imputed."""
    return readings.filter(is_clean())


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Return rows flagged 1. Rows with a null or unknown flag are neither clean nor quarantined."""
    return readings.filter(is_faulty())


def reading_count(readings: DataFrame) -> DataFrame:
    """Return a single row with the input row count as ``total_rows``."""
    return readings.agg(F.count("*").alias("total_rows"))


def fault_summary(readings: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return a single row with total, clean, faulty and unclassified counts and ``fault_pct``.

    For pre-aggregated input, ``weight_col`` names the row count column. ``fault_pct`` is null for
    empty input.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    total = sum_or_zero(weight)
    clean = sum_or_zero(F.when(is_clean(), weight))
    faulty = sum_or_zero(F.when(is_faulty(), weight))
    return readings.agg(
        total.alias("total_rows"),
        clean.alias("clean_rows"),
        faulty.alias("faulty_rows"),
        (total - clean - faulty).alias("unclassified_rows"),
        exact.round_mean(exact.to_units(faulty * 100), total, 3).alias("fault_pct"),
    )


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. Nulls fail only ``missing_value``."""
    timestamp = F.col("timestamp")
    has_empty_string = (F.col("meter_id") == "") | (F.col("region") == "")
    min_energy = F.least("consumption_kwh", "solar_generation_kwh", "ev_charging_kwh")
    return {
        "missing_value": ~all_not_null(*READING_COLUMNS) | has_empty_string,
        "negative_energy": min_energy < 0,
        "voltage_range": ~F.col("voltage_v").between(*PLAUSIBLE_VOLTAGE_V),
        "temperature_range": ~has_plausible_temperature(),
        "unknown_flag": ~(is_clean() | is_faulty()),
        "off_hour": timestamp != clock.hour_start(clock.clock_hour(timestamp)),
        "future_time": timestamp > F.col("received_at"),
    }


def split_by_validity(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into deduplicated valid and invalid messages.

    Clean and faulty messages are both validated. Invalid ones list their failures in ``rules``.
    """
    rules = _validation_rules()
    is_invalid = F.coalesce(reduce(or_, rules.values()), F.lit(False))
    failed_rules = F.array_compact(
        F.array([F.when(rule, name) for name, rule in rules.items()])
    )
    invalid = deduplicate_feed(feed.filter(is_invalid)).withColumn(
        "rules", failed_rules
    )
    return deduplicate_feed(feed.filter(~is_invalid)), invalid
