"""Data quality jobs: fault flags, validity, completeness and meter register reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import continuity, quality, register, sketches
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.sources import files
from gridtally.sources.tables import load_feed, load_table, save_table
from gridtally.sources.workspace import resolve_output_location

log = logging.getLogger(__name__)


def reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the feed from file footer metadata, without scanning any columns."""
    return quality.reading_count(load_feed(spark, data_dir))


def fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, faulty and unclassified rows and compute the fault rate."""
    return quality.fault_summary(load_feed(spark, data_dir))


def clean_readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings with calendar columns added."""
    feed = load_feed(spark, data_dir).drop("received_at")
    return quality.with_calendar_columns(quality.clean_readings(feed))


def quarantine_faulty_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine faulty readings for the maintenance team, overwriting the previous table."""
    feed = load_feed(spark, data_dir).drop("received_at")
    faulty_df = quality.with_calendar_columns(quality.quarantined_readings(feed))
    quarantine_df = save_table(
        faulty_df, resolve_output_location(spark, output, "quarantine")
    )
    log.info(quality.LOAD_MESSAGE, quality.fault_summary(feed).first().asDict())
    return quarantine_df


def invalid_sensor_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid messages to separate tables and return one row per rule violation."""
    output = resolve_output_location(spark, output)
    valid_df, invalid_df = quality.split_by_validity(load_feed(spark, data_dir))
    save_table(valid_df, files.join(output, "validated_readings"))
    invalid_df = save_table(invalid_df, files.join(output, "invalid_readings"))
    return invalid_df.select("message_id", "meter_id", F.explode("rules").alias("rule"))


def meter_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check meter IDs against the standard format and report their normalized form."""
    return register.meter_id_audit(load_feed(spark, data_dir))


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered or non-reporting meters and out-of-service or wrong-region readings."""
    meters = load_table(spark, data_dir, "meter_register")
    return register.register_reconciliation(load_feed(spark, data_dir), meters)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays, redeliveries and the number of dates affected by late data per arrival day."""
    return continuity.late_arrival_report(load_feed(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's hourly readings."""
    return continuity.reading_gaps(load_feed(spark, data_dir))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps of missing or faulty hours so that totals are not understated."""
    return continuity.fill_missing_hours(
        get_latest_meter_hours(load_feed(spark, data_dir))
    )


def daily_completeness(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2025-01-01",
    last_date: str = "2025-06-30",
) -> DataFrame:
    """Compare received and expected meter-hours for each region and day of the reporting period."""
    meters = load_table(spark, data_dir, "meter_register")
    return continuity.daily_completeness(
        load_feed(spark, data_dir), meters, first_date, last_date
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and faulty meters per region, day and trailing week."""
    return sketches.active_meters(load_feed(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter meter IDs, such as a default ID shared by many devices."""
    return sketches.heavy_senders(load_feed(spark, data_dir))
