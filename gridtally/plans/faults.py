"""Maintenance jobs: meter faults, voltage quality and the effect of maintenance visits."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.models import classifiers
from gridtally.operators import faults, maintenance, voltage
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.sources.tables import load_feed, load_table, estimate_num_partitions


def meter_fault_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's meters by fault rate for maintenance, with dropout and spike counts."""
    register_df = load_table(spark, data_dir, "meter_register")
    return faults.meter_fault_ranking(load_feed(spark, data_dir), register_df)


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive faulty hours into episodes and compute the time between failures."""
    return faults.fault_episodes(load_feed(spark, data_dir))


def detect_dropouts_and_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropouts and spikes in consumption, including those the meter did not flag."""
    return faults.detect_dropouts_and_spikes(load_feed(spark, data_dir))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that report identical consumption in consecutive hours without a fault flag."""
    feed_df = load_feed(spark, data_dir)
    return faults.stuck_meter_runs(
        get_latest_meter_hours(feed_df), tasks=estimate_num_partitions(feed_df)
    )


def weekly_voltage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each meter's weekly compliance with the allowed voltage band."""
    return voltage.weekly_voltage_quality(load_feed(spark, data_dir))


def regional_voltage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sags and swells that affect most of a region at once rather than isolated meters."""
    return voltage.regional_voltage_events(load_feed(spark, data_dir))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's faults in the two weeks before and after a maintenance visit."""
    visits_df = load_table(spark, data_dir, "maintenance_visits")
    return maintenance.maintenance_effect(load_feed(spark, data_dir), visits_df)


def meter_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-06-01"
) -> DataFrame:
    """Predict each active meter's risk of repair or replacement within two weeks of ``cutoff``."""
    return classifiers.meter_failure_risk(
        load_feed(spark, data_dir),
        load_table(spark, data_dir, "meter_register"),
        load_table(spark, data_dir, "maintenance_visits"),
        cutoff,
    )
