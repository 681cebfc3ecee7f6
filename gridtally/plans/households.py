"""Household jobs: billing, usage, EV charging, solar output, sites and segmentation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.draws import DEFAULT_SEED
from gridtally.models import classifiers, heating, peers, shapes
from gridtally.operators import billing, disclosure, households, register
from gridtally.operators.joins import salted_join
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.operators.quality import clean_readings
from gridtally.schema import ENERGY_COLUMNS
from gridtally.sources.exports import write_report
from gridtally.sources.lake import LakeTable, open_readings_table
from gridtally.sources.tables import load_feed, load_table, save_table
from gridtally.sources.workspace import materialize, resolve_output_location


def monthly_bills(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Compute bills for all months, or only ``month`` (e.g. ``2025-03``), and return the full table.

    The table is partitioned by month, so rerunning a month overwrites only that partition. If
    ``lake`` is given (see ``partitioned_lake_load``), only that month's partitions are read.
    """
    feed_df = (
        open_readings_table(spark, lake).read() if lake else load_feed(spark, data_dir)
    )
    months = None
    if month:
        month_start = date.fromisoformat(f"{month}-01")
        date_col = feed_df["date"] if lake else feed_df["timestamp"].cast("date")
        next_month_start = (month_start + timedelta(31)).replace(day=1)
        months = [month_start]
        feed_df = feed_df.filter(
            (date_col >= month_start) & (date_col < next_month_start)
        )
    bills_df = billing.monthly_bills(
        get_latest_meter_hours(feed_df, ENERGY_COLUMNS),
        load_table(spark, data_dir, "meter_register"),
        load_table(spark, data_dir, "tariff_rates"),
    )
    table = LakeTable(
        spark,
        resolve_output_location(spark, output, "bills"),
        bills_df.schema,
        "month_start",
    )
    table.renew(bills_df, months)
    return table.read()


def cheapest_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest tariff for each household and how much it would have saved."""
    return billing.cheapest_tariffs(
        get_latest_meter_hours(load_feed(spark, data_dir), ENERGY_COLUMNS),
        load_table(spark, data_dir, "meter_register"),
        load_table(spark, data_dir, "tariff_rates"),
    )


def meter_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly energy, maximum demand and load factor."""
    return households.meter_load_factor(
        get_latest_meter_hours(load_feed(spark, data_dir))
    )


def meter_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's daily consumption with its 30-day rolling mean to spot sudden changes."""
    return households.meter_consumption_trend(
        get_latest_meter_hours(load_feed(spark, data_dir))
    )


def smoothed_meter_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's baseline consumption for each hour of the next day."""
    return households.smoothed_meter_baselines(
        get_latest_meter_hours(load_feed(spark, data_dir))
    )


def standard_profile_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's monthly consumption with the standard load profile estimate."""
    return households.standard_profile_deviation(
        load_feed(spark, data_dir),
        load_table(spark, data_dir, "meter_register"),
        load_table(spark, data_dir, "service_regions"),
    )


def meter_heating_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base load and sensitivity to cold weather."""
    return heating.meter_heating_sensitivity(load_feed(spark, data_dir))


def ev_charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EV charging sessions with their duration and energy."""
    hourly_df = get_latest_meter_hours(load_feed(spark, data_dir), ["ev_charging_kwh"])
    return households.ev_charging_sessions(hourly_df)


def ev_owner_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household's net load for EV charging patterns to find undeclared chargers."""
    register_df = load_table(spark, data_dir, "meter_register")
    return classifiers.ev_owner_detection(load_feed(spark, data_dir), register_df)


def solar_self_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's solar self-consumption, grid exports and grid imports."""
    hourly_df = get_latest_meter_hours(load_feed(spark, data_dir), ENERGY_COLUMNS)
    return households.solar_self_consumption(hourly_df)


def meter_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each meter to its site to total household consumption across meter replacements."""
    register_df = load_table(spark, data_dir, "meter_register")
    return register.meter_replacement_chains(
        clean_readings(load_feed(spark, data_dir)), register_df
    )


def load_research_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample 10% of meters, stratified by region, and write their clean readings with weights."""
    clean_df = clean_readings(load_feed(spark, data_dir))
    register_df = load_table(spark, data_dir, "meter_register")
    sample_df = materialize(register.research_sample(clean_df, register_df, seed=seed))
    weights_df = sample_df.select("meter_id", "weight", "readings")
    extract_df = salted_join(
        clean_df, weights_df, ["meter_id"], ["message_id"], weight="readings"
    )
    extract_df = extract_df.drop("readings")
    save_table(extract_df, resolve_output_location(spark, output, "research_readings"))
    return sample_df


def shareable_load_aggregates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export hourly load by region and tariff, merging or suppressing groups for household privacy."""
    register_df = load_table(spark, data_dir, "meter_register")
    shareable_df = disclosure.shareable_load(
        get_latest_meter_hours(load_feed(spark, data_dir)), register_df
    )
    location = resolve_output_location(spark, output, "shareable_load")
    return write_report(
        shareable_df, location, ["hour_start", "level", "region", "tariff_code"]
    )


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five nearest neighbours by daily load shape."""
    return peers.find_nearest_peers(
        shapes.compute_load_shapes(clean_readings(load_feed(spark, data_dir)))
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group meters into four clusters by daily load shape and export the centroids."""
    shapes_df = shapes.compute_load_shapes(clean_readings(load_feed(spark, data_dir)))
    assignments_df, centroids = shapes.cluster_shapes(shapes_df)
    location = resolve_output_location(spark, output, "cluster_centres")
    write_report(
        shapes.centre_profiles(centroids),
        location,
        ["cluster", "hour"],
        single_file=True,
    )
    return assignments_df
