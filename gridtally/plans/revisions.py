"""Jobs that keep stored results up to date with revised, corrected and late-arriving readings."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import from_units
from gridtally.operators import billing, corrections, deliveries, messages
from gridtally.operators.joins import null_safe_join, split_by_candidate_keys
from gridtally.operators.quality import clean_readings
from gridtally.operators.reports import summary_metrics
from gridtally.operators.tallies import merge_partial_aggregates, to_partial_aggregates
from gridtally.schema import ENERGY_COLUMNS, READING_KEY
from gridtally.sources import files
from gridtally.sources.lake import (
    LakeTable,
    compute_control_totals,
    symmetric_difference,
    collect_distinct_dates,
)
from gridtally.sources.retention import TieredReadings
from gridtally.sources.tables import load_feed, load_table, save_table
from gridtally.sources.workspace import materialize, resolve_output_location

_SUMMARY_KEYS = ("date", "region")
# Each merge may add a file to a date partition; compact at this multiple of its target file count.
_EXCESS_FILES = 32


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and revised messages to one reading per meter and timestamp."""
    return messages.latest_readings_with_versions(load_feed(spark, data_dir))


def restated_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's total and peak before and after back-office corrections."""
    corrections_df = load_table(spark, data_dir, "reading_corrections")
    return corrections.restated_daily_peaks(load_feed(spark, data_dir), corrections_df)


def _dated(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", F.to_date("timestamp"))


def merge_corrections_into(table: LakeTable, corrections_df: DataFrame) -> None:
    """Merge a batch of corrections into a corrected table, rewriting only the affected dates."""
    latest = materialize(corrections.get_latest_corrections(corrections_df))
    table.rewrite(
        lambda stored: _dated(corrections.apply_corrections(stored, latest)),
        collect_distinct_dates(_dated(latest), "date"),
        narrow=lambda stored: split_by_candidate_keys(stored, latest, *READING_KEY),
    )
    table.compact(excess=_EXCESS_FILES)


def _refresh_corrected_table(
    spark: SparkSession, data_dir: str, location: str
) -> LakeTable:
    """Sync the stored readings with the feed, then merge in the corrections."""
    feed = _dated(load_feed(spark, data_dir)).filter(F.isnotnull("date"))
    initial = _dated(corrections.init_corrected_table(feed))
    totals = materialize(compute_control_totals(feed, "date"))
    table = LakeTable(spark, location, initial.schema, "date")
    totals_table = LakeTable(spark, files.join(location, "feed_totals"), totals.schema)
    totals_table.recover()
    if not table.has_applied("created"):
        table.create(initial)
    elif dates := collect_distinct_dates(
        symmetric_difference(totals, totals_table.read()), "date"
    ):
        feed_readings = corrections.init_corrected_table(
            feed.filter(F.col("date").isin(dates))
        )

        def reapply_corrections(stored: DataFrame) -> DataFrame:
            applied_corrections = corrections.get_applied_corrections(stored)
            return _dated(
                corrections.apply_corrections(feed_readings, applied_corrections)
            )

        table.rewrite(reapply_corrections, dates)
    totals_table.renew(totals)
    merge_corrections_into(table, load_table(spark, data_dir, "reading_corrections"))
    return table


def merge_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored readings, refreshing dates whose messages changed."""
    table = _refresh_corrected_table(
        spark, data_dir, resolve_output_location(spark, output, "corrected")
    )
    return corrections.get_active_readings(table.read())


def rebilled_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the monthly bills changed by corrections, with the amount to charge or refund.

    The new amounts come from the table that ``merge_corrections`` keeps under the same ``output``.
    Only the months in which a meter has a correction are rebilled.
    """
    output = resolve_output_location(spark, output)
    bill_keys = ["meter_id", "month_start"]
    month_column = {"month_start": clock.month_start("timestamp")}
    stored = _refresh_corrected_table(
        spark, data_dir, files.join(output, "corrected")
    ).read()
    affected = (
        corrections.get_applied_corrections(stored)
        .withColumns(month_column)
        .select(bill_keys)
        .distinct()
    )
    affected = materialize(affected)
    # The prefilter's few false positives are whole meter-months; the semi join drops their bills.
    original, corrected = (
        split_by_candidate_keys(df.withColumns(month_column), affected, *bill_keys)[0]
        for df in (load_feed(spark, data_dir), stored)
    )
    changed_bills = billing.find_changed_bills(
        messages.get_latest_meter_hours(original, ENERGY_COLUMNS, in_place=True),
        corrections.get_corrected_hours(corrected),
        load_table(spark, data_dir, "meter_register"),
        load_table(spark, data_dir, "tariff_rates"),
    )
    table = LakeTable(
        spark, files.join(output, "rebilled"), changed_bills.schema, "month_start"
    )
    table.renew(null_safe_join(changed_bills, affected, bill_keys, "left_semi"))
    return table.read()


def reading_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every reading version with its validity interval, to audit past reports and bills."""
    corrections_df = load_table(spark, data_dir, "reading_corrections")
    history = corrections.build_version_history(
        load_feed(spark, data_dir), corrections_df
    )
    return save_table(
        history, resolve_output_location(spark, output, "reading_history")
    )


def _build_summary(partial_aggregates: DataFrame) -> DataFrame:
    last_delivery = F.array_max("deliveries.delivery").alias("last_delivery")
    return deliveries.combine_delivery_aggregates(
        partial_aggregates, _SUMMARY_KEYS
    ).select("*", *summary_metrics(), last_delivery)


def _upsert_delivery(
    arrivals: DataFrame, is_own: Column, stored: DataFrame
) -> DataFrame:
    other_deliveries = deliveries.explode_delivery_aggregates(
        stored, _SUMMARY_KEYS
    ).filter(~is_own)
    return _build_summary(arrivals.filter(is_own).unionByName(other_deliveries))


def incremental_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Upsert each monthly delivery, in order, into the stored daily regional summary.

    The table stores each delivery's unrounded partial aggregates alongside the metrics. A new or
    changed delivery rewrites only the date partitions where its partial aggregates differ.

    Args:
        since: first delivery month to process, such as ``2025-07``. Earlier months are closed and
            left unchanged.
    """
    is_open = F.col("delivery") >= f"{since}-01" if since else F.lit(True)
    feed = load_feed(spark, data_dir).withColumn(
        "delivery", clock.month_start("received_at")
    )
    partial_aggregates = to_partial_aggregates(clean_readings(feed.filter(is_open)))
    arrivals = materialize(
        merge_partial_aggregates(partial_aggregates, "delivery", *_SUMMARY_KEYS)
    )
    location = resolve_output_location(spark, output, "running_summary")
    summary = LakeTable(spark, location, _build_summary(arrivals).schema, "date")
    summary.recover()
    applied = deliveries.explode_delivery_aggregates(
        summary.read(), _SUMMARY_KEYS
    ).filter(is_open)
    # Wrap the date in a struct so collect_set keeps the null date of readings without a timestamp.
    changed_dates = (
        symmetric_difference(arrivals, applied)
        .groupBy("delivery")
        .agg(F.collect_set(F.struct("date")))
    )
    for month, dates in sorted(changed_dates.collect()):
        upsert = partial(_upsert_delivery, arrivals, F.col("delivery") == month)
        summary.rewrite(
            upsert, [row.date for row in dates], f"{month}-{uuid.uuid4().hex}"
        )
    return summary.read().select("date", "region", *summary_metrics(), "last_delivery")


def expire_hourly_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2025-04-01",
    keep_from: str = "2025-06-01",
) -> DataFrame:
    """Roll up old readings by meter and day and delete the detail, preserving energy totals.

    Readings received before ``cutoff`` are stored and expired up to that day. Then the rest are
    stored, and the dates before ``keep_from`` are expired. Returns both tiers by meter and date.
    """
    feed = load_feed(spark, data_dir)
    is_before_cutoff = F.col("received_at") < clock.timestamp_ntz_literal(cutoff)
    tiers = TieredReadings(spark, resolve_output_location(spark, output, "retention"))
    for delivery, condition, expire_before in (
        ("first", is_before_cutoff, cutoff),
        ("second", ~is_before_cutoff, keep_from),
    ):
        tiers.store(delivery, feed.filter(condition))
        tiers.expire(expire_before)
    measures = ("consumption", "solar", "ev")
    return tiers.totals().select(
        "tier",
        "meter_id",
        "date",
        "readings",
        "faults",
        *[
            from_units(f"{measure}_units").alias(f"{measure}_kwh")
            for measure in measures
        ],
        F.col("largest_kwh").alias("peak_kwh"),
    )
