"""Back-office corrections to readings.

A *corrected table* has one row per meter and timestamp. Alongside the reading it stores ``sent_as``
(the latest message, if any), ``corrected_by`` (the currently applied correction) and ``deleted``.
Because each row records its correction and deletes are kept as tombstones, merging corrections is
idempotent and independent of their order and batching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import round_units, to_units
from gridtally.functions.readings import is_clean, all_not_null
from gridtally.operators.joins import salted_join, split_duplicates
from gridtally.operators.messages import (
    ARRIVAL_ORDER,
    last_in_place,
    last_per_key,
    latest_readings,
)
from gridtally.schema import ENERGY_COLUMNS, READING_COLUMNS, READING_KEY
from gridtally.sources.workspace import materialize

_VALUE_COLUMNS = [name for name in READING_COLUMNS if name not in READING_KEY]
_ISSUE_ORDER = ("issued_at", "correction_id")


def init_corrected_table(feed_df: DataFrame) -> DataFrame:
    """Initialise the corrected table from the latest message per reading, with no corrections."""
    null_correction = F.lit(None).cast(
        "struct<issued_at: timestamp_ntz, correction_id: bigint>"
    )
    messages_df = feed_df.filter(all_not_null(*READING_KEY)).withColumn(
        "sent_as", F.struct(*ARRIVAL_ORDER)
    )
    latest_df = last_in_place(
        messages_df, READING_KEY, ARRIVAL_ORDER, [*_VALUE_COLUMNS, "sent_as"]
    )
    return latest_df.withColumns(
        {"corrected_by": null_correction, "deleted": F.lit(False)}
    )


def get_applied_corrections(table_df: DataFrame) -> DataFrame:
    """Return the ``get_latest_corrections`` rows that have been merged into a corrected table."""
    return table_df.filter(all_not_null("corrected_by")).select(
        *READING_COLUMNS, "corrected_by", "deleted"
    )


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each reading. Other change types are ignored."""
    change_type = F.col("change_type")
    valid_df = corrections_df.filter(
        all_not_null(*READING_KEY) & change_type.isin("upsert", "delete")
    ).withColumns(
        {"corrected_by": F.struct(*_ISSUE_ORDER), "deleted": change_type == "delete"}
    )
    return last_per_key(
        valid_df,
        READING_KEY,
        _ISSUE_ORDER,
        [*_VALUE_COLUMNS, "corrected_by", "deleted"],
    )


def apply_corrections(table_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge ``get_latest_corrections`` output into a corrected table.

    Corrections older than the one already applied to a row are ignored. Unaffected rows pass
    through an anti-join, which avoids a shuffle when the corrections are small enough to broadcast.
    """
    join_keys = list(READING_KEY)
    candidates_df = table_df.join(updates_df, join_keys, "left_semi").unionByName(
        updates_df, allowMissingColumns=True
    )
    merged_df = last_per_key(
        candidates_df,
        join_keys,
        ["corrected_by"],
        [*_VALUE_COLUMNS, "corrected_by", "deleted"],
        sent_as=F.max("sent_as"),
    )
    return (
        table_df.join(updates_df, join_keys, "left_anti")
        .select(merged_df.columns)
        .unionByName(merged_df)
    )


def get_active_readings(table_df: DataFrame) -> DataFrame:
    """Return the non-deleted readings of a corrected table, each with its ``origin``."""
    origin = (
        F.when(F.isnull("corrected_by"), "original")
        .when(all_not_null("sent_as"), "updated")
        .otherwise("inserted")
    )
    return table_df.filter(~F.col("deleted")).select(
        *READING_COLUMNS, origin.alias("origin")
    )


def get_corrected_hours(table_df: DataFrame) -> DataFrame:
    """Return the latest upsert per meter-hour, falling back to the latest message.

    This is the equivalent of ``get_latest_meter_hours`` for a corrected table.
    """
    active_df = table_df.filter(~F.col("deleted")).withColumn(
        "clock_hour", clock.clock_hour()
    )
    order_cols = ["corrected_by", "sent_as"]
    value_cols = ["fault_flag", *ENERGY_COLUMNS]
    return last_in_place(active_df, ["meter_id", "clock_hour"], order_cols, value_cols)


def _with_valid_to(events_df: DataFrame) -> DataFrame:
    """Add ``valid_to``, the time of the reading's next event.

    Events are windowed by hour, and only the last event of each hour looks ahead to later hours.
    This avoids a skewed window partition when many devices send the same reading key.
    """
    hour_window = Window.partitionBy(
        *READING_KEY, clock.clock_hour("valid_from")
    ).orderBy("valid_from")
    cross_hour_window = Window.partitionBy(*READING_KEY, "following").orderBy(
        "valid_from"
    )
    helper_cols = {
        "following": F.lead("valid_from").over(hour_window),
        "first_of_hour": F.min("valid_from").over(hour_window),
    }
    valid_to = F.coalesce("following", F.lead("first_of_hour").over(cross_hour_window))
    return (
        events_df.withColumns(helper_cols)
        .withColumn("valid_to", valid_to)
        .drop(*helper_cols)
    )


def build_version_history(feed_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each reading, with each version's ``source`` and validity.

    Messages take effect on arrival and corrections when issued; ties are broken by the highest id.
    Messages received at or after a reading's first correction are ignored. A delete closes the
    previous version and produces no row. ``valid_to`` is null for current versions.
    """

    def to_events(
        df: DataFrame, source: str, order_cols: tuple[str, str], deleted: Column
    ) -> DataFrame:
        return df.filter(all_not_null(*READING_KEY)).select(
            *READING_COLUMNS,
            F.lit(source).alias("source"),
            F.col(order_cols[1]).alias("source_id"),
            F.col(order_cols[0]).alias("valid_from"),
            deleted.alias("deleted"),
        )

    change_type = F.col("change_type")
    valid_df = corrections_df.filter(change_type.isin("upsert", "delete"))
    changes_df = to_events(
        valid_df, "correction", _ISSUE_ORDER, change_type == "delete"
    )
    events_df = to_events(feed_df, "feed", ARRIVAL_ORDER, F.lit(False)).unionByName(
        changes_df
    )
    unique_df, duplicates_df = split_duplicates(events_df, READING_KEY, ["source_id"])
    cutoffs_df = changes_df.groupBy(*READING_KEY).agg(
        F.min("valid_from").alias("closed_at")
    )
    is_superseded = (F.col("source") == "feed") & (
        F.col("valid_from") >= F.col("closed_at")
    )
    effective_df = salted_join(
        materialize(duplicates_df), cutoffs_df, READING_KEY, ["source_id"], "left"
    )
    effective_df = effective_df.filter(~F.coalesce(is_superseded, F.lit(False)))
    deduped_df = last_per_key(
        effective_df, [*READING_KEY, "valid_from"], ["source_id"], events_df.columns
    )
    history_df = unique_df.unionByName(
        _with_valid_to(deduped_df), allowMissingColumns=True
    )
    return history_df.filter(~F.col("deleted")).drop("deleted")


def restated_daily_peaks(feed_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Compute the daily total and peak before (``old_``) and after (``new_``) corrections.

    Both versions are aggregated in a single pass, from one row per reading that holds both values.
    """
    load = F.when(is_clean(), to_units("consumption_kwh"))
    original_df = latest_readings(feed_df).select(*READING_KEY, load.alias("old"))
    updates_df = get_latest_corrections(corrections_df).select(
        *READING_KEY, "deleted", load.alias("issued")
    )
    new_load = F.when(F.isnull("deleted"), F.col("old")).when(
        ~F.col("deleted"), F.col("issued")
    )
    hourly_df = (
        original_df.join(updates_df, list(READING_KEY), "full")
        .groupBy(
            F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")
        )
        .agg(F.sum("old").alias("old"), F.sum(new_load).alias("new"))
        .filter(all_not_null("old") | all_not_null("new"))
    )

    def get_peak_hour(version: str) -> Column:
        return F.min_by(
            "hour",
            F.when(all_not_null(version), F.struct(-round_units(version, 2), "hour")),
        )

    def is_unchanged(metric: str) -> Column:
        return F.col(f"old_{metric}").eqNullSafe(F.col(f"new_{metric}"))

    versions = ("old", "new")
    daily_df = hourly_df.groupBy("date").agg(
        *[
            round_units(F.sum(version), 2).alias(f"{version}_total_kwh")
            for version in versions
        ],
        *[get_peak_hour(version).alias(f"{version}_peak_hour") for version in versions],
        *[
            round_units(F.max(version), 2).alias(f"{version}_peak_kwh")
            for version in versions
        ],
    )
    return daily_df.withColumn(
        "peak_changed", ~(is_unchanged("peak_hour") & is_unchanged("peak_kwh"))
    )
