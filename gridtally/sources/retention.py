"""Tiered retention: keep recent readings raw and roll older ones up to daily totals per meter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.readings import is_clean, is_faulty
from gridtally.operators.deliveries import (
    combine_delivery_aggregates,
    explode_delivery_aggregates,
)
from gridtally.operators.tallies import merge_partial_aggregates, to_partial_aggregates
from gridtally.schema import ENERGY_COLUMNS, FEED_SCHEMA
from gridtally.sources import files
from gridtally.sources.lake import (
    LakeTable,
    symmetric_difference,
    collect_distinct_dates,
    open_readings_table,
    row_checksum,
)
from gridtally.sources.workspace import materialized

_KEYS = ("meter_id", "date")
_AGGREGATE_COLUMNS = (
    "readings",
    "faults",
    "consumption_units",
    "solar_units",
    "ev_units",
    "largest_kwh",
)


def _aggregate_readings(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by key, counting all rows regardless of flag but summing only clean energy values."""
    audit_exprs = {"faults": F.when(is_faulty(), 1).otherwise(0)}
    audit_exprs["checksum"] = row_checksum(FEED_SCHEMA.fieldNames())
    energy_exprs = {name: F.when(is_clean(), F.col(name)) for name in ENERGY_COLUMNS}
    partials_df = to_partial_aggregates(
        df.withColumns({**audit_exprs, **energy_exprs, "timestamp": F.col("date")})
    )
    return merge_partial_aggregates(
        partials_df.select(*keys, *_AGGREGATE_COLUMNS, "checksum"), *keys
    )


class TieredReadings:
    """Manages the ``hourly`` and ``daily`` tiers. All operations are idempotent and safe to retry."""

    def __init__(self, spark: SparkSession, location: str):
        self.hourly = open_readings_table(spark, files.join(location, "hourly"))
        schema = self._combined(
            _aggregate_readings(self.hourly.read([]), "delivery", *_KEYS)
        ).schema
        self.daily = LakeTable(
            spark, files.join(location, "daily"), schema, "month_start"
        )

    def store(self, delivery: str, messages_df: DataFrame) -> None:
        """Store a delivery, skipping dates that are already rolled up and have not changed.

        A row's date comes from its reading timestamp, falling back to its arrival time.
        """
        self.daily.recover()
        df = messages_df.withColumn(
            "date", F.to_date(F.coalesce("timestamp", "received_at"))
        )
        rollup_df = explode_delivery_aggregates(self.daily.read(), _KEYS).filter(
            F.col("delivery") == delivery
        )
        if dates := collect_distinct_dates(rollup_df, "date"):
            control_cols = ("date", "readings", "checksum")
            existing_df = merge_partial_aggregates(rollup_df, "date")
            incoming_df = _aggregate_readings(df, "date")
            diff_df = symmetric_difference(
                incoming_df.select(*control_cols), existing_df.select(*control_cols)
            )
            unchanged_dates = set(dates) - set(collect_distinct_dates(diff_df, "date"))
            df = df.filter(~F.col("date").isin(unchanged_dates))
        self.hourly.append_delivery(delivery, df)

    def expire(self, cutoff_date: str) -> None:
        """Roll up readings before ``cutoff_date``, committing the totals before deleting any row."""
        self.hourly.recover()
        expired_df = self.hourly.read().filter(F.col("date") < cutoff_date)
        with materialized(
            _aggregate_readings(expired_df, "delivery", *_KEYS)
        ) as rollup_df:
            dates = collect_distinct_dates(rollup_df, "date")
            keys_df = rollup_df.select("delivery", "date").distinct()

            def upsert_rollup(existing_df: DataFrame) -> DataFrame:
                unchanged_df = explode_delivery_aggregates(existing_df, _KEYS).join(
                    keys_df, keys_df.columns, "left_anti"
                )
                return self._combined(rollup_df.unionByName(unchanged_df))

            if dates:
                self.daily.rewrite(upsert_rollup, {day.replace(day=1) for day in dates})
                self.hourly.rewrite(lambda existing_df: existing_df.limit(0), dates)

    def totals(self) -> DataFrame:
        """Return one aggregate row per ``tier``, meter and date."""
        hourly_df = _aggregate_readings(self.hourly.read(), *_KEYS).withColumn(
            "tier", F.lit("hourly")
        )
        daily_df = self.daily.read().withColumn("tier", F.lit("daily"))
        return hourly_df.unionByName(daily_df.select(hourly_df.columns))

    @staticmethod
    def _combined(partials_df: DataFrame) -> DataFrame:
        return combine_delivery_aggregates(partials_df, _KEYS).withColumn(
            "month_start", F.trunc("date", "month")
        )
