"""Streaming jobs that monitor grid load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions import clock
from gridtally.functions.exact import from_units, round_units, to_units
from gridtally.functions.readings import (
    is_clean,
    is_usable,
    net_load_units,
    all_not_null,
)
from gridtally.operators.continuity import LATE_AFTER_HOURS
from gridtally.operators.grid_load import value_at_max
from gridtally.operators.joins import split_candidate_duplicates
from gridtally.operators.messages import ARRIVAL_ORDER, last_in_place
from gridtally.schema import FEED_SCHEMA, READING_KEY
from gridtally.session import setting, run_concurrently
from gridtally.sources.lake import collect_distinct_dates
from gridtally.sources.workspace import materialized
from gridtally.streaming.base import BatchLog, StreamingJob, StateLog

STATE_PARTITIONS = 8


def _build_sum_exprs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


class HourlyGridLoad(StreamingJob):
    """Aggregates on-time clean readings into ``hourly_load``; late ones go to ``late_readings``.

    Lateness is determined per row from its event time and arrival time. With a watermark, a single
    future-dated reading would make all others late.
    """

    def __init__(
        self, spark: SparkSession, output: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        super().__init__(spark, output)
        self.late_after_hours = late_after_hours
        self.late = BatchLog(spark, self.location("late_readings"), FEED_SCHEMA.toDDL())
        self.hourly = self.table(
            "hourly_load",
            "hour_start timestamp_ntz, readings bigint, late_readings bigint,"
            " total_grid_load_kwh double, load_units double, month_start date",
            "month_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.col("timestamp") + clock.hours(
            self.late_after_hours
        )
        return stream_df.filter(is_clean() & all_not_null("timestamp")).withColumn(
            "is_late", is_late
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Sum on-time rows by hour and retain full late rows with their counts, in a single scan."""
        is_late = F.col("is_late")
        late = F.col("late")
        count = F.col("count")
        hour = clock.hour_start(clock.clock_hour()).alias("hour_start")
        late_record = F.when(is_late, F.struct(*FEED_SCHEMA.fieldNames())).alias("late")
        agg_exprs = F.count("*").alias("count"), F.sum(
            to_units("consumption_kwh")
        ).alias("load_units")
        with materialized(
            batch_df.groupBy(hour, late_record).agg(*agg_exprs)
        ) as aggregated_df:
            deltas_df = aggregated_df.select(
                "hour_start",
                clock.month_start("hour_start").alias("month_start"),
                F.when(late.isNull(), count).otherwise(0).alias("readings"),
                F.when(late.isNotNull(), count).otherwise(0).alias("late_readings"),
                F.when(late.isNull(), F.col("load_units")).alias("load_units"),
            )
            copy_index = F.explode(F.sequence(F.lit(1), count))
            late_df = aggregated_df.filter(late.isNotNull()).select(
                "late.*", copy_index
            )
            run_concurrently(
                self.spark,
                lambda: self.late.write(late_df, batch_id),
                lambda: self._add(deltas_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.hourly.read().drop("load_units", "month_start")

    def _add(self, deltas_df: DataFrame, batch_id: int) -> None:
        def merge_deltas(existing_df: DataFrame) -> DataFrame:
            return (
                deltas_df.unionByName(existing_df.select(deltas_df.columns))
                .groupBy("month_start", "hour_start")
                .agg(*_build_sum_exprs("readings", "late_readings", "load_units"))
                .withColumn("total_grid_load_kwh", round_units("load_units", 2))
            )

        months = collect_distinct_dates(deltas_df, "month_start")
        self.hourly.rewrite(merge_deltas, months, f"batch-{batch_id}")


class DailyPeak(StreamingJob):
    """Maintains ``daily_peaks``, retracting readings that are superseded by revisions.

    ``versions`` holds each batch's latest message per reading. A batch adds its loads to the hourly
    sums stored in each row of the peak table. If an earlier batch contained the same reading, the
    older version's load is subtracted, so a day never has to be fully recomputed.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.versions = StateLog(
            spark,
            self.location("versions"),
            "meter_id string, timestamp timestamp_ntz, received_at timestamp_ntz,"
            " message_id bigint, load_units double, date date",
            "meter_id",
            "date",
        )
        self.peaks = self.table(
            "daily_peaks",
            "date date, hour int, total_grid_load_kwh double, readings bigint,"
            " hours array<struct<hour: int, load_units: double, readings: bigint>>,"
            " month_start date",
            "month_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        load = F.when(is_clean(), to_units("consumption_kwh")).alias("load_units")
        date = F.to_date("timestamp").alias("date")
        return stream_df.filter(all_not_null(*READING_KEY)).select(
            *READING_KEY, *ARRIVAL_ORDER, load, date
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.versions.begin(batch_id)
        latest_df = last_in_place(
            batch_df, READING_KEY, ARRIVAL_ORDER, batch_df.columns
        )
        with materialized(latest_df) as incoming_df:
            superseded_df = self._withdrawn(
                incoming_df, self.versions.near(incoming_df, batch_id)
            )
            deltas_df = self._hourly(incoming_df, 1).unionByName(
                self._hourly(superseded_df, -1)
            )
            months = {
                date.replace(day=1)
                for date in collect_distinct_dates(incoming_df, "date")
            }
            self.peaks.rewrite(
                lambda existing_df: self._revised_peaks(existing_df, deltas_df),
                months,
                f"batch-{batch_id}",
            )
            self.versions.write(incoming_df, batch_id)

    def result(self) -> DataFrame:
        return self.peaks.read().drop("hours", "month_start")

    @staticmethod
    def _withdrawn(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """For readings in both inputs, return the older of the current and incoming versions."""
        key_cols = list(READING_KEY)
        version = F.struct(*ARRIVAL_ORDER, "load_units")
        combined_df = existing_df.select(
            *key_cols, version.alias("stored")
        ).unionByName(
            incoming_df.select(*key_cols, version.alias("arrived")),
            allowMissingColumns=True,
        )
        candidates_df, _ = split_candidate_duplicates(combined_df, key_cols)
        return (
            candidates_df.groupBy(*key_cols)
            .agg(F.max("stored").alias("stored"), F.max("arrived").alias("arrived"))
            .filter(all_not_null("stored", "arrived"))
            .select(
                *key_cols,
                F.least("stored", "arrived")["load_units"].alias("load_units"),
            )
        )

    @staticmethod
    def _hourly(versions_df: DataFrame, sign: int) -> DataFrame:
        group_cols = [
            F.to_date("timestamp").alias("date"),
            F.hour("timestamp").alias("hour"),
        ]
        return versions_df.groupBy(*group_cols).agg(
            (sign * F.sum("load_units")).alias("load_units"),
            (sign * F.count("load_units")).alias("readings"),
        )

    @staticmethod
    def _revised_peaks(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        load = round_units("load_units", 2)
        return (
            existing_df.select("date", F.inline("hours"))
            .unionByName(deltas_df)
            .groupBy("date", "hour")
            .agg(*_build_sum_exprs("load_units", "readings"))
            .filter(F.col("readings") > 0)
            .groupBy("date")
            .agg(
                value_at_max("hour", load).alias("hour"),
                F.max(load).alias("total_grid_load_kwh"),
                F.sum("readings").alias("readings"),
                F.collect_list(F.struct("hour", "load_units", "readings")).alias(
                    "hours"
                ),
            )
            .withColumn("month_start", clock.month_start("date"))
        )


class OverloadAlerts(StreamingJob):
    """Maintains ``alerts`` for the sliding windows in which a region's mean draw exceeds its limit.

    The state store holds one sum per service region and window, so it only grows with time. Each
    batch re-evaluates only the windows it changed and removes alerts that no longer apply.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        regions: DataFrame,
        window_hours: int = 3,
    ):
        super().__init__(spark, output)
        self.limits = regions.filter(all_not_null("limit_kwh")).select(
            "region", "limit_kwh"
        )
        self.window_hours = window_hours
        self.alerts = self.table(
            "alerts",
            "region string, window_start timestamp_ntz, readings bigint, mean_draw_kwh double,"
            " limit_kwh double, month_start date",
            "month_start",
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # Use few shuffle partitions: the state is small, and each commits a state store per batch.
        with setting(
            stream_df.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
        ):
            return super().start(stream_df, every)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour = clock.clock_hour()
        window_starts = F.explode(F.sequence(hour - self.window_hours + 1, hour)).alias(
            "start"
        )
        return (
            stream_df.filter(is_usable() & all_not_null("timestamp"))
            .join(self.limits, "region", "left_semi")
            .select("region", window_starts, net_load_units().alias("draw"))
            .groupBy("region", "start")
            .agg(F.count("*").alias("readings"), *_build_sum_exprs("draw"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = F.col("readings")
        draw = F.col("draw")
        start = clock.hour_start("start")
        windows_df = batch_df.withColumns(
            {"window_start": start, "month_start": clock.month_start(start)}
        )
        with materialized(windows_df) as changed_df:
            alerts_df = (
                changed_df.join(self.limits, "region")
                .filter(draw > readings * to_units("limit_kwh"))
                .withColumn("mean_draw_kwh", from_units(draw / readings))
            )

            def refresh_alerts(existing_df: DataFrame) -> DataFrame:
                unchanged_df = existing_df.join(
                    changed_df, ["region", "window_start"], "left_anti"
                )
                return unchanged_df.unionByName(alerts_df.select(existing_df.columns))

            self.alerts.rewrite(
                refresh_alerts, collect_distinct_dates(changed_df, "month_start")
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("month_start")
