"""Feed completeness and timeliness: gap detection, interpolation and late-arrival reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.readings import (
    is_clean,
    is_out_of_service,
    is_usable,
    all_not_null,
)
from gridtally.operators import ranking
from gridtally.operators.register import explode_service_dates
from gridtally.schema import READING_KEY
from gridtally.sources.workspace import materialize

LATE_AFTER_HOURS = 48


def _hour_bit() -> Column:
    """Return the bit for a reading's hour, used to pack a meter-day into a single bitmask."""
    return F.expr("shiftleft(1, hour(timestamp))")


def _last_hour_in_mask(mask: Column) -> Column:
    return F.when(mask != 0, F.length(F.bin(mask)) - 1)


def reading_gaps(feed_df: DataFrame) -> DataFrame:
    """Find runs of hours with no messages between two hours in which the meter reported.

    A gap ends where an hour is set in the daily bitmask but the preceding hour is not. It starts
    after the previous set hour or, if there is none, after the last hour of the meter's previous
    reporting day.
    """
    daily_df = (
        feed_df.filter(all_not_null(*READING_KEY))
        .groupBy("meter_id", F.to_date("timestamp").alias("date"))
        .agg(F.bit_or(_hour_bit()).alias("heard"))
    )
    midnight = F.unix_date("date") * clock.HOURS_PER_DAY
    meter_window = Window.partitionBy("meter_id").orderBy("date")
    prev_hour_in_day = _last_hour_in_mask(F.expr("heard & (shiftleft(1, hour) - 1)"))
    prev_hour = F.coalesce(midnight + prev_hour_in_day, "earlier_day")
    current_hour = midnight + F.col("hour")
    return (
        daily_df.withColumn(
            "earlier_day",
            F.lag(midnight + _last_hour_in_mask(daily_df.heard)).over(meter_window),
        )
        .withColumn("hour", F.explode(clock.all_hours_of_day()))
        .filter(
            F.expr("getbit(heard & ~shiftleft(heard, 1), hour) = 1")
            & (current_hour - prev_hour > 1)
        )
        .select(
            "meter_id",
            clock.hour_start(prev_hour + 1).alias("first_missing"),
            clock.hour_start(current_hour - 1).alias("last_missing"),
            (current_hour - prev_hour - 1).cast("long").alias("missing_hours"),
        )
    )


def fill_missing_hours(hours_df: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_hours`` between two usable meter-hours.

    ``hours_df`` is the output of ``get_latest_meter_hours``. ``cause`` is ``missing`` if the hour
    has no message, and ``unusable`` if its latest message is not flagged good or has no consumption.
    """
    hour = F.col("clock_hour")
    value = F.col("usable_kwh")
    hours_df = hours_df.select(
        "meter_id",
        hour,
        F.when(is_usable(), F.col("consumption_kwh")).alias("usable_kwh"),
    )
    meter_window = Window.partitionBy("meter_id").orderBy(hour)
    preceding_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("start_hour")
    start_value = F.col("start_kwh")
    gaps_df = hours_df.withColumns(
        {
            "start_hour": F.max(F.when(value.isNotNull(), hour)).over(preceding_window),
            "start_kwh": F.last(value, ignorenulls=True).over(preceding_window),
            "sent": F.array(
                [F.lag(hour, i + 1).over(meter_window) for i in range(max_hours)]
            ),
        }
    ).filter(value.isNotNull() & (hour - start - 1).between(1, max_hours))
    filled_hour = F.col("filled_hour")
    estimate = start_value + (value - start_value) * (filled_hour - start) / (
        hour - start
    )
    return gaps_df.withColumn(
        "filled_hour", F.explode(F.sequence(start + 1, hour - 1))
    ).select(
        "meter_id",
        clock.hour_start(filled_hour).alias("hour_start"),
        estimate.alias("estimated_kwh"),
        F.when(F.array_contains("sent", filled_hour), "unusable")
        .otherwise("missing")
        .alias("cause"),
    )


def daily_completeness(
    feed_df: DataFrame, register_df: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Compare received and expected meter-hours per date and register region over a date range.

    Each meter-day is reduced to two 24-bit masks before the shuffle, regardless of message volume.
    """
    meter_days_df = (
        feed_df.withColumn("date", F.to_date("timestamp"))
        .filter(F.col("date").between(first_date, last_date))
        .groupBy("meter_id", "date")
        .agg(
            F.bit_count(F.bit_or(_hour_bit())).alias("received_hours"),
            F.bit_count(F.bit_or(F.when(is_clean(), _hour_bit()))).alias("clean_hours"),
        )
    )
    received_df = (
        meter_days_df.join(register_df, "meter_id")
        .filter(~is_out_of_service("date"))
        .select("date", "region", "received_hours", "clean_hours")
    )
    cohorts_df = register_df.groupBy("region", "installed_on", "removed_on").count()
    expected_df = explode_service_dates(cohorts_df, first_date, last_date).select(
        "date", "region", "count"
    )

    def sum_or_zero(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name), F.lit(0))

    meter_count = F.sum("count")
    return (
        expected_df.unionByName(received_df, allowMissingColumns=True)
        .groupBy("date", "region")
        .agg(
            meter_count.alias("meters"),
            sum_or_zero("received_hours").alias("received_hours"),
            sum_or_zero("clean_hours").alias("clean_hours"),
            (meter_count - F.count("received_hours")).alias("silent_meters"),
            (sum_or_zero("clean_hours") / (clock.HOURS_PER_DAY * meter_count)).alias(
                "completeness"
            ),
        )
    )


def late_arrival_report(
    feed_df: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Report redeliveries, early and late messages, and the exact median delay per arrival date.

    ``dates_reopened`` counts the reading dates whose reports are affected by late messages.
    """
    delay, count = F.col("delay"), F.col("count")
    is_late = delay > late_after_hours * clock.SECONDS_PER_HOUR
    delays_df = materialize(
        feed_df.groupBy("message_id", "received_at", "timestamp")
        .agg(F.count("*").alias("copies"))
        .withColumn("delay", clock.seconds_between("timestamp", "received_at"))
        .groupBy(
            F.to_date("received_at").alias("received_date"),
            delay.cast("double").alias("delay"),
            F.when(is_late, F.to_date("timestamp")).alias("reopened"),
        )
        .agg(F.count("*").alias("count"), F.sum("copies").alias("copies"))
    )

    def count_messages(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    counts_df = delays_df.groupBy("received_date").agg(
        F.sum(count).alias("messages"),
        F.sum(F.col("copies") - count).alias("redeliveries"),
        count_messages(delay.isNull()).alias("undated"),
        count_messages(delay < 0).alias("early"),
        count_messages(is_late).alias("late"),
        F.count_distinct("reopened").alias("dates_reopened"),
    )
    non_null_df = delays_df.filter(delay.isNotNull())
    medians_df = ranking.bucketed_medians(
        non_null_df, ["received_date"], "delay", bucket_width=60
    )
    return (
        counts_df.join(medians_df, "received_date", "left")
        .withColumn("median_delay_hours", F.col("median") / clock.SECONDS_PER_HOUR)
        .drop("median")
    )
