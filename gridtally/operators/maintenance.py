"""Fault analysis around maintenance visits.

A meter can have many readings and many visits. To avoid a many-to-many join, they are unioned into
one timeline per meter, which is then partitioned by day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.readings import is_faulty, all_not_null
from gridtally.operators.joins import salted_join
from gridtally.operators.messages import (
    count_messages,
    distinct_messages,
    count_messages_where,
)
from gridtally.schema import READING_KEY
from gridtally.sources.workspace import materialize


def maintenance_effect(
    feed: DataFrame, visits: DataFrame, window_days: int = 14
) -> DataFrame:
    """Return message counts, fault counts and fault rates for the days before and after each visit.

    Each visit has three boundaries, identified by ``mark``: the start of the period before it (-1),
    the visit (0), and the end of the period after it (1). A period's count is the difference
    between the cumulative counts at its boundaries. Each cumulative count sums the meter's earlier
    days, earlier seconds of the same day and earlier timestamps in the same second, so window
    partition sizes are bounded by time granularity regardless of a meter's message volume.
    """
    visit_columns = ["visit_id", "meter_id", "outcome"]
    boundaries = (
        visits.filter(all_not_null("meter_id", "visited_at"))
        .select(*visit_columns, "visited_at")
        .distinct()
        .withColumn("mark", F.explode(F.lit([-1, 0, 1])))
        .withColumn(
            "timestamp", F.col("visited_at") + clock.days(window_days) * F.col("mark")
        )
        .withColumn("date", F.to_date("timestamp"))
    )
    date = F.to_date("timestamp")
    readings = feed.filter(all_not_null(*READING_KEY)).withColumns(
        {"date": date, "faulty": is_faulty()}
    )
    daily_counts = materialize(
        count_messages(readings, "meter_id", "date", "faulty").drop("latest")
    )
    second_of_day = {
        "second": F.floor(
            clock.seconds_between(date.cast("timestamp_ntz"), "timestamp")
        )
    }
    boundaries = boundaries.withColumns(second_of_day)
    day_keys = ["meter_id", "date"]
    boundary_days = materialize(daily_counts.join(boundaries, day_keys, "left_semi"))
    boundary_day_readings = salted_join(
        readings, boundary_days, day_keys, ["message_id"], "left_semi", "messages"
    )
    timestamp_counts = (
        distinct_messages(boundary_day_readings, *READING_KEY, "faulty")
        .groupBy(*READING_KEY, "faulty")
        .agg(F.count("*").alias("messages"))
        .withColumns({"date": date, **second_of_day})
    )
    per_second_counts = timestamp_counts.groupBy(*day_keys, "second", "faulty").agg(
        F.sum("messages").alias("messages")
    )
    cumulative_counts = (
        _counts_before(boundaries, daily_counts, ["meter_id"], "date")
        .unionByName(_counts_before(boundaries, per_second_counts, day_keys, "second"))
        .unionByName(
            _counts_before(
                boundaries, timestamp_counts, [*day_keys, "second"], "timestamp"
            )
        )
    )

    def build_period_exprs(suffix: str, start_mark: int) -> list[Column]:
        sign = F.when(F.col("mark") == start_mark, -1).when(
            F.col("mark") == start_mark + 1, 1
        )
        message_count, fault_count = (
            F.sum(sign * F.col(column)) for column in ("readings", "faults")
        )
        return [
            message_count.alias(f"readings_{suffix}"),
            fault_count.alias(f"faults_{suffix}"),
            F.try_divide(fault_count, message_count).alias(f"rate_{suffix}"),
        ]

    return cumulative_counts.groupBy(*visit_columns).agg(
        *build_period_exprs("before", -1), *build_period_exprs("after", 0)
    )


def _counts_before(
    boundaries: DataFrame, counts: DataFrame, keys: list[str], time_column: str
) -> DataFrame:
    """Add cumulative ``readings`` and ``faults`` per key, counted strictly before each boundary."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(time_column, F.asc_nulls_last("mark"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        "readings": F.coalesce(F.sum("messages").over(cumulative_window), F.lit(0)),
        "faults": count_messages_where(F.col("faulty")).over(cumulative_window),
    }
    timeline = boundaries.unionByName(counts, allowMissingColumns=True)
    return timeline.withColumns(running_totals).filter(all_not_null("mark"))


def with_next_visit(
    faults: DataFrame, visits: DataFrame, within_days: int = 7
) -> DataFrame:
    """As-of join each fault to the meter's earliest visit at or after ``fault_at``.

    ``visit_id`` and ``wait_hours`` are null if no visit occurs within ``within_days``; ties are
    broken by lowest id. Each daily partition holds its own visits and only the first visit of each
    following day, since later visits on those days cannot be the earliest match.
    """
    visits = visits.filter(all_not_null("meter_id", "visited_at")).select(
        "meter_id",
        F.to_date("visited_at").alias("date"),
        F.struct("visited_at", "visit_id").alias("visit"),
    )
    lookback_dates = F.sequence(F.date_sub("date", within_days), F.date_sub("date", 1))
    upcoming_visits = (
        visits.groupBy("meter_id", "date")
        .agg(F.min("visit").alias("visit"))
        .withColumn("date", F.explode(lookback_dates))
    )
    fault_times = faults.select(
        "meter_id", "fault_at", F.to_date("fault_at").alias("date")
    ).distinct()
    lookahead_window = (
        Window.partitionBy("meter_id", "date")
        .orderBy(
            F.coalesce("fault_at", "visit.visited_at").desc(),
            F.asc_nulls_first("fault_at"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    wait_seconds = clock.seconds_between("fault_at", "visit.visited_at").cast("double")
    next_visits = (
        fault_times.unionByName(
            visits.unionByName(upcoming_visits), allowMissingColumns=True
        )
        .withColumn("visit", F.min("visit").over(lookahead_window))
        .withColumn("wait_hours", wait_seconds / clock.SECONDS_PER_HOUR)
        .filter(F.col("wait_hours") <= within_days * clock.HOURS_PER_DAY)
        .select("meter_id", "fault_at", "visit.visit_id", "wait_hours")
    )
    return salted_join(
        faults, next_visits, ["meter_id", "fault_at"], faults.columns, "left"
    )


def merge_bursts(intervals: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Merge each meter's fault intervals that are at most ``max_gap_hours`` apart.

    Input and output intervals consist of ``first_fault_at``, ``last_fault_at`` and a ``faults``
    count; a single fault is also an interval. Intervals starting in the same time bucket of
    ``max_gap_hours`` always merge, so they are pre-aggregated. This limits the window to one row
    per meter and bucket.
    """
    merge_exprs = [
        F.min("first_fault_at").alias("first_fault_at"),
        F.max("last_fault_at").alias("last_fault_at"),
        F.sum("faults").alias("faults"),
    ]
    time_bucket = F.floor(clock.clock_hour("first_fault_at") / max_gap_hours)
    meter_window = Window.partitionBy("meter_id").orderBy("first_fault_at")
    max_previous_end = F.max("last_fault_at").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("first_fault_at") > max_previous_end + clock.hours(
        max_gap_hours
    )
    return (
        intervals.groupBy("meter_id", time_bucket)
        .agg(*merge_exprs)
        .withColumn("after_pause", is_new_burst)
        .withColumn("burst", F.count_if("after_pause").over(meter_window))
        .groupBy("meter_id", "burst")
        .agg(*merge_exprs)
        .drop("burst")
    )
