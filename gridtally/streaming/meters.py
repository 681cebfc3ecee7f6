"""Streaming jobs that monitor meters for the maintenance team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.readings import is_clean, is_faulty, all_not_null
from gridtally.operators.joins import salted_join, split_by_candidate_keys
from gridtally.operators.maintenance import merge_bursts, with_next_visit
from gridtally.operators.messages import ARRIVAL_ORDER, last_per_key
from gridtally.schema import READING_KEY
from gridtally.sources.lake import collect_distinct_dates
from gridtally.sources.workspace import materialized
from gridtally.streaming.base import StreamingJob, StateLog
from gridtally.streaming.ingest import SeenMessages

_POSITION_TYPE = (
    "struct<timestamp: timestamp_ntz, received_at: timestamp_ntz, message_id: bigint>"
)


def _get_latest_per_key(log_df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    return last_per_key(log_df, [key], ["batch_id"], log_df.columns)


class MeterStatus(StreamingJob):
    """Maintain one ``status`` row per meter: last contact, latest reading and open faults.

    ``position`` orders a meter's messages, even if they arrive out of order. Faults after a meter's
    last clean message are stored individually in ``open_faults``, since a late clean message may
    close any number of them. ``seen`` tracks the message IDs already counted. Each batch appends
    rows only for its own meters; compaction removes superseded rows and closed faults.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.seen = SeenMessages(spark, self.location("seen"))
        self.open_faults = StateLog(
            spark,
            self.location("open_faults"),
            f"meter_id string, position {_POSITION_TYPE}",
            "meter_id",
            current=lambda faults: self._still_open(faults, self._standing()),
        )
        self.status = StateLog(
            spark,
            self.location("status"),
            "meter_id string, messages bigint, faults bigint, last_seen_at timestamp_ntz,"
            " last_timestamp timestamp_ntz, last_consumption_kwh double, last_fault_flag int,"
            f" open_faults bigint, last_position {_POSITION_TYPE}, last_good {_POSITION_TYPE}",
            "meter_id",
            current=lambda df: _get_latest_per_key(df, "meter_id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = [*READING_KEY, *ARRIVAL_ORDER, "consumption_kwh", "fault_flag"]
        return stream.filter(all_not_null(*READING_KEY)).select(columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.open_faults.begin(batch_id)
        self.status.begin(batch_id)
        with (
            materialized(self.seen.admit(batch, batch_id)) as messages,
            materialized(self._totals(messages)) as totals,
        ):
            messages = messages.withColumn(
                "position", F.struct("timestamp", *ARRIVAL_ORDER)
            )
            stored = _get_latest_per_key(self.status.near(totals, batch_id), "meter_id")
            stored = stored.join(totals, "meter_id", "left_semi")
            merged = self._merged_status(stored, totals, messages)
            with materialized(merged) as status:
                faults = messages.filter(is_faulty()).select("meter_id", "position")
                self.open_faults.write(self._still_open(faults, status), batch_id)
                logged_faults = self.open_faults.near(status, batch_id + 1)
                open_counts = (
                    self._still_open(logged_faults, status).groupBy("meter_id").count()
                )
                updated_status = status.join(
                    open_counts, "meter_id", "left"
                ).withColumn("open_faults", F.coalesce("count", F.lit(0)))
                self.status.write(updated_status, batch_id)

    def result(self) -> DataFrame:
        return self._standing().drop("last_position", "last_good", *StateLog.STAMP)

    def _standing(self) -> DataFrame:
        return _get_latest_per_key(self.status.read(), "meter_id")

    @staticmethod
    def _totals(messages: DataFrame) -> DataFrame:
        """Aggregate per meter; ``last_times`` holds the latest overall and clean timestamps."""
        last_clean_timestamp = F.max(F.when(is_clean(), F.col("timestamp")))
        return messages.groupBy("meter_id").agg(
            F.count("*").alias("messages"),
            F.count_if(is_faulty()).alias("faults"),
            F.max("received_at").alias("last_seen_at"),
            F.array(F.max("timestamp"), last_clean_timestamp).alias("last_times"),
        )

    @staticmethod
    def _merged_status(
        stored: DataFrame, totals: DataFrame, messages: DataFrame
    ) -> DataFrame:
        """Merge the batch's totals and latest readings into the stored status.

        Comparing positions requires a sort, so messages are first filtered by ``last_times``.
        """
        last_times = totals.select(
            "meter_id", F.explode("last_times").alias("timestamp")
        )
        candidates, _ = split_by_candidate_keys(messages, last_times, *READING_KEY)
        reading_updates = candidates.select(
            "meter_id",
            F.col("consumption_kwh").alias("last_consumption_kwh"),
            F.col("fault_flag").alias("last_fault_flag"),
            F.col("position").alias("last_position"),
            F.when(is_clean(), F.col("position")).alias("last_good"),
        )
        updates = reading_updates.unionByName(
            totals.drop("last_times"), allowMissingColumns=True
        )
        latest = F.max(
            F.struct("last_position", "last_consumption_kwh", "last_fault_flag")
        )
        return (
            updates.unionByName(stored.select(updates.columns))
            .groupBy("meter_id")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("faults").alias("faults"),
                F.max("last_seen_at").alias("last_seen_at"),
                F.max("last_good").alias("last_good"),
                latest.alias("last"),
            )
            .select(
                "*",
                "last.*",
                F.col("last.last_position.timestamp").alias("last_timestamp"),
            )
            .drop("last")
        )

    @staticmethod
    def _still_open(faults: DataFrame, status: DataFrame) -> DataFrame:
        status = status.select("meter_id", "last_good", "faults")
        is_open = F.isnull("last_good") | (F.col("position") > F.col("last_good"))
        joined = salted_join(
            faults, status, ["meter_id"], ["position"], weight="faults"
        )
        return joined.filter(is_open)


class FaultBursts(StreamingJob):
    """Maintain ``alerts``, the bursts in which a meter reported several faults close together.

    ``bursts`` also holds those below ``min_faults``, because a late fault may extend or merge
    them. Both tables are partitioned by the burst's start month. Each batch merges its faults
    with nearby stored bursts and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_pause_hours: int = 24,
        min_faults: int = 3,
    ):
        super().__init__(spark, output)
        self.max_pause_hours = max_pause_hours
        self.min_faults = min_faults
        self.seen = SeenMessages(spark, self.location("seen"))
        burst_schema = (
            "meter_id string, first_fault_at timestamp_ntz, last_fault_at timestamp_ntz,"
            " faults bigint, first_month date"
        )
        self.bursts = self.table("bursts", burst_schema, "first_month")
        self.alerts = self.table("alerts", burst_schema, "first_month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        faults = stream.filter(is_faulty() & all_not_null(*READING_KEY))
        return faults.select(*READING_KEY, *ARRIVAL_ORDER)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        self.bursts.recover()
        with materialized(self._affected(self.seen.admit(batch, batch_id))) as spans:
            months = collect_distinct_dates(spans, "first_month")
            merged = self._dated(merge_bursts(spans, self.max_pause_hours))
            alerts = merged.filter(F.col("faults") >= self.min_faults)
            replaced = spans.filter("stored")

            def drop_replaced(df: DataFrame) -> DataFrame:
                return df.join(replaced, ["meter_id", "first_fault_at"], "left_anti")

            # Write bursts last, because a retried batch derives both updates from that table.
            self.alerts.rewrite(
                lambda df: drop_replaced(df).unionByName(alerts), months, change_id
            )
            self.bursts.rewrite(
                lambda df: drop_replaced(df).unionByName(merged), months, change_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("first_month")

    def _affected(self, faults: DataFrame) -> DataFrame:
        """Return the new faults as spans, plus the ``stored`` bursts they may merge with."""
        gap = clock.hours(self.max_pause_hours)
        monthly = faults.groupBy(
            F.col("meter_id").alias("meter"), clock.month_start("timestamp")
        )
        time_ranges = monthly.agg(
            (F.min("timestamp") - gap).alias("start"),
            (F.max("timestamp") + gap).alias("end"),
        )
        overlaps = F.expr(
            "meter_id = meter AND first_fault_at <= end AND last_fault_at >= start"
        )
        nearby_bursts = self.bursts.read().join(time_ranges, overlaps, "left_semi")
        spans = faults.select(
            "meter_id",
            F.col("timestamp").alias("first_fault_at"),
            F.col("timestamp").alias("last_fault_at"),
            F.lit(1).alias("faults"),
            F.lit(False).alias("stored"),
        )
        return self._dated(spans).unionByName(
            nearby_bursts.withColumn("stored", F.lit(True))
        )

    @staticmethod
    def _dated(spans: DataFrame) -> DataFrame:
        return spans.withColumn("first_month", clock.month_start("first_fault_at"))


def union_faults_and_visits(feed: DataFrame, visits: DataFrame) -> DataFrame:
    """Union the feed's faults with the visit stream to build the input of ``FaultFollowUp``."""
    faults = feed.filter(is_faulty() & all_not_null(*READING_KEY)).select(
        "message_id", "meter_id", F.col("timestamp").alias("fault_at")
    )
    visits = visits.filter(all_not_null("meter_id", "visited_at"))
    return faults.unionByName(
        visits.select("visit_id", "meter_id", "visited_at"), allowMissingColumns=True
    )


class FaultFollowUp(StreamingJob):
    """Maintain ``follow_ups``, which matches each fault to its follow-up visit, if any.

    A stream-stream join cannot retract an unmatched row when a visit arrives late. Instead, each
    batch recomputes the matches for its meters, in the months covered by its faults and its
    visits' lookback windows, and appends the matches that changed.
    """

    def __init__(self, spark: SparkSession, output: str, within_days: int = 7):
        super().__init__(spark, output)
        self.within_days = within_days
        self.visits = StateLog(
            spark,
            self.location("visits"),
            "visit_id bigint, meter_id string, visited_at timestamp_ntz, fault_month date",
            "meter_id",
            "fault_month",
        )
        self.follow_ups = StateLog(
            spark,
            self.location("follow_ups"),
            "message_id bigint, meter_id string, fault_at timestamp_ntz, visit_id bigint,"
            " wait_hours double, fault_month date",
            "meter_id",
            "fault_month",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Assign each fault to its month and each visit to every month in its lookback window."""
        cutoff = F.col("visited_at") - clock.days(self.within_days)
        start, end = (
            clock.month_start(F.coalesce("fault_at", t)) for t in (cutoff, "visited_at")
        )
        months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
        return stream.withColumn("fault_month", F.explode(months))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.visits.begin(batch_id)
        self.follow_ups.begin(batch_id)
        keys = ["meter_id", "fault_month"]
        fault_cols = [*keys, "message_id", "fault_at"]
        visit_cols = [*keys, "visit_id", "visited_at"]
        with materialized(batch) as events:
            batch_keys = events.select(keys).distinct()
            stored_matches, stored_visits = (
                salted_join(
                    log.near(events, batch_id), batch_keys, keys, [id_col], "left_semi"
                )
                for log, id_col in (
                    (self.follow_ups, "message_id"),
                    (self.visits, "visit_id"),
                )
            )
            visits = events.filter(all_not_null("visit_id")).select(visit_cols)
            faults = (
                events.filter(all_not_null("message_id"))
                .select(fault_cols)
                .union(stored_matches.select(fault_cols))
            )
            all_visits = visits.union(stored_visits.select(visit_cols))
            matches = with_next_visit(faults.distinct(), all_visits, self.within_days)
            # A match only moves to an earlier visit and never reverts, so logged rows can be skipped.
            self.follow_ups.write(
                matches.subtract(stored_matches.select(matches.columns)), batch_id
            )
            self.visits.write(visits, batch_id)

    def result(self) -> DataFrame:
        return _get_latest_per_key(self.follow_ups.read(), "message_id").drop(
            "fault_month", *StateLog.STAMP
        )
