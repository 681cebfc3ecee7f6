"""Streaming ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import exact_sum
from gridtally.functions.readings import is_clean, is_faulty
from gridtally.operators.joins import (
    duplicate_bitmask,
    split_by_candidate_keys,
    explode_set_bits,
)
from gridtally.operators.landing import parse_data_lines, rejected_lines
from gridtally.operators.messages import id_bit, id_block
from gridtally.schema import FEED_SCHEMA, READING_SCHEMA
from gridtally.sources.workspace import cached, materialized
from gridtally.streaming.base import BatchLog, StreamingJob, StateLog


class SeenMessages:
    """Deduplication state: the IDs of all messages a job has ingested, stored as bitmasks.

    Duplicates match in every column, so a batch only needs to check its own arrival months.
    ``copied`` flags the IDs that may be duplicated within a batch.
    """

    def __init__(self, spark: SparkSession, location: str):
        columns = "block bigint, ids bigint, copied bigint, received_month date"
        self._log = StateLog(spark, location, columns, "block", "received_month")

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's IDs and return its previously unseen messages, deduplicated.

        Only candidate duplicates, whether within this batch or across batches, are shuffled.
        """
        month = clock.month_start("received_at").alias("received_month")
        # Rows with a null ID have no bit to identify them, so all are candidate duplicates.
        duplicate_mask = F.coalesce(duplicate_bitmask(id_bit()), F.lit(-1))
        masks_df = batch_df.groupBy(month, id_block().alias("block")).agg(
            F.bit_or(id_bit()).alias("ids"), duplicate_mask.alias("copied")
        )
        self._log.begin(batch_id)
        with materialized(masks_df) as masks_df:
            self._log.write(masks_df, batch_id)
            state_df = self._log.near(masks_df, batch_id + 1)
        ids = F.col("ids")
        is_earlier = F.col("batch_id") < batch_id
        overlap_mask = F.bit_or(F.when(is_earlier, ids)).bitwiseAND(
            F.bit_or(F.when(~is_earlier, ids))
        )
        blocks_df = state_df.groupBy("block").agg(
            F.coalesce(overlap_mask, F.lit(0)).alias("ids"),
            F.bit_or(F.when(~is_earlier, F.col("copied"))).alias("copied"),
        )
        candidate_bits_df = explode_set_bits(blocks_df, ids.bitwiseOR(F.col("copied")))
        message_id = (F.shiftleft("block", 6) + F.col("place")).alias("message_id")
        candidates_df, unique_df = split_by_candidate_keys(
            batch_df, candidate_bits_df.select(message_id), "message_id"
        )
        is_duplicate = (id_block() == F.col("block")) & (id_bit().bitwiseAND(ids) != 0)
        unseen_df = candidates_df.distinct().join(
            blocks_df.filter(ids != 0), is_duplicate, "left_anti"
        )
        return unique_df.unionByName(unseen_df)


class CsvIngest(StreamingJob):
    """Parses raw CSV lines into typed ``readings`` and writes malformed lines to ``rejects``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.readings = BatchLog(
            spark,
            self.location("readings"),
            f"{READING_SCHEMA.toDDL()}, file_name string",
        )
        self.rejects = BatchLog(
            spark,
            self.location("rejects"),
            "file_name string, raw_line string, reason string, column_name string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_data_lines(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines_df:
            self.readings.write(lines_df.filter(F.isnull("reason")), batch_id)
            self.rejects.write(rejected_lines(lines_df), batch_id)

    def result(self) -> DataFrame:
        return self.readings.read().drop("batch_id")


class FaultRouting(StreamingJob):
    """Routes each row to the ``clean``, ``quarantine`` or ``unclassified`` table based on its flag.

    The tables are stored at ``routed/destination=<name>``, so a single pass writes all three.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        columns = f"{FEED_SCHEMA.toDDL()}, destination string"
        self.routed = BatchLog(spark, self.location("routed"), columns, "destination")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        destination = F.when(is_clean(), "clean").when(is_faulty(), "quarantine")
        return stream_df.withColumn(
            "destination", destination.otherwise("unclassified")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.routed.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return row counts and consumption per destination and reading date from the output."""
        return (
            self.routed.read()
            .groupBy("destination", F.to_date("timestamp").alias("date"))
            .agg(
                F.count("*").alias("readings"),
                exact_sum("consumption_kwh").alias("consumption_kwh"),
            )
        )


class MessageDeduplicator(StreamingJob):
    """Writes each message to ``messages`` once, no matter how late its duplicates arrive."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.seen = SeenMessages(spark, self.location("seen"))
        self.messages = BatchLog(spark, self.location("messages"), FEED_SCHEMA.toDDL())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.write(self.seen.admit(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.messages.read().drop("batch_id")
