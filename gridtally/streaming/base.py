"""Base class, sink and state storage shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from gridtally.sources import files
from gridtally.sources.lake import LakeTable, read_date_partitions

KEY_BUCKETS = 4096
BATCHES_PER_COMPACTION = 16


class StreamingJob(ABC):
    """A streaming job that maintains tables under one output prefix.

    Spark replays the last micro-batch after an interruption, so ``process`` must be idempotent.
    The checkpoint is stored under the same prefix as the tables, because batch IDs are only
    meaningful relative to it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Columns dropped here are pruned from the scan."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
        Otherwise it processes all available input and terminates.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.location("checkpoint"))
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def location(self, name: str) -> str:
        """Return the path of ``name`` under the job's output prefix."""
        return files.join(self.output, name)

    def table(self, name: str, columns: str, dated_by: str | None = None) -> LakeTable:
        """Open a table under the output prefix for micro-batches to rewrite."""
        return LakeTable(self.spark, self.location(name), columns, dated_by)


class BatchLog:
    """An append-only Parquet sink partitioned by micro-batch ID.

    A replayed batch overwrites its own partitions, which gives exactly-once appends.
    Use it for output that later batches do not read.
    """

    def __init__(
        self, spark: SparkSession, location: str, columns: str, by: str | None = None
    ):
        self.spark = spark
        self.location = location
        self._by = by
        self._schema = StructType.fromDDL(f"{columns}, batch_id bigint")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, partitioned by the ``by`` column, if set, and then by ``batch_id``."""
        df = df.withColumn("batch_id", F.lit(batch_id)).select(
            self._schema.fieldNames()
        )
        partition_cols = [self._by, "batch_id"] if self._by else ["batch_id"]
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_cols).parquet(self.location)

    def read(self) -> DataFrame:
        """Read the table, including the ``batch_id`` column."""
        return read_date_partitions(self.spark, self.location, self._schema)


class StateLog:
    """A state table that each micro-batch appends to exactly once and later batches query.

    Files are sorted by a hash bucket of the ``keyed_by`` column, so a lookup reads only the date
    partitions and Parquet pages for its keys. Small files are compacted periodically.

    Args:
        dated_by: a date column to partition by, for state that grows with data volume.
        current: for unpartitioned state, a function returning the rows to retain on compaction.
    """

    STAMP = ("batch_id", "bucket", "delivery")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        keyed_by: str,
        dated_by: str | None = None,
        current: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        columns = f"{columns}, batch_id bigint, bucket bigint, delivery string"
        self._table = LakeTable(spark, location, columns, dated_by, "bucket")
        self._bucket = F.pmod(F.xxhash64(keyed_by), KEY_BUCKETS)
        self._current = current

    def begin(self, batch_id: int) -> None:
        """Prepare for a batch. Compaction only runs here, so a replay sees the same state."""
        self._table.recover()
        if batch_id % BATCHES_PER_COMPACTION == BATCHES_PER_COMPACTION - 1:
            if self._table.dated_by:
                self._table.compact()
            else:
                self._table.rewrite(self._current, change=f"compaction-{batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. This invalidates DataFrames previously read from the table."""
        metadata_exprs = {
            "batch_id": F.lit(batch_id).cast("long"),
            "bucket": self._bucket,
        }
        self._table.append_delivery(f"batch-{batch_id}", df.withColumns(metadata_exprs))

    def near(self, df: DataFrame, before: int) -> DataFrame:
        """Look up state with ``batch_id < before`` for the dates and key buckets in ``df``."""
        dated_by = self._table.dated_by
        state_df = self._table.read([] if dated_by else None).limit(0)
        if before == 0:
            return state_df
        date_col = F.col(dated_by) if dated_by else F.lit(None).cast("date")
        # Read dates with many buckets in full, so they do not widen the filter for sparse dates.
        buckets = F.collect_set(self._bucket)
        date_buckets = (
            df.groupBy(date_col)
            .agg(F.when(F.size(buckets) < KEY_BUCKETS / 4, buckets))
            .collect()
        )
        for is_sparse in (False, True):
            if buckets_by_date := {
                date: ids for date, ids in date_buckets if bool(ids) == is_sparse
            }:
                scan_df = self._table.read(list(buckets_by_date) if dated_by else None)
                if is_sparse:
                    in_list = ", ".join(
                        map(str, sorted(set().union(*buckets_by_date.values())))
                    )
                    scan_df = scan_df.filter(f"bucket IN ({in_list})")
                state_df = state_df.union(scan_df)
        return state_df.filter(F.col("batch_id") < before)

    def read(self) -> DataFrame:
        """Read all state rows, including the ``batch_id`` column."""
        return self._table.read()
