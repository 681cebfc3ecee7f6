"""Crash-safe Parquet tables that are updated incrementally across runs.

Spark's writer can append and overwrite partitions, but neither operation is atomic. Each table
therefore uses three directories under its location:

- ``rows`` is plain Parquet, optionally partitioned by one date column, readable by any tool;
- ``applied`` holds an empty commit marker for each named change, so that replays are skipped;
- ``pending`` stages rewritten partitions until they are committed to ``rows``.

Only one writer at a time is supported. External readers may see a partially applied change.
"""

import random
import re
import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.schema import FEED_SCHEMA
from gridtally.session import clone_session_with_conf, run_concurrently
from gridtally.sources import files
from gridtally.sources.tables import empty_table, save_table

Dates = Collection[date | None]

TARGET_FILE_BYTES = 128 * 2**20

_COMPRESSION = "zstd"
_MAX_OPEN_FILES = 64
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHANGE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w-]*")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """Collect a date column's distinct values. The result is small regardless of the row count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def in_range(column: str, start: date | str | None, end: date | str | None) -> Column:
    """Match dates from ``start`` to ``end``, inclusive. A bound of ``None`` is open-ended."""
    return F.col(column).between(str(start or date.min), str(end or date.max))


def is_in_dates(column: str, dates: Dates) -> Column:
    """Match the given dates, including null if ``dates`` contains ``None``."""
    return F.col(column).isin(list(dates)) | (F.isnull(column) & F.lit(None in dates))


def row_checksum(columns: Collection[str]) -> Column:
    """Return a per-row hash that can be summed to detect changes in a set of rows."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")


def compute_control_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and checksum per key, for change detection."""
    checksum = F.sum(row_checksum(sorted(df.columns))).alias("checksum")
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"), checksum)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows found in exactly one input. Neither input may contain duplicates."""
    counts_df = left.unionByName(right).groupBy(*left.columns).count()
    return counts_df.filter(F.col("count") == 1).drop("count")


def _partition_names(column: str, dates: Dates) -> set[str]:
    return {f"{column}={value or _NULL_PARTITION}" for value in dates}


def read_date_partitions(
    spark: SparkSession,
    location: str,
    schema: StructType,
    partition_col: str | None = None,
    dates: Dates | None = None,
) -> DataFrame:
    """Read a table that may not exist yet. If ``dates`` is given, list only those partitions."""
    names = [
        name
        for name in files.list_dir(spark, location)
        if not name.startswith(("_", "."))
    ]
    paths = [location] if names else []
    if dates is not None:
        requested_partitions = _partition_names(partition_col, dates)
        paths = [
            files.join(location, name) for name in names if name in requested_partitions
        ]
    if not paths:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", location)
    return reader.parquet(*paths).select(schema.fieldNames())


class LakeTable:
    """A Parquet table that applies each change exactly once.

    If ``sorted_by`` is set, files are sorted by that column, so a filter on it skips most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        dated_by: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.sorted_by = sorted_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.dated_by = dated_by
        self.rows_location = files.join(location, "rows")
        self._applied = files.join(location, "applied")
        self._pending = files.join(location, "pending")

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``dates``."""
        return read_date_partitions(
            self.spark, self.rows_location, self.schema, self.dated_by, dates
        )

    def between(self, start: date | str | None, end: date | str | None) -> DataFrame:
        """Read the partitions from ``start`` to ``end``, inclusive. See ``in_range``."""
        return self.read().filter(in_range(self.dated_by, start, end))

    def has_applied(self, change: str) -> bool:
        """Return whether the named change has been committed."""
        if not _CHANGE_NAME_PATTERN.fullmatch(change):
            raise ValueError(
                f"{change!r} must consist of letters, digits, hyphens or underscores."
            )
        return files.exists(self.spark, files.join(self._applied, change))

    def create(self, df: DataFrame) -> None:
        """Write the initial data, unless an earlier run already created the table."""
        if not self.has_applied("created"):
            self.replace(df)
            self._record("created")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self.recover()
        self._overwrite(self._clustered(df))

    def renew(self, df: DataFrame, dates: Dates | None = None) -> None:
        """Fully refresh the table, or the partitions for ``dates``, with the contents of ``df``."""
        if files.exists(self.spark, self.rows_location):
            self.rewrite(lambda _: df, dates)
        else:
            self.replace(df)

    def append(self, df: DataFrame) -> None:
        """Append files. This is not atomic, so the caller must be able to detect partial writes."""
        self.recover()
        # The default attempt ID would also commit task files left behind by an interrupted write.
        attempt_id = random.randrange(1, 2**31)
        writer = self._writer(self._clustered(df)).mode("append")
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.rows_location
        )

    def append_delivery(self, delivery: str, df: DataFrame) -> None:
        """Write ``df`` idempotently, with the delivery name in the ``delivery`` column.

        A new delivery only appends files. A retried or corrected delivery is compared with its
        stored rows, and only the date partitions that differ are rewritten.
        """
        self.recover()
        df = df.withColumn("delivery", F.lit(delivery)).select(self.schema.fieldNames())
        if not self.has_applied(f"{delivery}-attempt"):
            self._record(f"{delivery}-attempt")
            self.append(df)
            return
        in_delivery = F.col("delivery") == delivery
        sides = (df, self.read().filter(in_delivery))
        diff_df = symmetric_difference(
            *(compute_control_totals(side, *self._partitioning) for side in sides)
        )
        if not self.dated_by:
            if not diff_df.isEmpty():
                self.rewrite(
                    lambda existing_df: existing_df.filter(~in_delivery).unionByName(df)
                )
        elif dates := collect_distinct_dates(diff_df, self.dated_by):
            updates_df = df.filter(is_in_dates(self.dated_by, dates))
            self.rewrite(
                lambda existing_df: existing_df.filter(~in_delivery).unionByName(
                    updates_df
                ),
                dates,
            )

    def insert_missing(self, df: DataFrame, keys: Collection[str]) -> None:
        """Insert the rows whose keys are not yet in their date partitions. Idempotent."""
        self.recover()
        existing_df = self.read(collect_distinct_dates(df, self.dated_by))
        # Keep the large table on the left, so it is only filtered as long as the input is small.
        matched_keys_df = (
            existing_df.select(*keys).distinct().join(df, list(keys), "left_semi")
        )
        self.append(df.join(matched_keys_df, list(keys), "left_anti"))

    def upsert(self, df: DataFrame, keys: Collection[str]) -> None:
        """Insert ``df``, replacing existing rows with the same keys. Idempotent."""
        dates = collect_distinct_dates(df, self.dated_by) if self.dated_by else None
        self.rewrite(
            lambda existing_df: existing_df.join(
                df, list(keys), "left_anti"
            ).unionByName(df),
            dates,
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Dates | None = None,
        change: str | None = None,
        narrow: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
    ) -> None:
        """Rewrite the table, or the partitions for ``dates``, by applying ``transform``.

        ``transform`` must only return rows within those partitions. Its output is fully staged in
        ``pending`` before any old file is deleted, so ``recover`` can always finish the commit.

        Args:
            change: an idempotency key that ensures the rewrite is applied only once. Not needed
                if ``transform`` is itself idempotent.
            narrow: splits the existing rows into those passed to ``transform`` and those left
                unchanged. The latter are copied without a shuffle, so a partition may gain a file.
        """
        self.recover()
        change = change or f"rewrite-{uuid.uuid4().hex}"
        if self.has_applied(change):
            return
        staging = files.UniqueFolder(self.spark, self._pending, change)
        existing_df = self.read(dates)
        affected_df, unchanged_df = (
            narrow(existing_df) if narrow else (existing_df, None)
        )
        updated_df = self._clustered(transform(affected_df))
        self._stage(
            unchanged_df.unionByName(updated_df) if narrow else updated_df,
            dates,
            staging.location,
        )
        self._adopt(staging.location, change)
        staging.remove()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES, excess: int = 2) -> None:
        """Compact partitions with at least ``excess`` times the files needed at ``target_bytes``."""
        self.recover()
        if not files.exists(self.spark, self.rows_location):
            return
        # The binaryFile source only lists files as long as its content column is not selected.
        files_df = self.spark.read.format("binaryFile").load(self.rows_location)
        if self.dated_by not in files_df.columns:
            return
        target_file_count = F.ceil(F.sum("length") / target_bytes)
        fragmented_df = (
            files_df.groupBy(F.col(self.dated_by).cast("date").alias("date"))
            .agg((F.count("*") >= excess * target_file_count).alias("is_fragmented"))
            .filter("is_fragmented")
        )
        if dates := collect_distinct_dates(fragmented_df, "date"):
            self.rewrite(lambda existing_df: existing_df, dates)

    def recover(self) -> None:
        """Commit any rewrite that an interrupted run had fully staged. Runs before every change."""
        for name in files.list_dir(self.spark, self._pending):
            change = name.rpartition(".")[0]
            staging_dir = files.join(self._pending, name)
            is_ready = files.exists(self.spark, files.join(staging_dir, "ready"))
            if is_ready and not self.has_applied(change):
                self._adopt(staging_dir, change)

    def _stage(self, df: DataFrame, dates: Dates | None, staging_dir: str) -> None:
        df = save_table(df, files.join(staging_dir, "rows"), _COMPRESSION)
        if self.dated_by:
            # Dynamic overwrite skips partitions that receive no rows, so record those by name.
            target_dates = (
                collect_distinct_dates(self.read(), self.dated_by)
                if dates is None
                else dates
            )
            emptied_dates = set(target_dates) - set(
                collect_distinct_dates(df, self.dated_by)
            )
            for name in _partition_names(self.dated_by, emptied_dates):
                files.write_text(self.spark, files.join(staging_dir, "emptied", name))
        files.write_text(self.spark, files.join(staging_dir, "ready"))

    def _adopt(self, staging_dir: str, change: str) -> None:
        df = self.spark.read.schema(self.schema).parquet(
            files.join(staging_dir, "rows")
        )
        empty_df = df.drop(*self._partitioning).limit(0)
        emptied_partitions = files.list_dir(
            self.spark, files.join(staging_dir, "emptied")
        )
        emptied_paths = [
            files.join(self.rows_location, name) for name in emptied_partitions
        ]
        run_concurrently(
            self.spark, *[partial(save_table, empty_df, path) for path in emptied_paths]
        )
        if self.dated_by and len(df.inputFiles()) == 1:
            # File creation dominates the cost of a small change, so parallelize it across tasks.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, self.dated_by
            )
        elif self.dated_by and not self.sorted_by:
            # Each staged file spans few dates, so one concurrent writer per date avoids a sort.
            max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
            reader = clone_session_with_conf(
                self.spark, max_writers_key, _MAX_OPEN_FILES
            ).read
            df = reader.schema(self.schema).parquet(files.join(staging_dir, "rows"))
        self._overwrite(df)
        self._record(change)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files; Spark still splits oversized partitions."""
        return df.select(self.schema.fieldNames()).hint(
            "rebalance", *self._partitioning
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sorted_by:
            df = df.sortWithinPartitions(*self._partitioning, self.sorted_by)
        return df.write.option("compression", _COMPRESSION).partitionBy(
            *self._partitioning
        )

    def _overwrite(self, df: DataFrame) -> None:
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.rows_location)

    def _record(self, change: str) -> None:
        files.write_text(self.spark, files.join(self._applied, change))

    @property
    def _partitioning(self) -> list[str]:
        return [self.dated_by] if self.dated_by else []


def open_readings_table(spark: SparkSession, location: str) -> LakeTable:
    """Open the table of raw feed messages, tagged with ``delivery`` and partitioned by ``date``."""
    return LakeTable(
        spark, location, f"{FEED_SCHEMA.toDDL()}, date date, delivery string", "date"
    )
