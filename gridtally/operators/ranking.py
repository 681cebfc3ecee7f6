"""Exact row numbers and quantiles for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column
from gridtally.operators.joins import null_safe_join
from gridtally.sources.workspace import materialize


def with_running_count(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's inclusive cumulative count as ``reached`` and its total as ``group_rows``.

    ``histogram`` has one row per group and value, with the frequency in ``count``. The window size
    depends on the number of distinct values, not on the number of underlying rows.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "reached": F.sum("count").over(running_frame),
            "group_rows": F.sum("count").over(full_frame),
        }
    )


def percentile(value: ColumnOrName, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate for the output of ``with_running_count``."""
    return F.min(
        F.when(
            F.col("reached") * 100 >= F.col("group_rows") * percent, as_column(value)
        )
    )


def median(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return an interpolated median aggregate for the output of ``with_running_count``."""
    median_expr = F.avg(F.when(_is_median_candidate(), as_column(value)))
    return median_expr.over(window) if window else median_expr


def _is_median_candidate() -> Column:
    """Match the one or two values whose cumulative count range includes the group's midpoint."""
    running_count = F.col("reached")
    return F.col("group_rows").between(
        2 * (running_count - F.col("count")), 2 * running_count
    )


def bucketed_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute the exact ``median`` per group of a histogram too large for a single window.

    A coarse histogram locates the median buckets, and only the values in those buckets are sorted.
    The same value may appear in multiple rows of ``histogram``.
    """
    bucketed = histogram.withColumn("bucket", F.floor(F.col(value_col) / bucket_width))
    bucket_counts = bucketed.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
    median_buckets = (
        with_running_count(bucket_counts, keys, "bucket")
        .filter(_is_median_candidate())
        .select(
            *keys,
            "bucket",
            "group_rows",
            (F.col("reached") - F.col("count")).alias("below")
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        null_safe_join(bucketed, median_buckets, [*keys, "bucket"])
        .withColumn("reached", F.col("below") + F.sum("count").over(bucket_window))
        .groupBy(*keys)
        .agg(median(value_col).alias("median"))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``group_rows``.

    A window partitioned only by ``keys`` would sort each group in a single task. Instead, rows are
    range-partitioned, numbered by ``order_by`` within each partition, and offset by the group's row
    count in earlier partitions. The partitions are materialized first because Spark samples the
    range boundaries, which can change between evaluations.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    offsets = with_running_count(
        partitioned.groupBy(*keys, "slice").count(), keys, "slice"
    ).select(
        *keys,
        "slice",
        "group_rows",
        (F.col("reached") - F.col("count")).alias("offset")
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    return (
        null_safe_join(partitioned, offsets, [*keys, "slice"])
        .withColumn(output_col, F.col("offset") + F.row_number().over(partition_window))
        .drop("slice", "offset")
    )
