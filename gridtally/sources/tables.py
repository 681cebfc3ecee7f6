"""Helpers for reading and writing plain Parquet tables."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.schema import TABLE_SCHEMAS
from gridtally.sources import files

ROWS_PER_TASK = 1_000_000


def table_location(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet``, which is a file or directory."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the supplier's tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter messages, including redeliveries and revisions."""
    return load_table(spark, data_dir, "meter_readings")


def save_table(
    rows: DataFrame, location: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the table with ``rows`` and return a DataFrame that reads the written files."""
    rows.write.mode("overwrite").parquet(location, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it would otherwise use fewer than half of them.

    Spark sizes a scan by compressed bytes, which understates costly steps such as CSV formatting.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that bounds the rows per task and uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], columns: str
) -> DataFrame:
    """Build a small DataFrame from a single plan literal, so reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{columns}>>")
        )
    )
