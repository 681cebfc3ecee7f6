"""Read and write raw readings as CSV with a header or as Parquet."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType
from pyspark.sql.streaming import DataStreamReader

from gridtally.functions.csv_fields import (
    CSV_DIALECT,
    is_blank,
    is_header,
    split_csv_lines,
    parse_field,
    parse_fields,
)
from gridtally.schema import READING_COLUMNS, READING_SCHEMA

FORMATS = ("csv", "parquet")

# About 140 MB of readings, so that a file never needs to be split between tasks.
ROWS_PER_FILE = 2_000_000

# By default a stream ignores files copied in with a modification time more than a week old.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Reader options for ``write_csv`` output. An explicit lineSep preserves quoted carriage returns.
INTERNAL_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}."
        )


def write_csv(df: DataFrame, location: str) -> None:
    """Write CSV files with headers to ``location``, overwriting any existing output.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only when nonzero.
    """
    timestamp_casts = {
        field.name: F.col(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    writer = df.withColumns(timestamp_casts).write.mode("overwrite")
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(header=True, lineSep="\n", **CSV_DIALECT).csv(location)


def write_readings(
    readings: DataFrame, location: str, file_format: str = "csv"
) -> None:
    """Write the nine reading columns to ``location``, overwriting any existing output."""
    _check_format(file_format)
    readings = readings.select(*READING_COLUMNS)
    if file_format == "csv":
        write_csv(readings, location)
    else:
        readings.write.mode("overwrite").parquet(location)


def scan_raw_lines(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Recursively read each ``raw_line`` with its ``file_name``, ``file_path`` and ``split``.

    Lines end with LF or CRLF; a lone carriage return is not a line separator.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return reader.text(location, lineSep="\n", recursiveFileLookup=True).select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )


def _flag_first_lines(lines: DataFrame) -> DataFrame:
    """Flag each file's first line as ``is_first``. This relies on the row order within a scan."""

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_hash = None
        for batch in filter(len, batches):
            path_hashes = batch["opened"]
            previous_hashes = pa.concat_arrays(
                [pa.array([last_hash], path_hashes.type), path_hashes[:-1]]
            )
            is_first = pc.and_(
                path_hashes.is_valid(),
                pc.not_equal(path_hashes, previous_hashes).fill_null(True),
            )
            last_hash = path_hashes[-1].as_py()
            yield batch.drop_columns("opened").append_column("is_first", is_first)

    first_split_hash = F.when(F.col("split") == 0, F.xxhash64("file_path")).alias(
        "opened"
    )
    return lines.select("raw_line", "file_name", first_split_hash).mapInArrow(
        flag_batches, "raw_line string, file_name string, is_first boolean"
    )


def read_readings(
    spark: SparkSession,
    location: str,
    file_format: str = "csv",
    *,
    header: bool = True,
    strict: bool = False,
    own_files: bool = False,
) -> DataFrame:
    """Read raw readings from a file or folder tree using the nine-column reading schema.

    For CSV, blank lines are skipped, each remaining line produces a row, and fields are matched by
    position. Empty, missing or unparsable fields become null, and extra fields are ignored.

    Args:
        header: skip the first line of each file, regardless of its content.
        strict: fail on an invalid header, field count or value instead.
        own_files: the files were written by ``write_readings``. Skips value validation, which
            halves the read time, and allows line breaks in quoted fields.
    """
    _check_format(file_format)
    reader = spark.read.schema(READING_SCHEMA).option("recursiveFileLookup", True)
    if file_format == "parquet":
        return reader.parquet(location)
    if own_files:
        return reader.options(**INTERNAL_CSV_OPTIONS).csv(location)
    lines = scan_raw_lines(spark.read, location)
    lines = (
        _flag_first_lines(lines)
        if header
        else lines.withColumn("is_first", F.lit(False))
    )
    is_data = ~F.col("is_first") & ~is_blank("raw_line")
    if strict:
        header_error = F.raise_error(F.format_string("Invalid header: %s", "raw_line"))
        is_data = F.when(
            F.col("is_first") & ~is_header("raw_line"), header_error
        ).otherwise(is_data)
    fields = split_csv_lines(lines.filter(is_data).select("raw_line"))
    fields = _validate_fields(fields) if strict else fields
    return fields.withColumns(parse_fields()).select(*READING_COLUMNS)


def _validate_fields(fields: DataFrame) -> DataFrame:
    """Validate all fields in a filter, so that column pruning cannot remove the check."""
    field_errors = [
        F.when(parse_field(name).isNull(), F.format_string(f"Invalid {name}: %s", name))
        for name in READING_COLUMNS
    ]
    field_count_error = F.when(
        ~F.col("fits"), F.format_string("Invalid number of fields: %s", "raw_line")
    )
    first_error = F.coalesce(field_count_error, *field_errors)
    return fields.filter(F.assert_true(first_error.isNull(), first_error).isNull())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each ``raw_line`` under ``folder`` with its ``file_name``.

    File names must be unique across the folder tree. Within a file, line order is given by
    ``split`` and then ``line_id``.
    """
    line_id = F.monotonically_increasing_id().alias("line_id")
    return scan_raw_lines(spark.read, folder).select(
        line_id, "file_name", "split", "raw_line"
    )


def stream_data_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream ``raw_line`` and ``file_name`` from CSV files as they arrive under ``folder``.

    Blank lines and the first line of each file are skipped.
    """
    reader = spark.readStream.options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    lines = _flag_first_lines(scan_raw_lines(reader, folder))
    return lines.filter(~F.col("is_first") & ~is_blank("raw_line")).drop("is_first")
