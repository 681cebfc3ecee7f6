"""Replay archived tables as incoming files for reprocessing."""

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.csv_fields import is_blank
from gridtally.schema import TABLE_SCHEMAS
from gridtally.sources import files
from gridtally.sources.csv_files import NO_FILE_AGE_LIMIT_OPTIONS, scan_raw_lines
from gridtally.sources.tables import repartition_if_small, table_location

REPLAY_BATCHES = 3
SPOOL_FILES_PER_BATCH = 4
MAX_FILES_PER_BATCH = 10_000

# The reader strips one carriage return per line, so CRLF preserves a trailing one in the data.
_LINE_END = "\r\n"
_SOURCES, _READY = "_sources.json", "_ready"


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & ~is_blank("raw_line"))


def bundle_landed_files(lines: DataFrame, folder: str) -> None:
    """Compact the data lines of the archived files into a few large headerless CSV files.

    This avoids the small-files problem for readers that do not need the file names.
    """
    data_lines = repartition_if_small(_filter_data_lines(lines).select("raw_line"))
    data_lines.write.mode("overwrite").text(folder, lineSep=_LINE_END)


class Spool:
    """A stream's source folder, which receives each row of a growing table exactly once.

    Each update writes a numbered delivery and commits it by recording the table's current files.
    The stream starts only after the commit, so it never sees a partially written delivery.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str):
        self.spark = spark
        self.folder = folder
        self._format = file_format

    def update(
        self,
        data_dir: str,
        table_name: str,
        transform: Callable[[DataFrame], DataFrame],
        num_batches: int,
    ) -> int:
        """Append the table's new rows and return the files per micro-batch for the last delivery.

        New files are read in full. If a known file has changed or been deleted, the table was
        rewritten, and new rows are found by a row-level diff. Delivered rows are never retracted.
        """
        current_files = files.versions(self.spark, table_location(data_dir, table_name))
        num_deliveries, known_files = self._last_delivery()
        if current_files != known_files:
            is_rewritten = (
                bool(known_files) and not known_files.items() <= current_files.items()
            )
            paths = (
                current_files
                if is_rewritten
                else current_files.keys() - (known_files or ())
            )
            reader = self.spark.read.schema(TABLE_SCHEMAS[table_name]).option(
                "basePath", data_dir
            )
            df = transform(reader.parquet(*map(files.literal, sorted(paths))))
            df = self._undelivered(df, num_deliveries) if is_rewritten else df
            self._write(
                df, self._delivery(num_deliveries), num_batches * SPOOL_FILES_PER_BATCH
            )
            files.write_text(
                self.spark,
                self._delivery(num_deliveries, _SOURCES),
                json.dumps(current_files),
            )
            files.write_text(self.spark, self._delivery(num_deliveries, _READY))
            num_deliveries += 1
        file_names = files.list_dir(self.spark, self._delivery(num_deliveries - 1))
        num_part_files = sum(name.startswith("part-") for name in file_names)
        return min(max(1, round(num_part_files / num_batches)), MAX_FILES_PER_BATCH)

    def _delivery(self, delivery_id: int, *names: str) -> str:
        return files.join(self.folder, f"delivery-{delivery_id}", *names)

    def _last_delivery(self) -> tuple[int, dict[str, str] | None]:
        """Return the number of committed deliveries and the file versions recorded by the last."""
        for delivery_id in reversed(
            range(len(files.list_dir(self.spark, self.folder)))
        ):
            if files.exists(self.spark, self._delivery(delivery_id, _READY)):
                sources_json = files.read_text(
                    self.spark, self._delivery(delivery_id, _SOURCES)
                )
                return delivery_id + 1, json.loads(sources_json)
        return 0, None

    def _undelivered(self, df: DataFrame, num_deliveries: int) -> DataFrame:
        reader = self.spark.read.schema(df.schema).option("lineSep", _LINE_END)
        return df.exceptAll(
            reader.load(list(map(self._delivery, range(num_deliveries))), self._format)
        )

    def _write(self, df: DataFrame, folder: str, min_files: int) -> None:
        rows_per_file = math.ceil(df.count() / min_files)
        writer = df.write.options(lineSep=_LINE_END, maxRecordsPerFile=rows_per_file)
        writer.save(folder, self._format, "overwrite")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    spool_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream, with new rows in ``num_batches`` or more micro-batches."""
    folder = files.join(spool_dir, table_name)
    schema = TABLE_SCHEMAS[table_name]
    files_per_batch = Spool(spark, folder, "parquet").update(
        data_dir, table_name, lambda df: df, num_batches
    )
    reader = spark.readStream.schema(schema).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_landed_files(
    spark: SparkSession,
    data_dir: str,
    spool_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the archived CSV files as a stream matching the output of ``stream_data_lines``.

    Lines are bundled into large CSV files, each line prefixed with its file name and line number.
    """

    def prefix_lines(lines: DataFrame) -> DataFrame:
        fields = F.url_encode("file_name"), "line_no", "raw_line"
        return _filter_data_lines(lines).select(
            F.concat_ws(",", *fields).alias("value")
        )

    files_per_batch = Spool(spark, spool_dir, "text").update(
        data_dir, "landed_lines", prefix_lines, num_batches
    )
    lines = scan_raw_lines(
        spark.readStream.options(
            **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
        ),
        spool_dir,
    )
    fields = F.split("raw_line", ",", 3)
    return lines.select(
        fields[2].alias("raw_line"), F.url_decode(fields[0]).alias("file_name")
    )
