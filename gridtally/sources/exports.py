"""Export sorted CSV reports and publish a set of datasets under one prefix."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.csv_files import INTERNAL_CSV_OPTIONS, write_csv
from gridtally.sources.tables import save_table

MANIFEST = "_manifest.json"


def sort_report(
    report: DataFrame, keys: Sequence[str], single_file: bool = False
) -> DataFrame:
    """Sort ascending by ``keys``. Reports are sorted only here, just before they are written."""
    if single_file:
        return report.repartition(1).sortWithinPartitions(*keys)
    return report.orderBy(*keys)


def read_report(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Empty fields become null; quoted empty fields become empty strings."""
    # A custom nullValue is the only way to stop Spark from reading "" as null too.
    return (
        spark.read.schema(schema)
        .options(**INTERNAL_CSV_OPTIONS, nullValue="\0null\0")
        .csv(location)
    )


def write_report(
    report: DataFrame, location: str, order_by: Sequence[str], single_file: bool = False
) -> DataFrame:
    """Export a report as CSV with a header, overwriting the previous export, and read it back.

    Rows are sorted ascending by ``order_by`` across the part files in file name order. Use
    ``single_file`` for reports small enough to open in a spreadsheet.
    """
    write_csv(sort_report(report, order_by, single_file), location)
    return read_report(report.sparkSession, location, report.schema)


@dataclass(frozen=True)
class Dataset:
    """A result to publish: a sorted CSV report, or a Parquet table if ``order_by`` is empty."""

    rows: DataFrame
    order_by: Sequence[str] = ()
    single_file: bool = False

    def write(self, location: str) -> DataFrame:
        """Write the dataset and return a DataFrame that reads the written files."""
        if self.order_by:
            return write_report(self.rows, location, self.order_by, self.single_file)
        return save_table(self.rows, location)


def publish(
    spark: SparkSession, datasets: Mapping[str, Dataset], prefix: str
) -> dict[str, DataFrame]:
    """Write each dataset to ``prefix/name`` and return DataFrames over the output, keyed by name.

    ``_manifest.json`` contains ``"complete": true`` only while all datasets come from one finished
    run. A failed write raises and leaves it false; the next run fully overwrites every dataset, so
    no stale or partial data remains. Other files under the prefix are not modified.
    """

    def write_manifest(complete: bool) -> None:
        manifest = json.dumps({"complete": complete, "datasets": sorted(datasets)})
        files.write_text(spark, files.join(prefix, MANIFEST), manifest)

    write_manifest(complete=False)
    writes = [
        partial(dataset.write, files.join(prefix, name))
        for name, dataset in datasets.items()
    ]
    published = dict(zip(datasets, run_concurrently(spark, *writes)))
    write_manifest(complete=True)
    return published
