"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-application directory under the shared ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import files
from gridtally.sources.tables import save_table

_application_folders: dict[str, files.UniqueFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="gridtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> files.UniqueFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = files.UniqueFolder(spark, get_shared_folder(spark), "gridtally")
        _application_folders.setdefault(app_id, folder)
    return files.UniqueFolder(spark, _application_folders[app_id].location, "scratch")


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique scratch path that remains valid until ``cleanup_scratch`` is called."""
    return _create_scratch_folder(spark).location


def resolve_output_location(
    spark: SparkSession, output: str | None, *path_parts: str
) -> str:
    """Build a path under ``output``, or under a new scratch location if no output is given."""
    return files.join(output or new_scratch_location(spark), *path_parts)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics: a later join broadcasts
    the table if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return save_table(rows, new_scratch_location(rows.sparkSession))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder.location
    finally:
        folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running jobs do not accumulate files."""
    with scratch_folder(rows.sparkSession) as location:
        yield save_table(rows, location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables. DataFrames backed by them become unreadable."""
    folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()
