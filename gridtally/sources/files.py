"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` with the session's configuration, so they work on any storage
that Spark itself can access.
"""

import re
import uuid

from pyspark.sql import SparkSession


def join(location: str, *names: str) -> str:
    """Join path segments onto ``location``."""
    return "/".join([str(location).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_dir(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def literal(location: str) -> str:
    """Escape glob characters so that readers treat ``location`` as a literal path."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", location)


def versions(spark: SparkSession, location: str) -> dict[str, str]:
    """Map the path of each data file under ``location`` to its size and modification time."""
    # Unless the content column is selected, the binaryFile source reads only the file listing.
    listing = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    version_expr = "length || '@' || unix_millis(modificationTime)"
    return dict(listing.selectExpr("path", version_expr).collect())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file written by ``write_text``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker or manifest file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class UniqueFolder:
    """A uniquely named folder that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.location = join(parent, f"{label}.{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = _resolve_hadoop_path(self._spark, self.location)
        file_system.delete(path, True)
