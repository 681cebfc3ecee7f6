"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

Texts are duplicates if they are identical after removing all ASCII whitespace. RocksDB holds one
entry per digest, which never expires: the row count, the id and location (file and row index) of
the canonical row, and the location of the first row seen. Texts are not stored in the state. When a
digest recurs, both texts are read from their source files and compared in full, so hash collisions
cannot affect the result.
"""

from collections.abc import Callable
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.llm.tables import (
    filter_by_verdicts,
    row_key,
    split_by_candidate_keys,
    steps,
)
from gridtally.llm.text import WHITESPACE_CHARS, null_to_empty, remove_chars
from gridtally.operators.joins import salted_join
from gridtally.session import setting, shuffle_partitions
from gridtally.sources import files
from gridtally.sources.tables import empty_table
from gridtally.sources.workspace import resolve_output_location, scratch_folder

HITS_PER_COMPARISON = 64

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk while still empty.
    "rocksdb.allowFAllocate": "false",
}
_COLLISION_SCHEMA = "digest binary, place struct<file string, row long>, variant string"


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def _place() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ).alias("place")


class CopyIndex:
    """Incremental index of duplicates in ``source``, a Parquet file or append-only directory.

    Source files must be immutable. The state, its checkpoint and a ledger of processed rows are
    stored under ``folder``; an index on the same folder resumes and reads only new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        id_column: str = "doc_id",
        digest: Callable[[Column], Column] = sha256,
        bytes_per_batch: int = 2**40,
    ):
        self.spark = spark
        self.folder = resolve_output_location(spark, folder)
        self._columns = spark.read.parquet(source).select(id_column, "text").schema
        parent, _, name = files.join(source).rpartition("/")
        reader = spark.readStream.schema(self._columns).options(
            maxBytesPerTrigger=bytes_per_batch
        )
        # A streaming file source accepts a single file only through a glob pattern.
        stream = reader.parquet(f"{parent or '.'}/{{{name}}}")
        self._changes = self._track(stream, F.col(id_column), digest)

    def _track(self, stream: DataFrame, doc_id: Column, digest: Callable) -> DataFrame:
        """Union input rows with updated state entries, which have a non-null ``group_size``."""
        document = F.struct(
            (-F.length(null_to_empty("text"))).alias("brevity"),
            doc_id.isNull().alias("unnumbered"),
            doc_id.alias("id"),
            _place(),
        )
        records = stream.select(
            digest(remove_chars("text", WHITESPACE_CHARS)).alias("digest"),
            document.alias("document"),
        )
        # Both branches reuse this shuffle, so texts are scanned and hashed only once.
        records = records.repartition("document")
        first_location = F.min(F.struct("arrived_at", "document.place")).place
        timestamped = records.withColumn("arrived_at", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min("document").alias("document"),
            F.count("*").alias("group_size"),
            first_location.alias("first_place"),
        )
        return records.unionByName(state, allowMissingColumns=True)

    def catch_up(self) -> "CopyIndex":
        """Process each file added since the last call exactly once."""
        writer = (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with ExitStack() as stack:
            for name, value in _STATE_SETTINGS.items():
                stack.enter_context(
                    setting(self.spark, f"{_STATE_STORE}.{name}", value)
                )
            query = writer.start()
        query.awaitTermination()
        return self

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and check for hash collisions. A retry overwrites the batch's logs."""
        partition = f"batch={batch_id}"
        changes.write.mode("overwrite").parquet(
            files.join(self.folder, "ledger", partition)
        )
        records, state_updates = self._ledger(partition)
        state_updates = state_updates.filter("group_size > 1").drop("document")
        with steps(self.spark) as materialize:
            matches = salted_join(
                records, state_updates, ["digest"], ["place"], weight="group_size"
            )
            matches = materialize(
                matches.filter("place != first_place").drop("document")
            )
            collisions = self._differing(matches)
            collisions.write.mode("overwrite").parquet(
                files.join(self.folder, "collisions", partition)
            )

    def _differing(self, matches: DataFrame) -> DataFrame:
        """Return hash collisions: rows whose normalized text differs from their digest's first.

        Large groups are salted into buckets, each with its own copy of the first text.
        """
        num_buckets = F.least(
            F.ceil(F.col("group_size") / HITS_PER_COMPARISON),
            F.lit(4 * shuffle_partitions(self.spark)),
        )
        matches = matches.withColumn("slice", F.pmod(F.xxhash64("place"), num_buckets))
        references = matches.select(
            "digest", "slice", "first_place", F.lit(False)
        ).distinct()
        candidates = matches.select(
            "digest", "slice", "place", F.lit(True).alias("is_hit")
        ).union(references)
        file_uris = [
            row.file for row in candidates.select("place.file").distinct().collect()
        ]
        if not file_uris:
            return empty_table(self.spark, StructType.fromDDL(_COLLISION_SCHEMA))
        paths = [files.literal(unquote(uri)) for uri in file_uris]
        texts = (
            self.spark.read.schema(self._columns)
            .parquet(*paths)
            .select(_place(), "text")
        )
        bucket_window = Window.partitionBy("digest", "slice").orderBy("is_hit")
        return (
            split_by_candidate_keys(texts, candidates, "place")[0]
            .join(candidates, "place")
            .withColumn("variant", remove_chars("text", WHITESPACE_CHARS))
            .withColumn(
                "differs", F.col("variant") != F.first("variant").over(bucket_window)
            )
            .filter("differs")
            .select("digest", "place", "variant")
        )

    def _log(self, schema: StructType, *path_parts: str) -> DataFrame:
        path = files.join(self.folder, *path_parts)
        if not files.exists(self.spark, path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path).select(schema.fieldNames())

    def _ledger(self, *partition: str) -> tuple[DataFrame, DataFrame]:
        """Read the logged input rows and state updates for one batch, or for all batches."""
        ledger = self._log(self._changes.schema, "ledger", *partition)
        records = ledger.filter("group_size IS NULL").select(
            "digest", "document", "document.place"
        )
        return records, ledger.filter("group_size IS NOT NULL")

    def verdicts(self) -> DataFrame:
        """Return ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per processed row.

        Each duplicate group keeps the text with the most characters, breaking ties by smallest id,
        nulls last. If that row repeats with the same id, exactly one copy is ``kept``. Null, empty
        and blank texts are all equal. Texts are never truncated. An empty source returns no rows.
        """
        records, state_updates = self._ledger()
        collisions = self._log(StructType.fromDDL(_COLLISION_SCHEMA), "collisions")
        members = records.join(collisions.drop("digest"), "place", "left")
        canonical_agg = F.min("document").alias("keeper")
        collision_free_groups = (
            state_updates.filter("group_size > 1")
            .join(collisions, "digest", "left_anti")
            .groupBy("digest")
            .agg(canonical_agg, F.max("group_size").alias("group_size"))
        )
        collision_groups = (
            members.join(collisions.select("digest").distinct(), "digest")
            .groupBy("digest", "variant")
            .agg(canonical_agg, F.count("*").alias("group_size"))
        )
        groups = collision_free_groups.unionByName(
            collision_groups, allowMissingColumns=True
        )
        join_keys = ["digest", "variant"]
        joined = salted_join(
            members, groups, join_keys, ["place"], "left", "group_size"
        )
        canonical_doc = F.coalesce("keeper", "document")
        return joined.select(
            "document.id",
            canonical_doc.id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical_doc.place == F.col("place")).alias("kept"),
            "digest",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns; see ``CopyIndex.verdicts``.

    The stream needs a file source, so texts are staged in the shared folder during comparison.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as staging_dir:
        docs.select(row_key(docs), "text").write.parquet(staging_dir)
        verdicts = (
            CopyIndex(spark, staging_dir, id_column="row_key").catch_up().verdicts()
        )
    return filter_by_verdicts(
        docs, verdicts.withColumnRenamed("id", "row_key"), once=True
    )
