"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gridtally.functions import ColumnOrName, as_column
from gridtally.operators.joins import salted_join, split_by_candidate_keys
from gridtally.session import setting
from gridtally.sources.tables import table_location
from gridtally.sources.workspace import materialize, materialized

Materializer = Callable[[DataFrame], DataFrame]

_CONTENT_COLUMNS = ("text", "lang", "source")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_location(data_dir, name))


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Materialized results survive executor loss, so their upstream shuffle files are cleaned up
    immediately instead of at a later garbage collection.
    """
    shuffle_cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with setting(spark, shuffle_cleanup_key, "true"), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def row_key(docs: DataFrame) -> Column:
    """Build the join key between verdicts and documents, as ``doc_id`` may be null or duplicated.

    The key combines the id with a hash of the text, language and source, so only duplicate rows
    share it. Keys sort by id, nulls last.
    """
    content_cols = [F.col(name) for name in _CONTENT_COLUMNS if name in docs.columns]
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id"),
        F.xxhash64(*content_cols, *(column.isNull() for column in content_cols)).alias(
            "content"
        ),
    ).alias("row_key")


def _pack_with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs), F.struct("*").alias("row"))


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``row_key`` is marked ``kept`` in ``verdicts``, with all columns.

    If ``once`` is set, rows are also deduplicated. Only candidates for removal are shuffled.
    """
    is_kept, count = F.col("kept"), F.col("count")
    key_stats = verdicts.groupBy("row_key").agg(F.bool_or(is_kept), F.count("*"))
    key_stats = key_stats.toDF("row_key", "kept", "count")
    affected_keys = materialize(key_stats.where(~is_kept | (F.lit(once) & (count > 1))))
    candidates, unaffected = split_by_candidate_keys(
        _pack_with_row_key(docs), affected_keys, "row_key"
    )
    joined = salted_join(candidates, affected_keys, ["row_key"], [], "left", "count")
    retained = joined.where(is_kept.isNull())
    if once:
        retained = retained.union(joined.where(is_kept).dropDuplicates(["row_key"]))
    return unaffected.select("row.*").union(retained.select("row.*"))


def repeat_rows(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all columns, according to its ``copies`` value in ``plan``.

    Texts are shuffled at most once, and duplicates of a row are never collected in a single task.
    If duplicates have different ``copies`` values, one of them is joined to each of their plan rows.
    """
    copies = F.col("copies")
    max_copies = F.col("most")
    keyed_docs = _pack_with_row_key(docs)
    key_stats = plan.groupBy("row_key").agg(F.min(copies), F.max(copies), F.count("*"))
    key_stats = materialize(
        key_stats.toDF("row_key", "copies", "most", "count").where(max_copies > 0)
    )
    selected = salted_join(
        keyed_docs,
        key_stats.where(copies == max_copies),
        ["row_key"],
        [],
        weight="count",
    )
    selected = selected.select("row", copies)
    varying_keys = key_stats.where(copies < max_copies).drop("copies")
    if not varying_keys.isEmpty():
        unique_docs = split_by_candidate_keys(keyed_docs, varying_keys, "row_key")[
            0
        ].dropDuplicates(["row_key"])
        unique_docs = materialize(unique_docs.join(varying_keys, "row_key"))
        varying_rows = split_by_candidate_keys(
            plan.select("row_key", copies), varying_keys, "row_key"
        )[0]
        varying_rows = materialize(
            varying_rows.withColumn("number", F.monotonically_increasing_id())
        )
        varying_rows = salted_join(
            varying_rows, unique_docs, ["row_key"], ["number"], weight="count"
        )
        selected = selected.union(varying_rows.select("row", copies))
    repeats = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return selected.select("row", repeats).select("row.*")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    materializer: Materializer = materialize,
    **aggregates: tuple[Callable[[str], Column], ColumnOrName],
) -> DataFrame:
    """Add an aggregate over the group's preceding rows for each ``name=(F.sum or F.max, value)``.

    The aggregate is null for a group's first row. Rows are range-partitioned evenly, and each
    partition is seeded with one row that aggregates the preceding partitions, so no task processes
    an entire large group. Rows that tie on ``order_cols`` share a partition.
    """
    values = {name: as_column(value) for name, (_, value) in aggregates.items()}
    partitioned = df.withColumns(values).repartitionByRange(*keys, *order_cols)
    partitioned = materializer(
        partitioned.withColumns(
            {"slice": F.spark_partition_id(), "is_row": F.lit(True)}
        )
    )

    def aggregate_preceding(
        table: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return table.withColumns(
            {n: agg_fn(n).over(window) for n, (agg_fn, _) in aggregates.items()}
        )

    totals = partitioned.groupBy(*keys, "slice").agg(
        *(agg_fn(n).alias(n) for n, (agg_fn, _) in aggregates.items())
    )
    seed_rows = aggregate_preceding(totals, keys, ["slice"]).withColumn(
        "is_row", F.lit(False)
    )
    seed_rows = seed_rows.na.drop("all", subset=list(aggregates))
    combined = partitioned.unionByName(seed_rows, allowMissingColumns=True)
    aggregated = aggregate_preceding(
        combined, [*keys, "slice"], ["is_row", *order_cols]
    )
    return aggregated.where("is_row").drop("slice", "is_row")


def map_partition_tuples(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, converting rows in small batches."""
    schema = StructType.fromDDL(schema_ddl)
    batch_size = 256
    arrow_schema = to_arrow_schema(schema)

    def iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield from zip(
                    *(c.to_pylist() for c in batch.slice(start, batch_size).columns)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(function(iter_tuples(batches)))
        while chunk := list(islice(results, batch_size)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)
