"""Tests for stateful streaming exact deduplication."""

from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridtally.llm import jobs
from gridtally.llm.exact_dedup import CopyIndex
from tests.builders import stopped_at, values
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, generate_text

LONG_TEXT = generate_text(0, 100_000)
FIRST_BATCH = [
    (5, "a b"),
    (6, "ab"),
    (7, "A b"),
    (8, None),
    (9, ""),
    (10, LONG_TEXT),
    (None, "z"),
    (3, "x y"),
]
SECOND_BATCH = [
    (4, "a\tb"),
    (20, " a \v b\r\n"),
    (21, "a\u00a0b"),
    (22, " \n"),
    (23, LONG_TEXT + "!"),
    (24, LONG_TEXT),
    (None, "x\ny"),
    (30, "twice"),
    (30, "twice"),
    *((100 + n, "hot text") for n in range(400)),
]


def write_document_batch(spark, data_dir, name, rows):
    (data_dir / "documents.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        documents(spark, rows).toArrow(), data_dir / f"documents.parquet/{name}.parquet"
    )


def test_job_matches_reference_sql_on_single_file(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs.EXACT_COPIES_SQL)
    assert_same_rows(jobs.streaming_exact_dedup(spark, corpus_dir), expected)


def test_state_survives_restarts_and_failures_and_deduplicates_later_files(
    spark, tmp_path
):
    data_dir = tmp_path / "odd name"
    output_dir = str(tmp_path / "index")
    write_document_batch(spark, data_dir, "first", FIRST_BATCH)
    assert jobs.streaming_exact_dedup(spark, str(data_dir), output_dir).count() == len(
        FIRST_BATCH
    )
    assert list(tmp_path.glob("index/checkpoint/state/0/*/1*.changelog"))
    write_document_batch(spark, data_dir, "later", SECOND_BATCH)
    with stopped_at(CopyIndex, "_record", after=True):
        jobs.streaming_exact_dedup(spark, str(data_dir), output_dir)
    expected = run_sql(str(data_dir), jobs.EXACT_COPIES_SQL)
    assert_same_rows(
        jobs.streaming_exact_dedup(spark, str(data_dir), output_dir), expected
    )
    with mock.patch.object(
        CopyIndex, "_record", side_effect=AssertionError("nothing is new")
    ):
        assert_same_rows(
            jobs.streaming_exact_dedup(spark, str(data_dir), output_dir), expected
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    def hash_to_one_bit(text):
        return (F.length(text) % 2).cast("string").cast("binary")

    for name, rows in {"first": FIRST_BATCH, "later": SECOND_BATCH}.items():
        write_document_batch(spark, tmp_path, name, rows)
        source_dir = str(tmp_path / "documents.parquet")
        index_dir = str(tmp_path / "index")
        index = CopyIndex(
            spark, source_dir, index_dir, digest=hash_to_one_bit
        ).catch_up()
    expected = spark.createDataFrame(run_sql(str(tmp_path), jobs.EXACT_COPIES_SQL))
    columns = "keep_id", "group_size", "kept"
    assert values(index.verdicts(), "id", *columns) == values(
        expected, "doc_id", *columns
    )
