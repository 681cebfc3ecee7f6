"""Corpus processing jobs that run on the tables under ``data_dir`` with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import urls
from gridtally.llm.exact_dedup import CopyIndex
from gridtally.llm.minmax import MinMaxHasher
from gridtally.llm.mixing import plan_mix
from gridtally.llm.near_dedup import find_near_duplicates
from gridtally.llm.packing import SequenceCapacity, pack_chunks
from gridtally.llm.quality_classifier import classify_quality
from gridtally.llm.quality_rules import evaluate_quality_rules
from gridtally.llm.tables import load
from gridtally.llm.token_counts import count_tokens, read_vocabulary
from gridtally.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from gridtally.llm.url_filter import ALLOW, BLOCK, classify_urls
from gridtally.operators.joins import salted_join
from gridtally.sources.tables import table_location
from gridtally.sources.workspace import materialize

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
MIX = {"weights": (5, 2, 1), "share": 1.5, "most_copies": 2}
SEQUENCE = SequenceCapacity(tokens=1024)
END_OF_DOCUMENT = 2

_SMALLEST_SPLIT = 4 * 2**20

# DuckDB reference query equivalent to ``streaming_exact_dedup``.
EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, row_number() OVER ranked = 1 AS kept,
       sha256(bare) AS text_sha256
FROM normalised WINDOW ranked AS (PARTITION BY bare ORDER BY characters DESC, doc_id NULLS LAST)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one split per core."""
    docs = load(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    files = spark.read.load(table_location(data_dir, "documents"), "binaryFile")
    total_bytes = files.agg(F.sum("length")).first()[0]
    return (
        docs.repartition(num_cores)
        if total_bytes < num_cores * _SMALLEST_SPLIT
        else docs
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit ``SEQUENCE`` and add a CRC-32 of their token ids."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE.tokens, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def host_reputation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and its host's reputation.

    Each page gets the quality label of its document, whose id is parsed from the last segment of
    the URL path.
    """
    doc_id = F.regexp_extract(
        urls.path("url"), r"/([0-9]+)(\.[a-z]+|/)?\z", 1
    ).try_cast("long")
    pages = load(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    outcomes = (
        load(spark, data_dir, "labels")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("quality").alias("outcome"))
    )
    labelled_pages = salted_join(
        pages, outcomes, ["doc_id"], ["page_id", "url"], "left"
    )
    return classify_urls(materialize(labelled_pages), URL_RULES)


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, using thresholds per language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality_rules(_read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def pareto_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under the ``MIX`` settings."""
    return plan_mix(_read_documents(spark, data_dir), **MIX).drop(
        "row_key", "inclusion", "rank"
    )


def streaming_exact_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group exact duplicates. Reruns with the same ``output`` process only new files."""
    index = CopyIndex(spark, table_location(data_dir, "documents"), output).catch_up()
    return index.verdicts().select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def minmax_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using an 85% Jaccard similarity threshold on three-word shingles."""
    hasher = MinMaxHasher(shingle_words=3, percent=85)
    groups = find_near_duplicates(_read_documents(spark, data_dir), hasher).drop(
        "row_key"
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def vector_best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each chunk a sequence and offset, returning checksums instead of token ids."""
    chunks = tokenize_with_checksums(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_chunks(chunks.drop("ids"), SEQUENCE)


def trie_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-token vocabulary."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir), by_rank=True
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    labels = load(spark, data_dir, "labels")
    return classify_quality(
        _read_documents(spark, data_dir), labels, "source", "lang"
    ).drop("row_key")
