"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gridtally.llm import jobs
from gridtally.llm.exact_dedup import drop_exact_duplicates
from gridtally.llm.minmax import MinMaxHasher
from gridtally.llm.mixing import apply_mix, plan_mix
from gridtally.llm.near_dedup import drop_near_duplicates
from gridtally.llm.packing import pack_chunks
from gridtally.llm.quality_rules import drop_low_quality
from gridtally.llm.tables import load
from gridtally.sources.tables import save_table
from gridtally.sources.workspace import resolve_output_location


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster at 80% five-word shingle similarity, and all blank texts."""
    return drop_near_duplicates(docs, MinMaxHasher(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, preserving document ids."""
    return apply_mix(docs, plan_mix(docs, **jobs.MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, and assign each token chunk a sequence and offset."""
    return pack_chunks(jobs.tokenize_with_checksums(docs), jobs.SEQUENCE)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(
            stage(spark, docs, sf_dir), resolve_output_location(spark, output, name)
        )
    return docs
