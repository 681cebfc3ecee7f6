"""Null-safe and skew-tolerant joins."""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from gridtally.functions import ColumnOrName, clock
from gridtally.session import shuffle_partitions
from gridtally.sources.tables import create_literal_df
from gridtally.sources.workspace import materialize

SMALLEST_SLICE = 100

# Bloom filter size in 64-bit words. ``split_by_candidate_keys`` broadcasts only this filter.
_FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join without duplicating key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _hot_keys(counts: DataFrame) -> list[dict]:
    """Return each hot key's hash and the number of salt buckets it needs.

    A key is hot if it has more than half the rows of an average shuffle partition, so there are
    always fewer than two hot keys per partition.
    """
    target_buckets = 2 * shuffle_partitions(counts.sparkSession)
    total = counts.agg(F.lit(None).alias("key_hash"), F.sum("rows").alias("rows"))
    total_row, *top_keys = (
        counts.union(total).orderBy(F.desc("rows"), "key_hash").take(target_buckets + 1)
    )
    bucket_size = max((total_row.rows or 0) / target_buckets, SMALLEST_SLICE)
    bucket_counts = Counter()
    for key in top_keys:
        if key.rows > bucket_size:
            bucket_counts[key.key_hash] += math.ceil(key.rows / bucket_size)
    return [
        {"_key_hash": key_hash, "_slices": count}
        for key_hash, count in bucket_counts.items()
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[ColumnOrName],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` with hot keys salted to mitigate skew, with or without AQE.

    A hot key's rows in ``left`` are salted by ``salt_columns`` and by source partition, which also
    spreads identical rows. Its few rows in ``right`` are replicated for each salt bucket.
    ``weight`` names a column of ``right`` holding each key's row count in ``left``; if omitted, the
    counts are computed. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    counts = (
        right.select(key_hash, weight) if weight else left.groupBy(key_hash).count()
    )
    hot_keys = _hot_keys(counts.toDF("key_hash", "rows"))
    if not hot_keys:
        return null_safe_join(left, right, keys, how)
    hot_keys = F.broadcast(
        create_literal_df(left.sparkSession, hot_keys, "_key_hash long, _slices long")
    )
    left, right = (
        side.join(hot_keys, key_hash == F.col("_key_hash"), "left").drop("_key_hash")
        for side in (left, right)
    )
    num_buckets = F.coalesce("_slices", F.lit(1))
    salt_hash = F.xxhash64(*salt_columns, F.spark_partition_id())
    left = left.withColumn("_slices", F.pmod(salt_hash, num_buckets))
    right = right.withColumn(
        "_slices", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return null_safe_join(left, right, [*keys, "_slices"], how).drop("_slices")


def split_by_candidate_keys(
    df: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup`` and the rest.

    Only the candidates then need an exact join, so most rows avoid a shuffle. The Bloom filter has
    a fixed size; beyond roughly ten million keys, increasingly many false positives reach the join.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.pmod(F.shiftright(F.expr(key_hash), 12), _FILTER_WORDS)
    bits = F.expr(
        " | ".join(f"(1L << int({key_hash} >> {shift} & 63))" for shift in (0, 6))
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return probed.filter(is_candidate).select(df.columns), probed.filter(
        ~is_candidate
    ).select(df.columns)


def duplicate_bitmask(bit: Column) -> Column:
    """Aggregate one bit per row into a mask of the bits that occur more than once.

    The mask is exact unless a bit occurs three or more times; it then includes every bit seen.
    """
    seen_bits = F.bit_or(bit)
    even_count_bits = seen_bits.bitwiseXOR(F.bit_xor(bit))
    return F.when(
        F.count("*") == F.bit_count(seen_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(seen_bits)


def explode_set_bits(df: DataFrame, mask: Column) -> DataFrame:
    """Return one row per set bit in ``mask``, with its bit position (0 to 63) in ``place``."""
    exploded = df.filter(mask != 0).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return exploded.filter(F.getbit(mask, F.col("place")) == 1)


def _block_hash_and_bit_position(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column, Column]:
    """Return a hash per 64 consecutive integers or hours of the last key, and the bit position."""
    *prefix_keys, last_key = keys
    data_type = df.schema[last_key].dataType
    ordinal = (
        F.col(last_key) if isinstance(data_type, IntegralType) else F.xxhash64(last_key)
    )
    if isinstance(data_type, TimestampNTZType):
        epoch_seconds = (
            F.col(last_key) - clock.timestamp_ntz_literal("1970-01-01")
        ).cast("long")
        prefix_keys.append(epoch_seconds % clock.SECONDS_PER_HOUR)
        ordinal = F.floor(epoch_seconds / clock.SECONDS_PER_HOUR)
    ordinal = F.coalesce(ordinal.cast("long"), F.lit(0))
    return F.xxhash64(*prefix_keys, F.shiftright(ordinal, 6)), ordinal.bitwiseAND(
        63
    ).cast("int")


def split_candidate_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    persist_fn: Callable[[DataFrame], DataFrame] = lambda masks: masks,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into candidate duplicates and rows with unique keys.

    All rows with the same key go to the same output. Keys are packed into bitmasks before the
    shuffle, so up to 64 consecutive ids, or hours of a meter, are shuffled as one row.
    ``persist_fn`` persists the duplicate masks when the outputs are used in separate actions.
    """
    block_hash, bit_position = _block_hash_and_bit_position(df, keys)
    indexed = df.withColumns({"_block": block_hash, "_place": bit_position})
    bit, mask = F.expr("1L << _place"), F.col("mask")
    masks = persist_fn(
        indexed.groupBy("_block")
        .agg(duplicate_bitmask(bit).alias("mask"))
        .filter(mask != 0)
    )
    candidate_keys = explode_set_bits(masks, mask).withColumnRenamed("place", "_place")
    candidates, unique = split_by_candidate_keys(
        indexed, candidate_keys, "_block", "_place"
    )
    return candidates.select(df.columns), unique.select(df.columns)


def split_duplicates(
    df: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique keys and rows with duplicate keys.

    Only the keys are shuffled, plus the few rows that neither Bloom filter can classify. When
    nearly all keys are unique, few rows reach the expensive downstream steps.
    """
    candidates, known_unique = split_candidate_duplicates(df, keys, materialize)
    candidates = materialize(candidates)
    count = F.col("count")
    counts = materialize(candidates.groupBy(*keys).count())
    unresolved, known_duplicates = split_by_candidate_keys(
        candidates, counts.filter(count == 1), *keys
    )
    joined = salted_join(
        unresolved, counts.filter(count > 1), keys, salt_columns, "left", "count"
    )
    unique = joined.filter(count.isNull())
    duplicates = joined.filter(count.isNotNull())
    return known_unique.unionByName(unique.drop("count")), known_duplicates.unionByName(
        duplicates.drop("count")
    )
