"""Deterministic random sampling based on a seed and a row's key.

``rand`` and ``randomSplit`` depend on row order, so task retries or repartitioning change their
results. Hashing the key gives each row the same value on every executor and in every run.
"""

import math
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column

DEFAULT_SEED = 42
TRAINING_SHARE = 0.8

_FRACTION_BITS = 52


def uniform(seed: int, namespace: str, *keys: ColumnOrName) -> Column:
    """Sample uniformly from the open interval (0, 1), independently per key and namespace."""
    salt = F.lit(zlib.crc32(f"{seed}|{namespace}".encode()))
    bits = F.shiftrightunsigned(F.xxhash64(salt, *keys), 64 - _FRACTION_BITS)
    return (bits + 0.5) / 2.0**_FRACTION_BITS


def between(
    bounds: tuple[float, float], seed: int, namespace: str, *keys: ColumnOrName
) -> Column:
    """Sample uniformly between two bounds."""
    low, high = bounds
    return low + (high - low) * uniform(seed, namespace, *keys)


def normal(seed: int, namespace: str, *keys: ColumnOrName) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, f"{namespace} radius", *keys)))
    return radius * F.cos(math.tau * uniform(seed, f"{namespace} angle", *keys))


def in_training_set(
    key: ColumnOrName, fraction: float = TRAINING_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for about ``fraction`` of all keys, regardless of which other keys exist.

    The split uses the first 32 bits of the MD5 of ``seed|key``, so that an analyst can reproduce
    it in any other tool.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") < fraction * 2**32
