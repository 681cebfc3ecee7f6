"""Stored aggregates that track each delivery's contribution.

Each row holds its totals and, in ``deliveries``, the partial aggregates they are merged from.
Applying a delivery replaces its partial aggregate, so reprocessing is safe even if it has grown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.tallies import build_merge_exprs


def combine_delivery_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates per key and ``delivery`` into one row per key."""
    partial_struct = F.struct(*partials.drop(*keys).columns)
    deliveries = F.sort_array(F.collect_list(partial_struct)).alias("deliveries")
    return partials.groupBy(*keys).agg(*build_merge_exprs(partials), deliveries)


def explode_delivery_aggregates(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode combined rows back into partial aggregates per key and ``delivery``."""
    return combined.select(*keys, F.inline("deliveries"))
