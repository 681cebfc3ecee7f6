"""Pack document chunks into training sequences using vector best-fit decreasing.

A sequence has three capacities: tokens, documents, and attention cost, which under a block-diagonal
mask is the sum of its chunks' squared lengths. Chunks are placed longest first, each in the
best-fitting open sequence with enough remaining capacity in all three dimensions (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.session import shuffle_partitions
from gridtally.sources.workspace import materialize

CHUNKS_PER_SHARD = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Sequence capacity limits and the heuristic used to select a sequence for each chunk.

    ``attention`` defaults to the cost of one full-length chunk. ``weights`` apply to tokens,
    documents and attention, each as a fraction of its capacity. ``residual_norm`` minimizes the
    weighted squared residual capacity after placement; ``dot_product`` minimizes the weighted dot
    product of that residual and the chunk's demand.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if min(self.limits) < 1 or self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(
                f"Capacities must be positive and the choice a known one: {self}"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention capacities."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset. Ties go to the earlier chunk and sequence."""
    limits = np.array(capacity.limits, float)
    scale = np.array(capacity.weights) / limits**2
    remaining = np.tile(limits[:, None], len(lengths))
    num_open = 0
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[chunk_idx], 1, lengths[chunk_idx] ** 2], float)
        candidates = np.flatnonzero(remaining[0, :num_open] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        score = (
            scale @ residual**2
            if capacity.choice == "residual_norm"
            else (scale * demand) @ residual
        )
        score[(residual < 0).any(axis=0)] = np.inf
        if np.isfinite(score).any():
            best_id = candidates[score.argmin()]
        else:
            best_id, num_open = num_open, num_open + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            best_id,
            limits[0] - remaining[0, best_id],
        )
        remaining[:, best_id] -= demand
    return sequence_ids, offsets


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_size: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Full-length chunks become their own sequences and skip the shuffle. The rest are
    hash-partitioned into shards of about ``shard_size``, so each shard has a similar length
    distribution and leaves about one sequence partially filled. A chunk that exceeds any capacity
    gets its own sequence, and a null length is treated as 0. Every row is placed exactly once,
    including duplicates. Empty input returns an empty result.
    """
    chunks = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )
    chunks = materialize(chunks)
    is_full = F.col("length") >= capacity.tokens
    full_chunks = chunks.filter(is_full).select(
        "row",
        (2 * F.col("number") + 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    num_shards = max(1, math.ceil(chunks.filter(~is_full).count() / shard_size))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        local_ids, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        even_ids = 2 * (local_ids * num_shards + key[0].as_py())
        return pa.table(
            {"row": shard["row"], "sequence_id": even_ids, "offset": offsets}
        )

    packed_chunks = (
        chunks.filter(~is_full)
        .withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(num_shards)))
        .repartition(shuffle_partitions(chunks.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, full_chunks.schema.toNullable())
    )
    return full_chunks.unionByName(packed_chunks).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_and_chunk`` output into one row per sequence.

    Returns ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``.
    """
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
