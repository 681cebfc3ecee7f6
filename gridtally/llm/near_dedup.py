"""Near-duplicate detection: min-max LSH finds candidates, exact Jaccard similarity verifies them.

Every pair that shares a bucket is covered, regardless of bucket size, without materializing the
candidate pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the pivot (smallest node) of each of its buckets. This resolves
   buckets of size two and connects large groups of near duplicates in linear time.
3. A bucket is unresolved if it still spans multiple components. A node is pruned if too few of its
   shingles occur in other components, for example when documents share only boilerplate.
4. The remaining nodes are compared in tiles of bounded size, which emit only spanning edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from gridtally.llm.minmax import MinMaxHasher
from gridtally.llm.tables import (
    Materializer,
    filter_by_verdicts,
    map_partition_tuples,
    row_key,
    split_by_candidate_keys,
    steps,
)
from gridtally.operators.joins import salted_join
from gridtally.session import shuffle_partitions
from gridtally.sources.workspace import materialize

SHINGLES_PER_BLOCK = 200_000
# Overhead added to each set's size, so the node count per block is bounded even for tiny sets.
_SHINGLES_PER_NODE = 800


def _compute_signatures(hasher: MinMaxHasher, docs: Iterator[tuple]) -> Iterator[tuple]:
    for key, text in docs:
        shingles = hasher.shingles(text)
        yield key, len(shingles), xxhash.xxh3_128_digest(shingles), hasher.buckets(
            shingles
        )


def _compute_shingles(hasher: MinMaxHasher, nodes: Iterator[tuple]) -> Iterator[tuple]:
    for node, component, text in nodes:
        yield node, component, hasher.shingles(text)


def _compare_tiles(hasher: MinMaxHasher, seats: Iterator[tuple]) -> Iterator[tuple]:
    """Compare each tile's probes with its targets and yield spanning edges for similar pairs."""
    for _, tile in groupby(seats, itemgetter(0)):
        tile = [
            (side, component, hasher.shingles(text))
            for _, side, component, text in tile
        ]
        probes = [row[1:] for row in tile if row[0] <= 0]
        targets = [row[1:] for row in tile if row[0] >= 0]
        if not probes or not targets:
            continue
        components, shingle_sets = zip(*targets)
        components = np.array(components)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, inverse = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        left, right = [], []
        for component, shingles in probes:
            indices = np.searchsorted(vocabulary, shingles) % len(vocabulary)
            in_probe = np.zeros(len(vocabulary), np.int32)
            in_probe[indices[vocabulary[indices] == shingles]] = 1
            overlap = np.add.reduceat(
                in_probe[inverse], np.cumsum(sizes) - sizes
            ).astype(np.int64)
            is_similar = 100 * overlap >= hasher.percent * (
                sizes + len(shingles) - overlap
            )
            left.append(np.full(is_similar.sum(), component))
            right.append(components[is_similar])
        yield from zip(*contract_edges(np.concatenate(left), np.concatenate(right)))


def _find_unresolved_buckets(members: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``lowest`` component."""
    min_id = F.min("component").alias("lowest")
    max_id = F.max("component").alias("highest")
    buckets = members.groupBy("bucket").agg(min_id, max_id, F.count("*").alias("size"))
    buckets = store(buckets.filter("lowest < highest").drop("highest"))
    members = members.select("bucket", "node", "component", "n_shingles")
    return store(salted_join(members, buckets, ["bucket"], ["node"], weight="size"))


class _CandidateVerifier:
    """Verifies LSH candidates against ``texts``, a DataFrame of ``node`` and UTF-8 ``text``."""

    def __init__(
        self,
        texts: DataFrame,
        hasher: MinMaxHasher,
        block_size: int,
        store: Materializer,
    ):
        self.texts = texts
        self.hasher = hasher
        self.block_size = block_size
        self.store = store

    def components(self, members: DataFrame) -> DataFrame:
        """Return the connected components formed by similar pairs within each bucket."""
        star_components = connected_components(
            self._compare(self._stars(members)), self.store
        )
        members = members.filter("size > 2").join(star_components, "node", "left")
        members = members.withColumn("component", F.coalesce("component", "node"))
        members = _find_unresolved_buckets(members, self.store)
        if not members.isEmpty():
            members = members.join(self._able_to_link(members), "node", "left_semi")
            members = _find_unresolved_buckets(members, self.store)
        if members.isEmpty():
            return star_components
        edges = self._compare(self._neighbourhoods(members))
        return connected_components(star_components.union(edges), self.store)

    def _stars(self, members: DataFrame) -> DataFrame:
        """Build a comparison group (``circle``) per pivot, which probes its buckets' members."""
        return members.select(
            F.col("pivot").alias("circle"),
            "node",
            F.col("node").alias("component"),
            "n_shingles",
            (F.col("node") == F.col("pivot")).alias("probes"),
        ).distinct()

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Return nodes that share enough shingles with other components to possibly match."""
        nodes = members.select("node", "component", "n_shingles").distinct()
        texts = self.texts.join(nodes, "node").select("node", "component", "text")
        schema = f"{EDGE_SCHEMA}, set array<long>"
        shingle_sets = map_partition_tuples(
            texts, partial(_compute_shingles, self.hasher), schema
        )
        shingles = self.store(shingle_sets).select(
            "node", "component", F.explode("set").alias("shingle")
        )
        is_shared = (F.min("component") < F.max("component")).alias("crosses")
        shared_shingles = shingles.groupBy("shingle").agg(
            is_shared, F.count("*").alias("holders")
        )
        shared_shingles = self.store(shared_shingles.filter("crosses"))
        overlaps = salted_join(
            shingles, shared_shingles, ["shingle"], ["node"], weight="holders"
        )
        can_match = 100 * F.col("count") >= self.hasher.percent * F.col("n_shingles")
        return self.store(
            overlaps.groupBy("node").count().join(nodes, "node").filter(can_match)
        )

    def _neighbourhoods(self, members: DataFrame) -> DataFrame:
        """Build a comparison group (``circle``) per connected cluster of unresolved buckets.

        Clustering avoids shuffling each text once per band. Every node is a probe except those in
        the group's largest component.
        """
        edges = (
            members.select("component", "lowest").distinct().toDF("node", "component")
        )
        groups = connected_components(edges, self.store).toDF("component", "circle")
        nodes = members.select("node", "component", "n_shingles").distinct()
        components = (
            nodes.groupBy("component").count().join(groups, "component", "left")
        )
        components = self.store(
            components.withColumn("circle", F.coalesce("circle", "component"))
        )
        largest = components.groupBy("circle").agg(
            F.max(F.struct("count", "component")).alias("core")
        )
        components = self.store(
            salted_join(components, largest, ["circle"], ["component"])
        )
        grouped_nodes = salted_join(
            nodes, components, ["component"], ["node"], weight="count"
        )
        is_probe = F.col("component") != F.col("core.component")
        return grouped_nodes.select("circle", *nodes.columns, is_probe.alias("probes"))

    def _compare(self, groups: DataFrame) -> DataFrame:
        """Compare each probe with every node in its group and return edges between components.

        Each group is hash-partitioned into blocks, with probe blocks first. A tile pairs a probe
        block with itself or a later block. Tiles are range-partitioned so that full tiles are
        balanced across tasks.
        """
        groups = self.store(groups)
        is_probe = F.col("probes")

        def count_blocks(condition):
            cost = F.when(
                condition, F.col("n_shingles") + _SHINGLES_PER_NODE
            ).otherwise(0)
            return F.ceil(F.sum(cost) / self.block_size)

        block_counts = groups.groupBy("circle").agg(
            count_blocks(is_probe).alias("probing"),
            count_blocks(~is_probe).alias("other"),
            F.count("*").alias("n"),
        )
        n_probe = F.col("probing")
        n_other = F.col("other")
        node_hash = F.xxhash64("node", "circle")
        block = F.when(is_probe, F.pmod(node_hash, n_probe)).otherwise(
            n_probe + F.pmod(node_hash, n_other)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(is_probe, n_probe + n_other).otherwise(n_probe) - 1
        )
        tile = F.array(
            "circle", F.least(block, "partner"), F.greatest(block, "partner")
        )
        tile_rows = (
            salted_join(groups, block_counts, ["circle"], ["node"], weight="n")
            .join(self.texts, "node")
            .withColumn("partner", F.explode(paired_blocks))
            .withColumns({"tile": tile, "side": block - F.col("partner")})
            .select("tile", "side", "component", "text")
            .repartitionByRange(shuffle_partitions(groups.sparkSession), "tile")
            .sortWithinPartitions("tile")
        )
        return map_partition_tuples(
            tile_rows, partial(_compare_tiles, self.hasher), EDGE_SCHEMA
        )


def _get_bucket_members(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per node and shared bucket, with the bucket's ``size`` and ``pivot`` node."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    pivot = F.min("node").alias("pivot")
    size = F.count("*").alias("size")
    buckets = entries.groupBy("bucket").agg(pivot, size)
    buckets = store(buckets.filter("size > 1"))
    return store(salted_join(entries, buckets, ["bucket"], ["node"], weight="size"))


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHasher | None = None,
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group rows (``doc_id``, ``text``) into connected components of similar texts.

    Returns one row per input row: ``row_key``, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the component) and ``kept``, true for the row with that id and identical rows.

    A text that is null or has no words never matches. Texts are shingled without truncation. The
    similarity threshold is inclusive. Null ids sort last, and ties between distinct rows with the
    same id are broken by hash. Empty input returns an empty result.
    """
    hasher = hasher or MinMaxHasher()
    texts = docs.select(row_key(docs), F.col("text").cast("binary"))
    key_ddl = texts.select("row_key").schema.toNullable().toDDL()
    schema = f"{key_ddl}, n_shingles long, digest binary, buckets array<long>"
    with steps(docs.sparkSession) as store:
        signatures = store(
            map_partition_tuples(texts, partial(_compute_signatures, hasher), schema)
        )
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        nodes = by_digest.agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))
        members = _get_bucket_members(nodes, store)
        candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
            "row_key", "node"
        )
        candidate_keys = store(candidate_keys)
        candidates = (
            split_by_candidate_keys(texts, candidate_keys, "row_key")[0]
            .join(candidate_keys, "row_key")
            .drop("row_key")
        )
        verifier = _CandidateVerifier(
            store(candidates.dropDuplicates(["node"])), hasher, block_size, store
        )

        nodes = nodes.join(verifier.components(members), "node", "left").select(
            "digest",
            "row_key",
            "n_rows",
            F.coalesce("component", "node").alias("component"),
        )
        nodes = store(nodes)
        canonical_keys = nodes.groupBy("component").agg(F.min("row_key").alias("first"))
        nodes = store(
            salted_join(nodes, canonical_keys, ["component"], ["digest"]).drop(
                "row_key"
            )
        )
        canonical_key = F.coalesce("first", "row_key")
        return materialize(
            salted_join(
                signatures, nodes, ["digest"], ["row_key"], "left", "n_rows"
            ).select(
                "row_key",
                "row_key.doc_id",
                "n_shingles",
                canonical_key.doc_id.alias("component_id"),
                (canonical_key == F.col("row_key")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Keep one canonical row per ``find_near_duplicates`` component, with all its columns."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, hasher), once=True)
