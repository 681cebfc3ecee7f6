"""Approximate nearest neighbour search by load shape, at roughly constant cost per meter.

1. A few random projection trees recursively bisect the meters into leaves of bounded size.
   Meters within a leaf are compared pairwise to build the initial k-NN graph.
2. NN-Descent refines the graph, since a neighbour's neighbour is likely to be a neighbour (Dong et
   al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011).
   Each iteration compares every meter's neighbours pairwise, until the peer groups converge.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import draws
from gridtally.functions.clock import HOURS_PER_DAY
from gridtally.operators.ranking import with_row_number
from gridtally.session import shuffle_partitions
from gridtally.sources.workspace import materialize

# Pickle this module's functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TREES = 4
LEAF_SIZE = 1024
BRANCH_SIZE = 50_000
NEIGHBOURS_PER_PEER = 4
CONVERGENCE_THRESHOLD = 0.03

_PAIR_SCHEMA = "meter_id string, peer_id string, distance double"


def _squared_distances(points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with an infinite diagonal to exclude self-matches."""
    points = points - points[0]
    squared_norms = np.square(points).sum(axis=1)
    squared_dists = squared_norms + squared_norms[:, None] - 2 * points @ points.T
    np.fill_diagonal(squared_dists, np.inf)
    return squared_dists


def _build_pair_table(
    ids: pa.Array, points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    distance = np.linalg.norm(points[left] - points[right], axis=1)
    return pa.table(
        {"meter_id": ids.take(left), "peer_id": ids.take(right), "distance": distance}
    )


def _shapes_to_matrix(shapes: pa.Array) -> np.ndarray:
    return shapes.flatten().to_numpy().reshape(-1, HOURS_PER_DAY)


def _split_into_leaves(
    points: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Bisect nodes down to ``leaf_size`` by projecting onto the line through two random points."""
    nodes = [np.arange(len(points))]
    while len(nodes[0]) > leaf_size:
        children = []
        for node in nodes:
            point_a, point_b = points[rng.choice(node, 2, replace=False)]
            children += np.array_split(
                node[np.argsort(points[node] @ (point_a - point_b))], 2
            )
        nodes = children
    return nodes


def _assign_branches(shapes: DataFrame, branch_size: int, seed: int) -> DataFrame:
    """Build the top tree levels, assigning each meter to one task-sized ``branch`` per ``tree``."""
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(NUM_TREES - 1))).alias("tree")
    assignments = shapes.select("*", tree_ids, F.lit(1).cast("long").alias("branch"))
    depth = math.ceil(math.log2(max(shapes.count() / branch_size, 1)))
    terms = F.transform(
        "shape",
        lambda value, hour: value
        * draws.normal(seed, "direction", "tree", "branch", hour),
    )
    for _ in range(depth):
        projected = assignments.withColumn(
            "along", F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        )
        ranked = with_row_number(
            projected, ["tree", "branch"], ["along", "meter_id"], "position"
        )
        child_index = (2 * F.col("position") > F.col("group_rows")).cast("long")
        assignments = ranked.withColumn(
            "branch", 2 * F.col("branch") + child_index
        ).select(assignments.columns)
    return assignments


def _compute_leaf_pairs(
    branches: DataFrame,
    degree: int,
    leaf_size: int,
    seed: int,
    comparisons: Accumulator,
) -> DataFrame:
    def find_leaf_neighbours(key: tuple, branch: pa.Table) -> pa.Table:
        branch = branch.sort_by("meter_id")
        ids = branch["meter_id"]
        points = _shapes_to_matrix(branch["shape"].combine_chunks())
        rng = np.random.default_rng([seed, *(part.as_py() for part in key)])
        pair_tables = []
        for leaf in _split_into_leaves(points, leaf_size, rng):
            k = min(degree, len(leaf) - 1)
            nearest = np.argpartition(_squared_distances(points[leaf]), k, axis=1)[
                :, :k
            ]
            pair_tables.append(
                _build_pair_table(ids, points, leaf.repeat(k), leaf[nearest.ravel()])
            )
            comparisons.add(len(leaf) ** 2)
        return pa.concat_tables(pair_tables)

    repartitioned = branches.repartition(
        shuffle_partitions(branches.sparkSession), "tree", "branch"
    )
    return repartitioned.groupBy("tree", "branch").applyInArrow(
        find_leaf_neighbours, _PAIR_SCHEMA
    )


def _top_k_neighbours(
    pairs: DataFrame, src_col: str, dst_col: str, degree: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(src_col).orderBy("distance", dst_col))
    return pairs.withColumn("place", rank).filter(F.col("place") <= degree)


def _build_knn_graph(pairs: DataFrame, degree: int) -> DataFrame:
    """Deduplicate pairs and keep each meter's ``degree`` nearest neighbours.

    ``is_new`` flags newly discovered edges, and ``finds`` counts each edge's occurrences.
    """
    agg_exprs = F.min("distance"), F.bool_and("is_new"), F.count("*")
    unique_pairs = (
        pairs.repartition("meter_id").groupBy("meter_id", "peer_id").agg(*agg_exprs)
    )
    unique_pairs = unique_pairs.toDF(
        "meter_id", "peer_id", "distance", "is_new", "finds"
    )
    return materialize(_top_k_neighbours(unique_pairs, "meter_id", "peer_id", degree))


def _find_neighbour_candidates(
    graph: DataFrame, shapes: DataFrame, degree: int, comparisons: Accumulator
) -> DataFrame:
    """Generate candidate pairs with an NN-Descent local join over each meter's neighbourhood.

    A neighbourhood consists of a meter's neighbours and its nearest reverse neighbours. A pair is
    kept if its distance is less than that from its first meter to that meter's farthest neighbour.
    """

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_start in range(0, len(batch), 500):
                neighbourhoods = batch["circle"].slice(chunk_start, 500)
                ids, shape, radius, is_new = neighbourhoods.flatten().flatten()
                points = _shapes_to_matrix(shape)
                is_new = is_new.to_numpy(zero_copy_only=False)
                squared_radii = radius.to_numpy() ** 2
                offsets = neighbourhoods.offsets.to_numpy()
                pair_indices = []
                for start, end in zip(offsets - offsets[0], offsets[1:] - offsets[0]):
                    is_closer = (
                        _squared_distances(points[start:end])
                        < squared_radii[start:end, None]
                    )
                    is_new_pair = is_new[start:end] | is_new[start:end, None]
                    pair_indices.append(start + np.argwhere(is_closer & is_new_pair))
                comparisons.add(int(np.square(np.diff(offsets)).sum()))
                yield from _build_pair_table(
                    ids, points, *np.concatenate(pair_indices).T
                ).to_batches()

    edges = graph.select("meter_id", "peer_id", "is_new").union(
        _top_k_neighbours(graph, "peer_id", "meter_id", degree).select(
            "peer_id", "meter_id", "is_new"
        )
    )
    edges = edges.toDF("centre", "meter_id", "is_new").distinct()
    radii = graph.groupBy("meter_id").agg(F.max("distance").alias("radius"))
    neighbourhood = F.collect_list(
        F.struct("meter_id", "shape", "radius", "is_new")
    ).alias("circle")
    return (
        edges.join(shapes.join(radii, "meter_id"), "meter_id")
        .repartition(shuffle_partitions(graph.sparkSession), "centre")
        .groupBy("centre")
        .agg(neighbourhood)
        .filter(F.array_contains("circle.is_new", True))
        .mapInArrow(local_join, _PAIR_SCHEMA)
    )


def find_nearest_peers(
    shapes: DataFrame,
    num_peers: int = 5,
    leaf_size: int = LEAF_SIZE,
    branch_size: int = BRANCH_SIZE,
    seed: int = draws.DEFAULT_SEED,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Find each meter's ``num_peers`` nearest meters, with their rank (``place``) and ``distance``.

    The search is approximate, but the Euclidean distances are exact. The ``comparisons``
    accumulator counts the distance computations.
    """
    degree = NEIGHBOURS_PER_PEER * num_peers
    new_flag = {"is_new": F.lit(True)}
    if leaf_size < 2 * (degree + 1) or branch_size < leaf_size:
        raise ValueError(
            "Half a leaf must hold a meter's neighbours, and a branch a whole leaf."
        )
    comparisons = comparisons or shapes.sparkSession.sparkContext.accumulator(0)
    shapes = materialize(shapes.select("meter_id", "shape"))
    pairs = _compute_leaf_pairs(
        _assign_branches(shapes, branch_size, seed),
        degree,
        leaf_size,
        seed,
        comparisons,
    )
    graph = _build_knn_graph(pairs.withColumns(new_flag), degree)
    is_peer = F.col("place") <= num_peers
    # The first convergence check uses the fraction of peers found by only one tree, as a proxy for
    # those missed by all trees. Later checks use the fraction added by the last iteration.
    is_unconverged = F.col("finds") == 1
    while (
        graph.filter(is_peer)
        .agg(F.avg(is_unconverged.cast("int")) > CONVERGENCE_THRESHOLD)
        .first()[0]
    ):
        pairs = _find_neighbour_candidates(
            graph, shapes, degree, comparisons
        ).withColumns(new_flag)
        existing_pairs = graph.withColumn("is_new", F.lit(False)).select(pairs.columns)
        graph = _build_knn_graph(pairs.union(existing_pairs), degree)
        is_unconverged = F.col("is_new")
    return graph.filter(is_peer).select("meter_id", "place", "peer_id", "distance")
