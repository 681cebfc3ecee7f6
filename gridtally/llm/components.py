"""Connected components of a graph with integer nodes, computed on the executors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.tables import Materializer
from gridtally.operators.joins import salted_join

EDGE_SCHEMA = "node long, component long"
EDGES_PER_TASK = 1_000_000


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = contract_edges(*(column.to_numpy() for column in edges.columns))
        yield pa.record_batch(list(endpoints), names=edges.column_names)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined = salted_join(edges, min_neighbours, ["component"], ["node"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_edges = _min_neighbours(edges)
    joined = salted_join(edges, min_edges, ["node"], ["component"]).filter(
        "component != smallest"
    )
    return (
        joined.select("component", "smallest")
        .union(min_edges)
        .toDF(*edges.columns)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node").union(edges.select("component").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``component``, its smallest reachable node, omitting root nodes.

    ``edges`` has the same two columns. Each iteration contracts edges within partitions of bounded
    size and then across partitions, using the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converge in a polylogarithmic
    number of rounds even on long chains.
    """
    while True:
        edges = materialize(edges)
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        edges = materialize(
            edges.repartition(num_tasks).mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if num_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))
