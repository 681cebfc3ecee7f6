"""Tests for running aggregates over large groups, candidate key filtering and connected components."""

import random
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from gridtally.llm.tables import (
    split_by_candidate_keys,
    steps,
    with_preceding_aggregates,
)
from tests.llm.corpus import make_df_from_rows


def reference_connected_components(edges) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {
        node: component_id
        for node, component_id in labels.items()
        if node != component_id
    }


def test_running_aggregates_span_partitions_of_a_large_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.randrange(99))
        for n in range(900)
    ]
    df = make_df_from_rows(spark, "key string, n long, value long", rows)
    aggregates = {"total": (F.sum, "value"), "most": (F.max, "value")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        results = (
            with_preceding_aggregates(df, ["key"], ["n"], **aggregates)
            .orderBy("n")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for key in ("hot", "cold", None):
        group_rows = [row for row in results if row.key == key]
        preceding_values = [row.value for row in group_rows[:-1]]
        assert [row.total for row in group_rows] == [
            None,
            *accumulate(preceding_values),
        ]
        assert [row.most for row in group_rows] == [
            None,
            *accumulate(preceding_values, max),
        ]


def test_candidate_split_preserves_rows_with_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_candidate_keys(
        spark.range(300_000), spark.range(0, 300_000, 3), "id"
    )
    assert unmatched_df.filter("id % 3 = 0").isEmpty()
    assert 100_000 <= candidates_df.count() == 300_000 - unmatched_df.count() < 100_200


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_contraction_maps_each_node_to_its_component_minimum(edges):
    nodes, component_ids = contract_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, component_ids)) == reference_connected_components(edges)


def test_components_are_found_across_tasks(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1000 + n) for n in range(300)),
        (-1, -2),
        (-2, -1),
    ]
    with steps(spark) as store:
        result_df = connected_components(
            make_df_from_rows(spark, EDGE_SCHEMA, edges), store, links_per_task=260
        )
        assert sorted(map(tuple, result_df.collect())) == sorted(
            reference_connected_components(edges).items()
        )
