"""Test nearest-neighbour search and load shape clustering against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from gridtally.models import peers, shapes
from gridtally.plans import households
from gridtally.plans.shared_sql import METERED
from tests.builders import feed, make_df
from tests.compare import assert_same_rows, run_sql


def compute_expected_shapes(data_dir: str) -> pd.DataFrame:
    query = f"""
        SELECT meter_id, hour, avg(consumption_kwh) AS kwh
        FROM ({METERED}) WHERE meter_id IS NOT NULL GROUP BY ALL
    """
    hourly_pdf = run_sql(data_dir, query).to_pandas()
    means = hourly_pdf.pivot(index="meter_id", columns="hour").dropna()
    means = means[means.sum(axis=1) > 0]
    return means.div(means.sum(axis=1), axis=0)


def index_by_meter_id(points: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(points, index=[f"M-{i:05d}" for i in range(len(points))])


def make_shapes_df(spark, points: pd.DataFrame):
    columns = {"meter_id": list(points.index), "shape": points.to_numpy().tolist()}
    return make_df(spark, **columns, readings=[24] * len(points))


def check_peers_and_get_precision(actual: pd.DataFrame, points: pd.DataFrame) -> float:
    """Assert the exact invariants and return the fraction of rows that are true nearest neighbours."""
    k = min(5, len(points) - 1)
    sorted_peers = actual.sort_values(["meter_id", "distance", "peer_id"])
    assert list(sorted_peers.place) == list(range(1, k + 1)) * len(points)
    assert not actual.duplicated(["meter_id", "peer_id"]).any()
    assert (actual.meter_id != actual.peer_id).all()
    diffs = (
        points.loc[actual.meter_id].to_numpy() - points.loc[actual.peer_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(diffs, axis=1), atol=1e-12
    )
    vectors = points.to_numpy()
    kth_distances = [
        np.sort(np.linalg.norm(vectors - point, axis=1))[k] for point in vectors
    ]
    max_distances = pd.Series(kth_distances, points.index)[actual.meter_id].to_numpy()
    return (actual.distance <= max_distances + 1e-12).mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "large_fleet_dir"])
def test_similar_meters_has_high_precision(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = households.similar_meters(spark, data_dir).toPandas()
    assert (
        check_peers_and_get_precision(actual, compute_expected_shapes(data_dir)) >= 0.97
    )


def test_peer_precision_stays_high_with_many_duplicate_shapes(spark):
    rng = np.random.default_rng(2)
    base_points = rng.normal(0, 1, (500, 24)) * np.linspace(1, 0.01, 24) ** 4
    points = index_by_meter_id(
        np.vstack(
            [base_points, np.tile(base_points[0], (250, 1)), base_points[:3] * 100]
        )
    )
    actual = peers.find_nearest_peers(
        make_shapes_df(spark, points), leaf_size=64, branch_size=200
    ).toPandas()
    assert check_peers_and_get_precision(actual, points) > 0.995


def test_comparisons_per_meter_at_most_double_with_16x_meters(spark):
    rng = np.random.default_rng(3)
    comparisons_per_meter = []
    for n_meters in (625, 10_000):
        centroids = rng.random((4, 24))[rng.integers(4, size=n_meters)]
        points = index_by_meter_id(centroids + rng.normal(0, 0.05, (n_meters, 24)))
        counter = spark.sparkContext.accumulator(0)
        peers_df = peers.find_nearest_peers(
            make_shapes_df(spark, points), leaf_size=400, comparisons=counter
        )
        assert check_peers_and_get_precision(peers_df.toPandas(), points) >= 0.97
        comparisons_per_meter.append(counter.value / n_meters)
    assert comparisons_per_meter[1] <= 2 * comparisons_per_meter[0]


def test_single_meter_or_empty_input_returns_no_peers(spark):
    assert peers.find_nearest_peers(
        make_shapes_df(spark, index_by_meter_id(np.ones((1, 24))))
    ).isEmpty()
    assert peers.find_nearest_peers(
        shapes.compute_load_shapes(feed(spark, {}))
    ).isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "large_fleet_dir"])
def test_clusters_are_compact_and_centroids_are_exported(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    points = compute_expected_shapes(data_dir)
    actual = households.load_shape_clusters(spark, data_dir, str(tmp_path)).toPandas()
    actual = actual.set_index("meter_id").loc[points.index]
    assert list(actual.cluster.drop_duplicates()) == [0, 1, 2, 3]
    centroids = points.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-12)
    total_sum_of_squares = np.square(points - points.mean()).to_numpy().sum()
    assert np.square(actual.distance).sum() <= 0.2 * total_sum_of_squares
    exported = pd.read_csv(next((tmp_path / "cluster_centres").glob("part-*.csv")))
    np.testing.assert_allclose(exported.share.to_numpy().reshape(4, 24), centroids)


def test_clusters_do_not_depend_on_row_order(spark):
    points = index_by_meter_id(np.random.default_rng(4).random((60, 24)))
    original_df, _ = shapes.cluster_shapes(make_shapes_df(spark, points), starts=1)
    reordered_df, _ = shapes.cluster_shapes(
        make_shapes_df(spark, points[::-1]).repartition(5), starts=1
    )
    assert_same_rows(original_df, reordered_df)


@pytest.mark.parametrize("distinct", [1, 4])
def test_up_to_k_distinct_shapes_each_form_a_cluster(spark, distinct):
    points = index_by_meter_id(
        np.eye(24)[[0] * 200 + list(range(distinct))] * np.geomspace(1, 1e-6, 24)
    )
    assignments, centroids = shapes.cluster_shapes(
        make_shapes_df(spark, points), starts=1
    )
    assert (
        centroids.count() == distinct
        and assignments.where("distance > 1e-12").isEmpty()
    )


def test_empty_input_returns_no_clusters(spark):
    assignments, _ = shapes.cluster_shapes(shapes.compute_load_shapes(feed(spark, {})))
    assert assignments.isEmpty()
