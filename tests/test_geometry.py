"""Tests for geometric medians and delivery zones against NumPy reference calculations."""

from collections import defaultdict

import numpy as np
import pytest

from cupel.operators.clustering import cluster_positions
from cupel.operators.geometric_median import geometric_medians
from cupel.queries.duckdb_views import with_views
from tests.support import assert_same_rows, rows, run_sql


def least_total_distance(points: np.ndarray) -> float:
    """Return the smallest total distance achieved by any input point or by the Weiszfeld estimate."""
    estimate = points.mean()
    for _ in range(200):
        weights = 1 / np.maximum(np.abs(points - estimate), 1e-12)
        estimate = (weights * points).sum() / weights.sum()
    return min(np.abs(points - candidate).sum() for candidate in [estimate, *points])


def assert_geometric_medians(medians, points):
    points_by_key = defaultdict(list)
    for key, lat, lng in points:
        points_by_key[key].append(complex(lat, lng))
    assert sorted(key for key, *_ in medians) == sorted(points_by_key)
    for key, n_points, lat, lng in medians:
        group = np.array(points_by_key[key])
        assert n_points == len(group)
        assert np.abs(group - complex(lat, lng)).sum() <= 1.004 * least_total_distance(
            group
        ) + 1e-6 * len(group), key


def test_geometric_median_edge_cases(frame):
    noise = np.random.default_rng(8).normal(size=(600, 2))
    cases = {
        "single": [(1, 2)],
        "identical": [(3, 3)] * 50,
        "pair": [(0, 0), (80, 170)],
        "line": [(step, step) for step in (0, 1, 2, 3, 50)],
        "bare majority": [(0, 0)] * 51 + [(10, 0)] * 50,
        "triangle": [(0, 0), (10, 0), (5, 8.66)] * 20,
        "far strays": [*(noise * 1e-4), *[(89, -179)] * 200],
        "two clouds": [*noise[:300], *(noise[300:] + 40)],
    }
    points = [
        (key, float(lat), float(lng))
        for key, group in cases.items()
        for lat, lng in group
    ]
    assert_geometric_medians(
        rows(geometric_medians(frame("k string, lat double, lng double", points), "k")),
        points,
    )


@pytest.mark.query("zip_geometric_median")
def test_zip_medians(answer, data_dir):
    assert_geometric_medians(
        answer.rows, run_sql(data_dir, with_views("SELECT * FROM possible_points"))[1]
    )


@pytest.mark.parametrize("n_positions", [1, 3, 4])
def test_clustering_uses_as_many_zones_as_possible_with_skewed_weights(
    frame, n_positions
):
    positions = [
        (index * 1e-4, 0.0, 1 if index else 10**9) for index in range(n_positions)
    ] * 2
    zones_df = cluster_positions(
        frame("lat double, lng double, w long", positions), "w", k=4
    )
    assert {row.zone for row in zones_df.collect()} == set(range(n_positions))


@pytest.mark.query("delivery_zones")
def test_delivery_zones_are_compact_with_weighted_centroids(answer, data_dir):
    sql = "SELECT zip, lat, lng, count(*) FROM zip_positions JOIN typed_customers ON zip = customer_zip_code_prefix"
    assert_same_rows(
        [row[:4] for row in answer.rows],
        run_sql(data_dir, with_views(f"{sql} GROUP BY ALL"))[1],
    )
    if not answer.rows:
        return
    _, lat, lng, weights, zones, zone_lat, zone_lng = map(np.array, zip(*answer.rows))
    positions = lat + 1j * lng
    centroids = zone_lat + 1j * zone_lng
    assert set(zones) == set(range(min(12, len(set(positions)))))
    for zone_id in set(zones):
        in_zone = zones == zone_id
        assert np.allclose(
            centroids[in_zone], np.average(positions[in_zone], weights=weights[in_zone])
        )
        assert (
            np.abs(positions - centroids)
            <= np.abs(positions - centroids[in_zone][0]) + 0.05
        ).all()
    if len(positions) >= 200:
        global_mean = np.average(positions, weights=weights)
        assert (
            weights @ np.abs(positions - centroids) ** 2
            <= 0.15 * weights @ np.abs(positions - global_mean) ** 2
        )
