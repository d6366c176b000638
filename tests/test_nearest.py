"""The nearest search where places crowd, near the poles and across the date line."""

from __future__ import annotations

import numpy as np
import pytest

from hourlake.operators import nearest as nn

POINT, CANDIDATE = "pid long, plat double, plon double", "cid string, clat double, clon double"


def distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = np.radians(points.T)[:, :, None], np.radians(candidates.T)[:, None]
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1, a)))


def frames(spark, points: np.ndarray, candidates: np.ndarray):
    ids = [f"c{k:05}" for k in range(len(candidates))]
    return spark.createDataFrame([(k, *p) for k, p in enumerate(points.tolist())], POINT), spark.createDataFrame(
        [(i, *c) for i, c in zip(ids, candidates.tolist())], CANDIDATE
    )


def test_a_crowded_cell_is_not_compared_with_all(spark):
    draw = np.random.default_rng(5)
    candidates = np.round(np.array([21.0, 105.8]) + draw.normal(size=(10_000, 2)) * 0.02, 6)
    points = np.array([21.0, 105.8]) + draw.normal(size=(500, 2)) * 0.02
    rows = frames(spark, points, candidates)
    assert nn.nearby_pairs(*rows).count() < 500 * 10_000 / 50
    found = {r["pid"]: r["distance_km"] for r in nn.nearest_any(*rows).collect()}
    want = distances(points, candidates).min(axis=1)
    assert [found[k] for k in range(500)] == pytest.approx(want.tolist(), abs=1e-6)


@pytest.mark.parametrize("n", [1, 3, 400])
def test_nearest_all_over_the_globe(spark, n):
    draw = np.random.default_rng(n)

    def anywhere(size: int) -> np.ndarray:
        return np.column_stack([np.degrees(np.arcsin(draw.uniform(-1, 1, size))), draw.uniform(-180, 180, size)])

    edges = np.array([[90, 0], [-90, 10], [89.99, 179.9], [89.99, -0.1], [0, 180], [0, -180], [0, 179.999], [-60, -179.999]], float)
    points, candidates = np.vstack([anywhere(300), edges]), np.vstack([anywhere(n), edges[3:4]])
    found = {r["pid"]: r for r in nn.nearest_any(*frames(spark, points, candidates)).collect()}
    apart = distances(points, candidates)
    assert [found[k]["distance_km"] for k in range(len(points))] == pytest.approx(apart.min(axis=1).tolist(), abs=1e-5)
    near = nn.nearest_within(*frames(spark, points, candidates), 500.0)
    assert {r["pid"] for r in near.collect()} == set(np.flatnonzero(apart.min(axis=1) <= 500.0).tolist())


def test_equal_places_give_the_smaller_id(spark):
    rows = frames(spark, np.array([[10.0, 10.0]]), np.array([[10.0, 11.0]] * 50 + [[10.0, 9.0]]))
    assert [(r["pid"], r["cid"]) for r in nn.nearest_any(*rows).collect()] == [(0, "c00000")]
    assert nn.nearest_any(rows[0], rows[1].limit(0)).count() == 0
