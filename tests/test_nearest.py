"""Distances to the nearest point against brute force, near and very far."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.operators.nearest import distance_to_nearest
from geoweave.operators.spatial_index import join_cells, nearest_within, proximity_index, with_cell
from geoweave.plans.common import table
from tests import reference as ref


def distance(rings, x, y):
    """From each point to a shape of closed rings; 0 inside."""
    a, b = (np.concatenate([np.array(r)[s] for r in rings]) for s in (slice(None, -1), slice(1, None)))
    p, way = np.stack([x, y], axis=1)[:, None], b - a
    along = ((p - a) * way).sum(axis=2) / np.maximum((way**2).sum(axis=1), 1e-300)
    away = np.hypot(*(p - a - np.clip(along, 0, 1)[..., None] * way).transpose(2, 0, 1)).min(axis=1)
    return np.where(ref.contains(rings, x, y), 0.0, away)


def test_distance_near_and_far(spark):
    rng = random.Random(11)
    corner = [(rng.uniform(-5000, 5000), rng.uniform(-5000, 5000)) for _ in range(80)] + [(9e6, -9e6), (0.0, 0.0), (-100.0, 200.0)]
    shapes = [(i, [[(x, y), (x + 60, y + 10), (x + 30, y + 80), (x, y)]]) for i, (x, y) in enumerate(corner)] + [(500, [[(-8e3, -8e3), (8e3, -8e3), (8e3, 8e3), (-8e3, -8e3)]])]
    points = [(rng.gauss(0, 900), rng.gauss(0, 900)) for _ in range(400)] + [(2000.0, 2000.0)] * 300 + [(1e6, 1e6), (-3e7, 5.0)]
    df = spark.createDataFrame(shapes, "id int, rings array<array<struct<x:double,y:double>>>")
    dots = spark.createDataFrame(points, "x double, y double")
    want = {i: distance(rings, *np.array(points).T).min() for i, rings in shapes}
    for beyond in (0.0, 150.0):
        got = {r.id: r.distance for r in distance_to_nearest(df, "id", "rings", dots, 100.0, beyond).collect()}
        assert got == pytest.approx({i: d for i, d in want.items() if d > beyond})
    assert {r.distance for r in distance_to_nearest(df, "id", "rings", dots.limit(0), 100.0).collect()} == {None}


def test_nearest_shape_of_a_stack(spark):
    """Shapes of one outline count once; distances up to the limit are found, and ties go to the smallest id."""
    def square(x, y):
        return [[(x, y), (x + 50.0, y), (x + 50.0, y + 50.0), (x, y + 50.0), (x, y)]]

    shapes = [(900 - i, square(0.0, 0.0)) for i in range(300)] + [(5, square(130.0, 0.0)), (7, square(20.0, 10.0))]
    points = [(25.0, 25.0), (10.0, 5.0), (90.0, 25.0), (280.0, 25.0), (280.5, 25.0), (-60.0, -80.0), (5000.0, 0.0)]
    df = spark.createDataFrame(shapes, "id int, rings array<array<struct<x:double,y:double>>>")
    dots = spark.createDataFrame(points, "x double, y double").select(F.struct("x", "y").alias("p"))
    index = proximity_index(df, "rings", ["id"], 200.0, 100.0)
    assert index.select(F.max(F.size("cands"))).first()[0] == 3
    at = F.col("p")
    found = join_cells(with_cell(dots, at, 200.0), index).select("p", nearest_within(F.col("cands"), at["x"], at["y"], 100.0).alias("best")).collect()
    got = {tuple(r.p): r.best and (r.best.dist, r.best.of.id) for r in found}
    assert got == dict(zip(points, [(0.0, 7), (0.0, 601), (20.0, 7), (100.0, 5), None, (100.0, 601), None], strict=True))
