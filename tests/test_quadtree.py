"""Adaptive cells against plain recursion."""

import math

from geoweave.operators.quadtree import quadtree
from geoweave.plans.common import table
from geoweave.plans.requests import removal_request_quadtree


def divide(points, most, level=0, col=0, row=0):
    if not points:
        return {}
    west, south, east, north = (-180 + 360 * col / 2**level, -90 + 180 * row / 2**level, -180 + 360 * (col + 1) / 2**level, -90 + 180 * (row + 1) / 2**level)
    if len(points) <= most or len(set(points)) == 1 or level == 40:
        return {(level, col, row): (len(points), west, south, east, north)}
    x, y, out = (west + east) / 2, (south + north) / 2, {}
    for i in (0, 1):
        for j in (0, 1):
            out |= divide([p for p in points if (p[0] >= x) == i and (p[1] >= y) == j], most, level + 1, 2 * col + i, 2 * row + j)
    return out


def test_cells_of_crowded_and_border_points(spark):
    points = [(180.0, 90.0), (-180.0, -90.0), (0.0, 0.0), (-1e-17, 0.0), (-1e-17, -1e-17), (90.0, 45.0)] + [(10.0, 10.0)] * 9 + [(10.0 + k * 1e-9, 10.0) for k in range(9)] + [(10.0, 10.0 + 1e-14)]
    got = quadtree(spark.createDataFrame(points, "lon double, lat double"), "lon", "lat", 2).collect()
    want = divide(points, 2)
    assert {(r.level, r.col, r.row): (r.points, r.west, r.south, r.east, r.north) for r in got} == want and len(got) == len(want)
    assert max(k[0] for k in want) == 40


def test_work_areas_equal_plain_recursion(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = table(spark, folder, "removal_requests").collect()
        points = [(r.longitude, r.latitude) for r in rows if None not in (r.longitude, r.latitude) and math.isfinite(r.longitude + r.latitude) and abs(r.longitude) <= 180 and abs(r.latitude) <= 90]
        got = removal_request_quadtree(spark, folder)
        assert {(r.level, r.col, r.row): (r.requests, r.west, r.south, r.east, r.north) for r in got.collect()} == divide(points, 100)
        assert got.dtypes[:4] == [("level", "int"), ("col", "bigint"), ("row", "bigint"), ("requests", "bigint")]
