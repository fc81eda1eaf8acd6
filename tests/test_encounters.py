"""Meetings of storms and icebergs against comparing every pair."""

import datetime as dt
import math

import pytest

from geoweave.operators import encounters as module
from geoweave.operators.encounters import encounters

NOON = dt.datetime(2001, 3, 1, 12)


def km_between(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    s = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(s)))


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_pairs_at_the_poles_the_date_line_and_the_limits(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    places = [(179.9, 0.0), (-179.9, 0.1), (180.0, 0.0), (-180.0, 0.0), (0.0, 89.9), (180.0, 89.8), (90.0, 90.0), (10.0, 10.0), (10.0, 10.72), (10.0, 10.73), (0.0, -90.0), (77.0, -89.5)]
    hours = [0, 23, 24, 25, -24, -25]
    left = [(i, x, y, NOON) for i, (x, y) in enumerate(places * 2)]
    right = [(100 * i + h, x, y, NOON + dt.timedelta(hours=hh)) for i, (x, y) in enumerate(places) for h, hh in enumerate(hours)]
    a = spark.createDataFrame(left, "a long, longitude double, latitude double, t timestamp_ntz")
    b = spark.createDataFrame(right, "b long, longitude double, latitude double, t timestamp_ntz")
    got = sorted((r.a, r.b) for r in encounters(a, b, 80.0, 24).collect())
    want = sorted((p[0], q[0]) for p in left for q in right if abs((p[3] - q[3]).total_seconds()) <= 86400 and km_between(p[1:3], q[1:3]) <= 80.0)
    assert got == want and len(want) > 100
    assert encounters(a.limit(0), b, 80.0, 24).isEmpty()
