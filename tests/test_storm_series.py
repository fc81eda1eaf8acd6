"""Hourly storm positions and yearly trends against plain Python versions."""

import math
import random
from datetime import datetime, timedelta
from geoweave.operators.trend import yearly_trend
from geoweave.plans.common import table

from tests.reference import cea_6933, nearest_hex


def number(text):
    try:
        return float(text.strip()) if text and text.strip().lower() not in ("nan", "infinity") else None
    except ValueError:
        return None


def when(text):
    for form, length in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%dT%H:%M:%SZ", 20), ("%d/%m/%Y %H%M", 15)):
        try:
            if text and len(text) == length:
                return datetime.strptime(text, form)
        except ValueError:
            pass


def usable(spark, folder):
    for r in table(spark, folder, "storm_obs").collect():
        lon, lat, t = number(r.longitude), number(r.latitude), when(r.iso_time)
        if t and lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90:
            yield r, t, lon, lat


def fill(points):
    """{hour: (lon, lat, wind, observed)} of one storm from {time: (lon, lat, wind)}."""
    times, out = sorted(points), {}
    hour = times[0].replace(minute=0, second=0)
    while hour <= times[-1]:
        if hour in points:
            out[hour] = (*points[hour], True)
        elif hour > times[0]:
            a, b = max(t for t in times if t < hour), min(t for t in times if t > hour)
            share = (hour - a) / (b - a)
            (x0, y0, w0), (x1, y1, w1) = points[a], points[b]
            way = (x1 - x0 + 180) % 360 - 180
            way = 180 if way == -180 else way
            out[hour] = (x0 + way * share, y0 + (y1 - y0) * share, None if w0 is None or w1 is None else w0 + (w1 - w0) * share, False)
        hour += timedelta(hours=1)
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for k, g in got.items():
        assert all(a == b or (None not in (a, b) and math.isclose(a, b, abs_tol=1e-9)) for a, b in zip(g, want[k], strict=True)), (k, g, want[k])


def trend(x):
    n = len(x)
    s = sum((b > a) - (b < a) for i, a in enumerate(x) for b in x[i + 1 :])
    v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in (x.count(k) for k in set(x)))) / 18
    return sum(x), s, 0.0 if s == 0 else (s - (1 if s > 0 else -1)) / math.sqrt(v)


def test_trend_of_sparse_counts(spark):
    rng = random.Random(3)
    series = {k: [rng.choice([0, 0, 1, 2, 5]) for _ in range(12)] for k in range(40)} | {100: [3] * 12, 101: list(range(12)), 102: [0] * 11 + [1]}
    rows = [(k, 2000 + i, n) for k, x in series.items() for i, n in enumerate(x) if n]
    got = yearly_trend(spark.createDataFrame(rows, "k long, year int, n long"), ["k"], "year", "n", 2000, 2011).collect()
    assert len(got) == sum(any(x) for x in series.values())
    same({r.k: (r.total, r.s, r.trend_z) for r in got}, {k: trend(x) for k, x in series.items() if any(x)})
