"""Plain NumPy references used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math

import numpy as np

FT = 1200.0 / 3937.0
MILE = 1609.344


def lcc_2263(lon, lat):
    """Forward Lambert conformal conic for WKID 2263, in US survey feet."""
    a, inv_f = 6378137.0, 298.257222101
    f = 1 / inv_f
    e = math.sqrt(2 * f - f * f)

    def m(p):
        return np.cos(p) / np.sqrt(1 - e * e * np.sin(p) ** 2)

    def t(p):
        return np.tan(np.pi / 4 - p / 2) / ((1 - e * np.sin(p)) / (1 + e * np.sin(p))) ** (e / 2)

    p1, p2, p0 = np.radians([41 + 2 / 60, 40 + 40 / 60, 40 + 10 / 60])
    n = (np.log(m(p1)) - np.log(m(p2))) / (np.log(t(p1)) - np.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = a * big_f * t(p0) ** n
    phi = np.radians(np.asarray(lat, dtype=float))
    rho = a * big_f * t(phi) ** n
    theta = n * (np.radians(np.asarray(lon, dtype=float)) - np.radians(-74.0))
    return (rho * np.sin(theta) + 300000.0) / FT, (rho0 - rho * np.cos(theta)) / FT


def cea_6933(lon, lat):
    a, inv_f = 6378137.0, 298.257223563
    f = 1 / inv_f
    e2 = 2 * f - f * f
    e = math.sqrt(e2)
    k0 = math.cos(math.radians(30)) / math.sqrt(1 - e2 * math.sin(math.radians(30)) ** 2)
    s = np.sin(np.radians(np.asarray(lat, dtype=float)))
    q = (1 - e2) * (s / (1 - e2 * s * s) - np.log((1 - e * s) / (1 + e * s)) / (2 * e))
    return a * k0 * np.radians(np.asarray(lon, dtype=float)), a * q / (2 * k0)


def nearest_hex(x, y, h):
    """Nearest flat-topped hexagon centre by brute force over nearby candidates."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    q0 = np.round(2 * x / (math.sqrt(3) * h))
    r0 = np.round(y / h - q0 / 2)
    best = None
    best_d = None
    for dq in (-1, 0, 1):
        for dr in (-1, 0, 1):
            q = q0 + dq
            r = r0 + dr
            cx = math.sqrt(3) / 2 * h * q
            cy = h * (r + q / 2)
            d = (x - cx) ** 2 + (y - cy) ** 2
            if best is None:
                best, best_d = (q.copy(), r.copy()), d
            else:
                better = d < best_d
                best = (np.where(better, q, best[0]), np.where(better, r, best[1]))
                best_d = np.where(better, d, best_d)
    return best[0].astype(np.int64), best[1].astype(np.int64)


def close(ring):
    ring = [tuple(p) for p in ring]
    if ring and ring[0] != ring[-1]:
        ring = ring + [ring[0]]
    return ring


def contains(rings, px, py, edges_inside=True):
    """Even-odd containment of points in closed rings, with the on-edge rule."""
    px = np.asarray(px, dtype=float)
    py = np.asarray(py, dtype=float)
    inside = np.zeros(px.shape, dtype=bool)
    on = np.zeros(px.shape, dtype=bool)
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            crosses = ((ay > py) != (by > py)) & ((cross > 0) == (by > ay))
            inside ^= crosses
            on |= (
                (cross == 0)
                & (px >= min(ax, bx))
                & (px <= max(ax, bx))
                & (py >= min(ay, by))
                & (py <= max(ay, by))
            )
    return inside | on if edges_inside else inside


def ring_area(ring):
    x = np.array([p[0] for p in ring]) - ring[0][0]
    y = np.array([p[1] for p in ring]) - ring[0][1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def region_area(rings):
    total = 0.0
    for i, ring in enumerate(rings):
        depth = sum(
            bool(contains([other], [ring[0][0]], [ring[0][1]], edges_inside=False)[0])
            for j, other in enumerate(rings)
            if j != i
        )
        total += abs(ring_area(ring)) * (1 if depth % 2 == 0 else -1)
    return total


def quartic_density(px, py, h, radius, per_area_units):
    """Brute-force kernel density over every candidate bin near every point."""
    px = np.asarray(px, dtype=float)
    py = np.asarray(py, dtype=float)
    q, r = nearest_hex(px, py, h)
    out: dict[tuple[int, int], float] = {}
    k = int(math.floor((radius + h / math.sqrt(3)) / (1.5 * h / math.sqrt(3)))) + 1
    for dq in range(-k, k + 1):
        for dr in range(-k, k + 1):
            qq = q + dq
            rr = r + dr
            cx = math.sqrt(3) / 2 * h * qq
            cy = h * (rr + qq / 2)
            d2 = (px - cx) ** 2 + (py - cy) ** 2
            w = np.where(d2 < radius * radius, (1 - d2 / (radius * radius)) ** 2, 0.0)
            for a, b, v in zip(qq[w > 0], rr[w > 0], w[w > 0]):
                out[(int(a), int(b))] = out.get((int(a), int(b)), 0.0) + float(v)
    scale = 3 / (math.pi * radius * radius) * per_area_units
    return {k2: v * scale for k2, v in out.items()}


def _sloping(rings):
    return np.array([(*a, *b) for ring in map(close, rings) for a, b in zip(ring, ring[1:], strict=False) if a[1] != b[1]]).reshape(-1, 4)


def _spans(own, y):
    """The x spans of a shape at height y."""
    ax, ay, bx, by = own[(own[:, 1] > y) != (own[:, 3] > y)].T
    x = sorted((ax + (y - ay) / (by - ay) * (bx - ax)).tolist())
    return list(zip(x[::2], x[1::2], strict=True))


def shared_area(a, b):
    """Exact: between the heights of all vertices and crossings the shared width changes evenly."""
    a, b = _sloping(a), _sloping(b)
    if not len(a) or not len(b):
        return 0.0
    b = b[(b[:, [1, 3]].max(axis=1) >= a[:, 1].min()) & (b[:, [1, 3]].min(axis=1) <= a[:, 1].max())]
    heights = set(a[:, 1]) | set(b[:, 1])
    for ax, ay, bx, by in a:
        dx, dy = bx - ax, by - ay
        ex, ey = b[:, 2] - b[:, 0], b[:, 3] - b[:, 1]
        across = dx * ey - dy * ex
        with np.errstate(all="ignore"):
            t = ((b[:, 0] - ax) * ey - (b[:, 1] - ay) * ex) / across
        heights |= set((ay + t[(t >= 0) & (t <= 1)] * dy).tolist())
    heights = sorted(h for h in heights if a[:, [1, 3]].min() <= h <= a[:, [1, 3]].max())
    total = 0.0
    for low, high in zip(heights, heights[1:], strict=False):
        y = (low + high) / 2
        ys = _spans(b, y)
        total += (high - low) * sum(max(0.0, min(q, s) - max(p, r)) for p, q in _spans(a, y) for r, s in ys)
    return total


def hexagon(q, r, h):
    """Corners of a flat-topped hexagon with ``h`` between opposite sides."""
    x, y, s = math.sqrt(3) / 2 * h * q, h * (r + q / 2), h / math.sqrt(3)
    return [(x + s * math.cos(math.pi * k / 3), y + s * math.sin(math.pi * k / 3)) for k in range(6)]
