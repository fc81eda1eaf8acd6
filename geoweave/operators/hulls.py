"""Convex hulls of many groups of points, merged from hulls of parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AT_ONCE = 100_000  # corners that a task holds before it hands them on
PARTS = 64  # parts of one group that are merged side by side
DIRECTIONS = np.linspace(0, 2 * np.pi, 16, endpoint=False)


def corners(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex region around ``points`` (n x 2), counter-clockwise; two ends if all lie on a line."""
    points = np.unique(points, axis=0)
    if len(points) > 64:
        # No point strictly within the polygon of the outermost ones can be a corner.
        outer = points[np.argmax(points @ np.array([np.cos(DIRECTIONS), np.sin(DIRECTIONS)]), axis=0)]
        side = np.roll(outer, -1, axis=0) - outer
        turned = [s[0] * (points[:, 1] - o[1]) - s[1] * (points[:, 0] - o[0]) > 0 for o, s in zip(outer, side) if s.any()]
        points = points[~np.logical_and.reduce(turned)] if len(turned) > 2 else points
    if len(points) < 3:
        return points

    def chain(rows: list) -> list:
        kept: list = []
        for x, y in rows:
            while len(kept) > 1 and (kept[-1][0] - kept[-2][0]) * (y - kept[-1][1]) <= (kept[-1][1] - kept[-2][1]) * (x - kept[-1][0]):
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    rows = points.tolist()
    return np.array(chain(rows) + chain(rows[::-1]))


def _frame(name: str, points: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"name": name, "x": points[:, 0], "y": points[:, 1]})


def _shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        for name, rows in batch.groupby("name", sort=False):
            own = rows[["x", "y"]].to_numpy()
            held[name] = corners(np.concatenate([held[name], own]) if name in held else own)
        if sum(map(len, held.values())) > AT_ONCE:
            yield from (_frame(n, p) for n, p in held.items())
            held = {}
    yield from (_frame(n, p) for n, p in held.items())


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    return _frame(rows["name"].iloc[0], corners(rows[["x", "y"]].to_numpy()))


def _outline(rows: pd.DataFrame) -> pd.DataFrame:
    found = corners(rows[["x", "y"]].to_numpy())
    x, y = (found - found[0]).T
    area = float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y) / 2)
    ring = [{"x": a, "y": b} for a, b in [*found.tolist(), found[0].tolist()]]
    return pd.DataFrame({"name": [rows["name"].iloc[0]], "area": [area], "ring": [ring]})


def convex_hulls(points: DataFrame, name: str, x: str, y: str) -> DataFrame:
    """(``name``, area, ring) for each value of the text column ``name``, which must not be null.

    ``ring`` is closed. Points on one line give an area of 0 and a ring there and back. Every task first
    keeps only the corners of its own points, so a group of any size sends few rows on.
    """
    schema = "name string, x double, y double"
    own = points.select(F.col(name).alias("name"), F.col(x).alias("x"), F.col(y).alias("y")).mapInPandas(_shrink, schema)
    parts = own.groupBy("name", F.pmod(F.xxhash64("x", "y"), F.lit(PARTS))).applyInPandas(_merge, schema)
    outlines = parts.groupBy("name").applyInPandas(_outline, "name string, area double, ring array<struct<x:double,y:double>>")
    return outlines.withColumnRenamed("name", name)
