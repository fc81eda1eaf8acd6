"""Flat-topped hexagon grid (Carr et al. 1987) as column expressions.

``h`` is the distance between opposite sides of a cell, in map units. Cell
(q, r) is centred at (sqrt(3)/2 * h * q, h * (r + q / 2)), so cell IDs depend
only on the grid, never on the data, and bins computed on different
partitions or different days line up. The circumradius is s = h / sqrt(3)
and the cell area sqrt(3)/2 * h^2.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT3 = math.sqrt(3.0)


def hex_area(h: float) -> float:
    return SQRT3 / 2 * h * h


def hex_cell(x: Column, y: Column, h: float) -> Column:
    """``struct<q:bigint, r:bigint>`` of the cell whose centre is nearest (x, y).

    Cube-coordinate rounding: round each of q, r and s = -q - r and fix the
    one with the largest rounding error so the three sum to zero.
    """
    qf = F.lit(2.0 / (SQRT3 * h)) * x
    rf = y / F.lit(h) - qf / 2
    sf = -qf - rf
    qi = F.floor(qf + 0.5)
    ri = F.floor(rf + 0.5)
    si = F.floor(sf + 0.5)
    dq = F.abs(qi - qf)
    dr = F.abs(ri - rf)
    ds = F.abs(si - sf)
    q = F.when((dq > dr) & (dq > ds), -ri - si).otherwise(qi)
    r = F.when((dq > dr) & (dq > ds), ri).when(dr > ds, -qi - si).otherwise(ri)
    return F.struct(q.cast("bigint").alias("q"), r.cast("bigint").alias("r"))


def hex_center_x(q: Column, h: float) -> Column:
    return F.lit(SQRT3 / 2 * h) * q


def hex_center_y(q: Column, r: Column, h: float) -> Column:
    return F.lit(h) * (r + q / 2)


def hex_ring(q: Column, r: Column, h: float) -> Column:
    """Closed counter-clockwise ring of the six vertices of cell (q, r)."""
    s = h / SQRT3
    cx = hex_center_x(q, h)
    cy = hex_center_y(q, r, h)
    pts = [
        F.struct(
            (cx + F.lit(s * math.cos(math.radians(60 * i)))).alias("x"),
            (cy + F.lit(s * math.sin(math.radians(60 * i)))).alias("y"),
        )
        for i in (0, 1, 2, 3, 4, 5, 0)
    ]
    return F.array(*pts)


def neighbour_offsets(k: int) -> list[tuple[int, int]]:
    """Axial offsets (dq, dr) of all cells within ``k`` steps: |dq|, |dr|, |dq + dr| <= k."""
    return [
        (dq, dr)
        for dq in range(-k, k + 1)
        for dr in range(-k, k + 1)
        if abs(dq + dr) <= k
    ]


def reach(radius: float, h: float) -> int:
    """Rings of cells whose centre may lie within ``radius`` of a point.

    A point is at most s = h/sqrt(3) from its own cell's centre and centres k
    steps away are at least 1.5 * s * k from it, so k = floor((R + s) / 1.5s)
    rings are enough and none is missed.
    """
    s = h / SQRT3
    return int(math.floor((radius + s) / (1.5 * s)))


def with_hex_cell(df, point: str, h: float, out_q: str = "bin_q", out_r: str = "bin_r"):
    """Add the nearest cell of struct column ``point`` as ``out_q``/``out_r``.

    The same rounding as :func:`hex_cell`, staged over helper columns so
    each fractional coordinate and rounding error is computed once per row.
    """
    p = F.col(f"`{point}`")
    c = F.col
    staged = (
        df.withColumn("_hx_qf", F.lit(2.0 / (SQRT3 * h)) * p["x"])
        .withColumn("_hx_rf", p["y"] / F.lit(h) - c("_hx_qf") / 2)
        .withColumn("_hx_sf", -c("_hx_qf") - c("_hx_rf"))
        .withColumn("_hx_qi", F.floor(c("_hx_qf") + 0.5))
        .withColumn("_hx_ri", F.floor(c("_hx_rf") + 0.5))
        .withColumn("_hx_si", F.floor(c("_hx_sf") + 0.5))
        .withColumn("_hx_dq", F.abs(c("_hx_qi") - c("_hx_qf")))
        .withColumn("_hx_dr", F.abs(c("_hx_ri") - c("_hx_rf")))
        .withColumn("_hx_ds", F.abs(c("_hx_si") - c("_hx_sf")))
    )
    q_fix = (c("_hx_dq") > c("_hx_dr")) & (c("_hx_dq") > c("_hx_ds"))
    q = F.when(q_fix, -c("_hx_ri") - c("_hx_si")).otherwise(c("_hx_qi"))
    r = F.when(q_fix, c("_hx_ri")).when(c("_hx_dr") > c("_hx_ds"), -c("_hx_qi") - c("_hx_si")).otherwise(
        c("_hx_ri")
    )
    out = staged.withColumn(out_q, q.cast("bigint")).withColumn(out_r, r.cast("bigint"))
    return out.drop(*[n for n in out.columns if n.startswith("_hx_")])
