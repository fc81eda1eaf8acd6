"""Hexagon binning and kernel density.

Both tools work on the cell IDs first and build cell outlines only for the
(few) occupied cells at the end, so the shuffle carries two longs and a
number per row. Partial aggregation runs before the shuffle, which keeps a
cell holding a large share of all points from overloading one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geometry import (
    POINT,
    POLYGON,
    gcol,
    geometry_field,
    tag_geometry,
    usable_point,
)
from geoweave.functions.hexgrid import (
    with_hex_cell,
    hex_center_x,
    hex_center_y,
    hex_ring,
    neighbour_offsets,
    reach,
)
from geoweave.functions.projection import (
    EQUAL_AREA_GLOBAL,
    GEOGRAPHIC,
    linear_unit_m,
)
from geoweave.operators.project import project
from geoweave.functions.units import length_in_metres, square_metres_per


def _planar_points(df: DataFrame) -> tuple[DataFrame, int]:
    """Points in a planar system; geographic input goes to the equal-area grid (6933)."""
    name, kind, wkid = geometry_field(df)
    if kind != POINT:
        raise ValueError(f"expected a point layer, got {kind}")
    df = df.where(gcol(name).isNotNull())
    if wkid == GEOGRAPHIC:
        df = project(df, EQUAL_AREA_GLOBAL)
        wkid = EQUAL_AREA_GLOBAL
    return df.withColumn("_pt", gcol(name)).where(usable_point(F.col("_pt"))), wkid


def _check_bins(bin_type: str) -> None:
    if bin_type.lower() != "hexagon":
        raise ValueError(f"unsupported bin type {bin_type!r}; only 'Hexagon'")


def bin_size_units(bin_size: float, unit: str, wkid: int) -> float:
    """A length given in ``unit`` expressed in map units of ``wkid``."""
    return length_in_metres(bin_size, unit) / linear_unit_m(wkid)


def assign_bins(df: DataFrame, bin_size: float, bin_size_unit: str) -> tuple[DataFrame, float, int]:
    """Add ``bin_q``, ``bin_r`` (nearest centre) to every usable point; drop the others."""
    pts, wkid = _planar_points(df)
    h = bin_size_units(bin_size, bin_size_unit, wkid)
    out = with_hex_cell(pts, "_pt", h, "bin_q", "bin_r")
    return out, h, wkid


def bin_outline(h: float) -> Column:
    return F.array(hex_ring(F.col("bin_q"), F.col("bin_r"), h))


def aggregate_points(
    df: DataFrame,
    bin_type: str = "Hexagon",
    bin_size: float = 10,
    bin_size_unit: str = "miles",
    group_by: list[str] | None = None,
    summaries: list[Column] | None = None,
) -> DataFrame:
    """Count points per occupied hexagon bin: ``bin_q``, ``bin_r``, ``count``, ``$geometry``.

    Unprojected (4326) input is binned in the equal-area grid (6933), so each
    bin covers the same ground area. ``summaries`` adds aggregate columns.
    """
    _check_bins(bin_type)
    pts, h, wkid = assign_bins(df, bin_size, bin_size_unit)
    keys = [*(group_by or []), "bin_q", "bin_r"]
    aggs = [F.count(F.lit(1)).alias("count"), *(summaries or [])]
    counted = pts.groupBy(*keys).agg(*aggs)
    name = geometry_field(df)[0]
    return counted.withColumn(name, tag_geometry(bin_outline(h), name, POLYGON, wkid))


def calculate_density(
    df: DataFrame,
    weight: str = "Kernel",
    bin_type: str = "Hexagon",
    bin_size: float = 0.25,
    bin_size_unit: str = "Miles",
    radius: float = 0.5,
    radius_unit: str = "Miles",
    area_units: str = "SquareMiles",
    group_by: list[str] | None = None,
) -> DataFrame:
    """Quartic-kernel density (Silverman 1986) on hexagon bins.

    For each bin centre, density = sum over points at distance d < R of
    3/(pi R^2) * (1 - d^2/R^2)^2, in points per ``area_units``. Every bin that
    gets a contribution is returned, including bins holding no point. There
    is no edge correction.

    Each point is sent to the bins within its reach (19 for R = 2h, a number
    that grows with the square of R / h) by an
    explode of constant offsets; the kernel weights are summed with partial
    aggregation before the shuffle on the bin key, so the fan-out never
    reaches the network in full. Result: ``bin_q``, ``bin_r``, ``density``,
    ``$geometry`` (plus ``group_by`` keys, which give one surface per group).
    """
    if weight.lower() != "kernel":
        raise ValueError(f"unsupported weight {weight!r}; only 'Kernel'")
    _check_bins(bin_type)
    name = geometry_field(df)[0]
    pts, h, wkid = assign_bins(df, bin_size, bin_size_unit)
    unit_m = linear_unit_m(wkid)
    r_units = length_in_metres(radius, radius_unit) / unit_m
    if r_units < h:
        raise ValueError("the radius must be at least the bin size")
    k = reach(r_units, h)
    offsets = F.array(
        *[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq, dr in neighbour_offsets(k)]
    )
    keys = list(group_by or [])
    fan = pts.select(
        *[gcol(c) for c in keys],
        F.col("_pt.x").alias("_x"),
        F.col("_pt.y").alias("_y"),
        F.col("bin_q").alias("_q0"),
        F.col("bin_r").alias("_r0"),
        F.explode(offsets).alias("_o"),
    )
    q = F.col("_q0") + F.col("_o.dq")
    r = F.col("_r0") + F.col("_o.dr")
    dx = F.col("_x") - hex_center_x(q, h)
    dy = F.col("_y") - hex_center_y(q, r, h)
    d2 = dx * dx + dy * dy
    near = fan.select(
        *[gcol(c) for c in keys], q.alias("bin_q"), r.alias("bin_r"), d2.alias("_d2")
    ).where(F.col("_d2") < r_units * r_units)
    r2 = r_units * r_units
    kernel = F.pow(1 - F.col("_d2") / r2, 2)
    # Points per square map unit, then per requested area unit.
    scale = 3.0 / (math.pi * r2) * square_metres_per(area_units) / (unit_m * unit_m)
    dens = near.groupBy(*keys, "bin_q", "bin_r").agg((F.sum(kernel) * scale).alias("density"))
    return dens.withColumn(name, tag_geometry(bin_outline(h), name, POLYGON, wkid))
