"""Geometry columns: tags, points, rings, edges, containment and area.

A point is ``struct<x:double,y:double>``; a polygon is
``array<array<struct<x:double,y:double>>>`` (a list of rings, several outer
rings making a multipart shape). The geometry column of a layer is found by
its metadata tag ``{"geometry": {"type": ..., "wkid": ...}}``, not by name.

Containment uses the even-odd rule over every ring of a shape, with points
on an edge counted as inside. All tests are division-free, so they never
raise under ANSI mode on a horizontal edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.projection import GEOGRAPHIC, check_wkid, finite

GEOMETRY_NAME = "$geometry"
TIME_NAME = "$time"

POINT_TYPE = T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)
RING_TYPE = T.ArrayType(POINT_TYPE)
RINGS_TYPE = T.ArrayType(RING_TYPE)

POINT = "point"
POLYGON = "polygon"
POLYLINE = "polyline"
_KINDS = (POINT, POLYGON, POLYLINE)


# ---------------------------------------------------------------- tags


def geometry_metadata(kind: str, wkid: int = GEOGRAPHIC) -> dict:
    if kind not in _KINDS:
        raise ValueError(f"unknown geometry type {kind!r}")
    return {"geometry": {"type": kind, "wkid": check_wkid(wkid)}}


def time_metadata() -> dict:
    return {"time": {"type": "instant"}}


def tag_geometry(c: Column, name: str, kind: str, wkid: int = GEOGRAPHIC) -> Column:
    """Alias ``c`` as ``name`` carrying the geometry tag."""
    return c.alias(name, metadata=geometry_metadata(kind, wkid))


def tag_time(c: Column, name: str = TIME_NAME) -> Column:
    return c.alias(name, metadata=time_metadata())


def geometry_field(df: DataFrame) -> tuple[str, str, int]:
    """Name, type and WKID of the single tagged geometry column of ``df``.

    Raises ``ValueError`` when there is none or more than one, before any job runs.
    """
    found = [f for f in df.schema.fields if "geometry" in (f.metadata or {})]
    if len(found) != 1:
        names = [f.name for f in found]
        raise ValueError(f"expected exactly one tagged geometry column, found {names}")
    f = found[0]
    tag = f.metadata["geometry"]
    return f.name, tag.get("type", POINT), int(tag.get("wkid", GEOGRAPHIC))


def time_field(df: DataFrame) -> str | None:
    found = [f.name for f in df.schema.fields if "time" in (f.metadata or {})]
    if len(found) > 1:
        raise ValueError(f"expected at most one tagged time column, found {found}")
    return found[0] if found else None


def require_kind(df: DataFrame, kind: str) -> tuple[str, int]:
    name, found, wkid = geometry_field(df)
    if found != kind:
        raise ValueError(f"expected a {kind} layer, got a {found} layer")
    return name, wkid


def gcol(name: str) -> Column:
    """Column reference that is safe for names such as ``$geometry``."""
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- points


def valid_lonlat(lon: Column, lat: Column) -> Column:
    """Both finite, with |lon| <= 180 and |lat| <= 90."""
    return finite(lon) & finite(lat) & (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def point_if(valid: Column, x: Column, y: Column) -> Column:
    """A point when ``valid``, else a null struct (never a struct of nulls)."""
    return F.when(valid, point(x, y))


def lonlat_point(lon: Column, lat: Column) -> Column:
    """Point from degree columns; null unless both are finite and in range."""
    return point_if(valid_lonlat(lon, lat), lon, lat)


def usable_point(p: Column) -> Column:
    """A point struct that is non-null with finite x and y."""
    return p.isNotNull() & finite(p["x"]) & finite(p["y"])


# ---------------------------------------------------------------- rings


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last one differs."""
    first = F.get(ring, 0)
    last = F.element_at(ring, -1)
    return F.when(
        (F.size(ring) > 0) & ((first["x"] != last["x"]) | (first["y"] != last["y"])),
        F.concat(ring, F.array(first)),
    ).otherwise(ring)


def drop_repeated_vertices(ring: Column) -> Column:
    """Drop vertices equal to the one before them."""
    return F.filter(
        ring,
        lambda p, i: (i == 0)
        | (p["x"] != F.get(ring, i - 1)["x"])
        | (p["y"] != F.get(ring, i - 1)["y"]),
    )


def close_rings(rings: Column) -> Column:
    return F.transform(rings, close_ring)


def ring_edges(ring: Column) -> Column:
    """Edges ``struct<ax,ay,bx,by>`` of a closed ring."""
    n = F.size(ring)
    return F.zip_with(
        F.slice(ring, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(ring, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
        ),
    )


def polygon_edges(rings: Column) -> Column:
    """All edges of all closed rings of a shape, in one flat array."""
    return F.flatten(F.transform(rings, ring_edges))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring, taken relative to its first vertex.

    Positive for counter-clockwise rings. Working relative to the first
    vertex limits cancellation for large projected coordinates.
    """
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]
    return F.coalesce(
        F.aggregate(
            ring_edges(ring),
            F.lit(0.0),
            lambda acc, e: acc
            + ((e["ax"] - x0) * (e["by"] - y0) - (e["bx"] - x0) * (e["ay"] - y0)) / 2,
        ),
        F.lit(0.0),
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    """Edge ``e`` crosses the ray from (px, py) towards +x."""
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return ((e["ay"] > py) != (e["by"] > py)) & ((cross > 0) == (e["by"] > e["ay"]))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return (
        (cross == 0)
        & (px >= F.least(e["ax"], e["bx"]))
        & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"]))
        & (py <= F.greatest(e["ay"], e["by"]))
    )


def edges_contain(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment of (px, py) in the shape bounded by ``edges``; edges count as inside."""
    crossings = F.size(F.filter(edges, lambda e: _crosses(e, px, py)))
    return (crossings % 2 == 1) | F.exists(edges, lambda e: _on_edge(e, px, py))


def on_an_edge(edges: Column, px: Column, py: Column) -> Column:
    """Whether (px, py) lies on any of ``edges``."""
    return F.exists(edges, lambda e: _on_edge(e, px, py))


def crosses_between(edges: Column, px: Column, py: Column, qx: Column, qy: Column) -> Column:
    """Whether the way from (px, py) level to ``qx`` and then upright to ``qy`` crosses an odd number of edges.

    Only edges that touch the box between the two points matter. The corner must not lie on an edge.
    """

    def turned(e: Column) -> Column:
        return F.struct(e["ay"].alias("ax"), e["ax"].alias("ay"), e["by"].alias("bx"), e["bx"].alias("by"))

    level = F.filter(edges, lambda e: _crosses(e, px, py) != _crosses(e, qx, py))
    upright = F.filter(edges, lambda e: _crosses(turned(e), py, qx) != _crosses(turned(e), qy, qx))
    return (F.size(level) + F.size(upright)) % 2 == 1


def edges_interior_contain(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment without the on-edge rule."""
    return F.size(F.filter(edges, lambda e: _crosses(e, px, py))) % 2 == 1


def point_segment_distance_sq(e: Column, px: Column, py: Column) -> Column:
    """Squared planar distance from (px, py) to segment ``e``."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    dot = (px - e["ax"]) * dx + (py - e["ay"]) * dy
    # Clamp the projection parameter to the segment without dividing by zero.
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot / F.when(len2 > 0, len2))))
    qx = e["ax"] + F.coalesce(t, F.lit(0.0)) * dx
    qy = e["ay"] + F.coalesce(t, F.lit(0.0)) * dy
    return (px - qx) * (px - qx) + (py - qy) * (py - qy)


def edges_distance(edges: Column, px: Column, py: Column) -> Column:
    """Planar distance from a point to a shape: 0 inside or on an edge, else to the nearest edge."""
    nearest = F.array_min(F.transform(edges, lambda e: point_segment_distance_sq(e, px, py)))
    return F.when(edges_contain(edges, px, py), F.lit(0.0)).otherwise(F.sqrt(nearest))


def ring_depths(rings: Column) -> Column:
    """For each ring, how many other rings of the shape contain its first vertex."""
    return F.transform(
        rings,
        lambda ring, i: F.size(
            F.filter(
                F.transform(
                    rings,
                    lambda other, j: F.when(
                        (j != i)
                        & edges_interior_contain(
                            ring_edges(other), F.get(ring, 0)["x"], F.get(ring, 0)["y"]
                        ),
                        F.lit(1),
                    ),
                ),
                lambda v: v.isNotNull(),
            )
        ),
    )


def orient_rings(rings: Column) -> Column:
    """Wind outer rings (even depth) counter-clockwise and holes (odd depth) clockwise.

    A ring wound the wrong way is reversed while keeping its first vertex.
    Rings must already be closed.
    """
    # Reversing a closed ring keeps its first (and last) vertex in place.
    # On DataFrames prefer with_oriented_rings, which computes depths once.
    return orient_by_depths(rings, ring_depths(rings))


def region_area(rings: Column) -> Column:
    """Area of the even-odd region of closed rings: holes subtract, islands add."""
    depths = ring_depths(rings)
    signed = F.transform(
        rings,
        lambda ring, i: F.abs(ring_signed_area(ring))
        * F.when(F.get(depths, i) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0)),
    )
    return F.aggregate(signed, F.lit(0.0), lambda acc, v: acc + v)


def oriented_area(rings: Column) -> Column:
    """Sum of signed ring areas; equals the region area once rings are oriented."""
    return F.aggregate(F.transform(rings, ring_signed_area), F.lit(0.0), lambda acc, v: acc + v)


def rings_bbox(rings: Column) -> Column:
    """``struct<xmin,ymin,xmax,ymax>`` over all vertices; null for an empty shape."""
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.when(
        F.size(pts) > 0,
        F.struct(
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )


def vertex_count(rings: Column) -> Column:
    return F.aggregate(F.transform(rings, F.size), F.lit(0), lambda acc, v: acc + v)


# ---------------------------------------------------------------- staged forms
#
# Ring operations reference their input several times inside lambdas. Applied
# to a column that is itself a long expression, the expression tree would
# grow with every step, so the DataFrame forms below materialise each step as
# a column that the next step references by name.


def orient_by_depths(rings: Column, depths: Column) -> Column:
    """Orientation fix with ring depths already computed."""

    def fix(ring: Column, i: Column) -> Column:
        want_ccw = F.get(depths, i) % 2 == 0
        is_ccw = ring_signed_area(ring) > 0
        return F.when(want_ccw == is_ccw, ring).otherwise(F.reverse(ring))

    return F.transform(rings, fix)


def with_oriented_rings(df: DataFrame, src: str, out: str, close: bool = True) -> DataFrame:
    """Add ``out``: rings of ``src`` closed (optionally) and wound by nesting depth."""
    tmp = f"_oriented_{out}"
    staged = df.withColumn(f"{tmp}_c", close_rings(gcol(src)) if close else gcol(src))
    staged = staged.withColumn(f"{tmp}_d", ring_depths(F.col(f"{tmp}_c")))
    staged = staged.withColumn(out, orient_by_depths(F.col(f"{tmp}_c"), F.col(f"{tmp}_d")))
    return staged.drop(f"{tmp}_c", f"{tmp}_d")


def with_region_area(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: even-odd area of the closed rings in ``src``."""
    tmp = f"_area_{out}"
    staged = df.withColumn(f"{tmp}_d", ring_depths(gcol(src)))
    signed = F.transform(
        gcol(src),
        lambda ring, i: F.abs(ring_signed_area(ring))
        * F.when(F.get(F.col(f"{tmp}_d"), i) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0)),
    )
    return staged.withColumn(out, F.aggregate(signed, F.lit(0.0), lambda acc, v: acc + v)).drop(
        f"{tmp}_d"
    )
