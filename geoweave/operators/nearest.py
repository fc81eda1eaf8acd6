"""Distance from shapes to the nearest of many points, however far it is.

Points are counted into a pyramid of grid cells, each level eight times as wide as the one below, with one
point standing for each cell. The search for a shape starts at the top and goes down: the nearest known
point bounds the distance, and only cells that may hold a nearer one are opened. So a shape looks at a few
cells on each level, whether its nearest point is next door or a long way off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geometry import edges_distance, gcol, polygon_edges, rings_bbox
from geoweave.session import save, small_or_not

FACTOR = 3  # bits by which a level is coarser than the one below
SMALL_CELLS = 100_000
NARROW = 16  # cells across up to which a shape first looks around itself


def _pyramid(points: DataFrame, cell: float) -> tuple[DataFrame, int]:
    """(level, cx, cy, x, y) for each cell that holds a point, and the top level, of at most four cells."""
    places = points.select("x", "y", F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"))
    lowest, _ = save(places.groupBy("cx", "cy").agg(F.min(F.struct("x", "y")).alias("p")), "occupied-cells")
    widest = lowest.agg(F.max(F.greatest(F.abs("cx"), F.abs("cy")))).first()[0] or 0
    top = -(-int(widest).bit_length() // FACTOR)
    levels = lowest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
    up = [F.expr(f"shiftright({c}, level * {FACTOR})").alias(c) for c in ("cx", "cy")]
    cells, _ = save(levels.select("level", *up, "p").groupBy("level", "cx", "cy").agg(F.min("p").alias("p")).select("level", "cx", "cy", "p.*"), "cell-pyramid")
    return cells, top


def _apart(low: str, high: str, cell: str, side: float) -> Column:
    """How far a cell lies from a shape's box along one axis."""
    at = F.col(cell) * side
    return F.greatest(F.lit(0.0), at - F.col(f"_box.{high}"), F.col(f"_box.{low}") - at - side)


def _looked_around(own: DataFrame, lowest: DataFrame, cell: float, beyond: float) -> DataFrame:
    """The keys of narrow shapes that have the point of a cell around them within ``beyond``."""
    box = F.col("_box")
    around = own.where(F.greatest(box.xmax - box.xmin, box.ymax - box.ymin) < NARROW * cell)
    for c, low, high in (("cx", box.xmin, box.xmax), ("cy", box.ymin, box.ymax)):
        around = around.withColumn(c, F.explode(F.sequence(F.floor((low - beyond) / cell), F.floor((high + beyond) / cell))))
    return around.join(lowest, ["cx", "cy"]).where(edges_distance(F.col("_edges"), F.col("x"), F.col("y")) <= beyond).select("_key").distinct()


def distance_to_nearest(shapes: DataFrame, key: str, rings: str, points: DataFrame, cell: float, beyond: float = 0.0) -> DataFrame:
    """(``key``, distance) of each shape whose nearest point is more than ``beyond`` away.

    ``shapes`` has closed ``rings`` and a ``key`` that tells rows apart; ``points`` has finite x and y in the
    same system. The distance is 0 for a point inside or on an edge. Without any points it is null for all.
    ``cell`` is the side of the smallest cells, about as wide as points are apart.
    """
    own = shapes.select(gcol(key).alias("_key"), polygon_edges(gcol(rings)).alias("_edges"), rings_bbox(gcol(rings)).alias("_box")).where(F.size("_edges") > 0)
    points, _ = save(points.select("x", "y").distinct(), "places")
    cells, top = _pyramid(points, cell)
    if cells.isEmpty():
        return own.select(F.col("_key").alias(key), F.lit(None).cast("double").alias("distance"))

    shape = ["_key", "_edges", "_box"]
    step = F.array(*[F.struct(F.lit(x).cast("long").alias("cx"), F.lit(y).cast("long").alias("cy")) for x in (-1, 0) for y in (-1, 0)])
    if beyond > 0:
        own, _ = save(own.join(_looked_around(own, cells.where("level = 0"), cell, beyond), "_key", "left_anti"), "far-shapes")
    open_ = own.withColumn("_cell", F.explode(step)).select(*shape, "_cell.*", F.lit(float("inf")).alias("_reach"))
    for level in range(top, -1, -1):
        # The cells of this level inside those still open, one row each; the top level has those around the origin.
        here = cells.where(F.col("level") == level).drop("level")
        parent = [F.expr(f"shiftright({c}, {FACTOR if level < top else 0})").alias(f"_{c}") for c in ("cx", "cy")]
        found = open_.withColumnsRenamed({"cx": "_cx", "cy": "_cy"}).join(small_or_not(here.select("*", *parent), SMALL_CELLS), ["_cx", "_cy"])
        side = cell * 2.0 ** (FACTOR * level)
        apart = F.hypot(_apart("xmin", "xmax", "cx", side), _apart("ymin", "ymax", "cy", side))
        within = found.where(apart <= F.col("_reach"))
        near, _ = save(within.select(*shape, "cx", "cy", edges_distance(F.col("_edges"), F.col("x"), F.col("y")).alias("_far")), "nearest-cells")
        reach = near.groupBy("_key").agg(F.min("_far").alias("_reach")).where(F.col("_reach") > beyond)
        open_ = near.join(reach, "_key").where(apart <= F.col("_reach")).select(*shape, "cx", "cy", "_reach")
    places = points.select("x", "y", F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"))
    last = open_.join(places, ["cx", "cy"]).groupBy("_key").agg(F.min(edges_distance(F.col("_edges"), F.col("x"), F.col("y"))).alias("distance"))
    return last.where(F.col("distance") > beyond).withColumnRenamed("_key", key)
