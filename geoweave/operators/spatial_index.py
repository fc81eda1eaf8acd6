"""Grid-cell index that turns point-in-polygon joins into equi-joins.

Catalyst has no spatial join: a containment predicate alone plans a
nested-loop join of every point with every polygon. Here each polygon is
spread over the square grid cells it covers, so a point meets only the
polygons listed for its own cell, through an ordinary equi-join on the cell
key. One index row per cell holds the candidates for that cell, so every
point matches at most one index row and needs no row identity to be
regrouped afterwards.

A cell keeps, for each polygon, whether the cell's middle lies inside and
the edges that touch the cell. A point is inside if the way from it to the
middle crosses an even number of those edges and the middle is inside, or
an odd number and it is not. So no cell holds an edge it does not touch,
however detailed a boundary is.

The number of candidates in a cell is bounded by the geometry (how many
shapes overlap one cell), not by the amount of point data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geometry import (
    crosses_between,
    edges_distance,
    on_an_edge,
    gcol,
    polygon_edges,
    rings_bbox,
)

# Rows of a small side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows per partition. Larger
    sides are left to a shuffle join, which adaptive execution may still
    turn into a broadcast once it has seen the real size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Edges (four doubles each) an index may hold and still be broadcast: about 64 MB.
BROADCAST_MAX_EDGES = 2_000_000


def broadcast_index_if_small(index: DataFrame) -> DataFrame:
    """Broadcast a materialised index when both its rows and its stored edges are bounded.

    The figures come from one aggregate over the stored index; a larger
    index is joined with a shuffle instead.
    """
    stats = index.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.aggregate(F.col("cands"), F.lit(0), lambda acc, c: acc + F.size(c["edges"]) + 1)).alias("edges"),
    ).first()
    rows, edges = int(stats["rows"] or 0), int(stats["edges"] or 0)
    if rows <= BROADCAST_MAX_ROWS and edges <= BROADCAST_MAX_EDGES:
        return F.broadcast(index)
    return index


# The middle of a cell as a share of its side: odd figures, so that no boundary drawn in round numbers runs through it.
MIDDLE_X, MIDDLE_Y = 0.49873, 0.50217


def cell_cover(shapes: DataFrame, rings: str, payload: list[str], cell_size: float) -> DataFrame:
    """The grid cells that closed polygon ``rings`` cover or touch: a row for each shape and cell.

    Returns (shape, cell_x, cell_y, ``payload``, x, y, inside, edges): a number for the shape, the middle
    of the cell, whether it lies in the shape, and the shape's edges that touch the cell. Each edge is
    a row of its own on the way, so a boundary of many vertices is never copied as a whole.
    """
    g = float(cell_size)
    own = shapes.select(F.monotonically_increasing_id().alias("shape"), F.struct(*[gcol(c) for c in payload]).alias("_payload"), gcol(rings).alias("_rings"))
    own = materialize(own.where(F.size("_rings") > 0))
    edges = own.select("shape", F.posexplode(polygon_edges(F.col("_rings"))).alias("k", "e")).select("shape", "k", "e.*")

    low_x, high_x = F.least("ax", "bx"), F.greatest("ax", "bx")
    columns = edges.withColumn("cell_x", F.explode(F.sequence(F.floor(low_x / g), F.floor(high_x / g))))
    slope = F.try_divide(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax"))

    def height(x: Column, upright: Column) -> Column:
        return F.coalesce(F.col("ay") + (x - F.col("ax")) * slope, upright)

    left, right = height(F.greatest(low_x, F.col("cell_x") * g), F.col("ay")), height(F.least(high_x, F.col("cell_x") * g + g), F.col("by"))
    spare = g * 1e-9
    rows = columns.withColumns({"_low": F.floor((F.least(left, right) - spare) / g), "_high": F.floor((F.greatest(left, right) + spare) / g)})
    touched = rows.select("shape", "cell_x", F.explode(F.sequence("_low", "_high")).alias("cell_y"), F.struct("k", "ax", "ay", "bx", "by").alias("edge"))

    # Where the line through the middles of a row of cells enters and leaves the shape.
    first, last = (F.ceil(f("ay", "by") / g - MIDDLE_Y) for f in (F.least, F.greatest))
    lines = edges.where(last > first).withColumn("cell_y", F.explode(F.sequence(first, last - 1)))
    at = F.col("ax") + ((F.col("cell_y") + MIDDLE_Y) * g - F.col("ay")) / F.nullif(F.col("by") - F.col("ay"), F.lit(0.0)) * (F.col("bx") - F.col("ax"))
    crossings = lines.groupBy("shape", "cell_y").agg(F.array_sort(F.collect_list(at)).alias("_at"))
    pairs = F.transform(F.expr("sequence(0, cast(size(_at) div 2 as int) - 1)"), lambda i: F.struct(F.get("_at", 2 * i).alias("a"), F.get("_at", 2 * i + 1).alias("b")))
    spans = crossings.select("shape", "cell_y", F.explode(pairs).alias("_span")).withColumns({"_from": F.ceil(F.col("_span.a") / g - MIDDLE_X), "_to": F.ceil(F.col("_span.b") / g - MIDDLE_X) - 1})
    middles = spans.where("_from <= _to").select("shape", F.explode(F.sequence("_from", "_to")).alias("cell_x"), "cell_y")

    cells = touched.unionByName(middles.withColumn("edge", F.lit(None).cast(touched.schema["edge"].dataType)))
    grouped = cells.groupBy("shape", "cell_x", "cell_y").agg(F.bool_or(F.col("edge").isNull()).alias("inside"), F.collect_list("edge").alias("edges"))
    middle = [((F.col("cell_x") + MIDDLE_X) * g).alias("x"), ((F.col("cell_y") + MIDDLE_Y) * g).alias("y")]
    return grouped.join(own.select("shape", "_payload"), "shape").select("shape", "cell_x", "cell_y", "_payload.*", *middle, "inside", "edges")


def containment_index(
    shapes: DataFrame,
    rings: str,
    payload: list[str],
    cell_size: float,
) -> DataFrame:
    """Index of closed polygon ``rings`` for containment tests of points.

    Returns one row per occupied cell: ``cell_x``, ``cell_y`` and ``cands``, an array of structs
    holding the ``payload`` columns and what ``cell_cover`` says of the cell.
    """
    named = shapes.select(F.struct(*[gcol(c) for c in payload], F.lit(0).alias("_none")).alias("_of"), gcol(rings).alias("_rings"))
    cover = cell_cover(named, "_rings", ["_of"], cell_size)
    cand = F.struct(*[F.col("_of")[c].alias(c) for c in payload], "x", "y", "inside", "edges")
    return materialize(cover.groupBy("cell_x", "cell_y").agg(F.collect_list(cand).alias("cands")))


# What rounding may add to the distance of a bounding box.
ROUNDING = 1e-6


def materialize(index: DataFrame) -> DataFrame:
    """Write the index once to the session's checkpoint folder and read it from there.

    Preparing polygons (closing, winding, projecting, cutting into cells) is
    array work that should run once, not once per use; the checkpoint also
    cuts the lineage, so a lost executor re-reads the index instead of
    rebuilding it, and the size check before a broadcast reads stored rows.
    """
    from geoweave.session import work_dir

    work_dir(index.sparkSession)
    return index.checkpoint(eager=True)


def proximity_index(
    shapes: DataFrame,
    rings: str,
    payload: list[str],
    cell_size: float,
    distance: float,
) -> DataFrame:
    """Index for ``nearest_within`` lookups: every cell the bounding box, padded by ``distance``, touches.

    Candidates keep all their edges, since the nearest edge may lie in any direction. Shapes with
    the same outline, such as the lots of flats in one building, are one candidate, with the
    smallest payload.
    """
    g = float(cell_size)
    d = float(distance)
    base = shapes.select(
        F.struct(*[gcol(c) for c in payload]).alias("of"),
        polygon_edges(gcol(rings)).alias("edges"),
        rings_bbox(gcol(rings)).alias("box"),
    ).where(F.size("edges") > 0)
    cells = base.groupBy("edges").agg(F.min("of").alias("of"), F.min("box").alias("box"))
    for cell, low, high in (("cell_x", "box.xmin", "box.xmax"), ("cell_y", "box.ymin", "box.ymax")):
        cells = cells.withColumn(cell, F.explode(F.sequence(F.floor((F.col(low) - d) / g), F.floor((F.col(high) + d) / g))))
    return materialize(cells.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct("of", "box", "edges")).alias("cands")))


def with_cell(points: DataFrame, point: Column, cell_size: float) -> DataFrame:
    g = float(cell_size)
    return points.withColumn("_cx", F.floor(point["x"] / g)).withColumn(
        "_cy", F.floor(point["y"] / g)
    )


def join_cells(points: DataFrame, index: DataFrame, how: str = "left") -> DataFrame:
    """Attach each point's cell row (``cands``); the index is broadcast when small."""
    idx = broadcast_index_if_small(index)
    joined = points.join(
        idx,
        (points["_cx"] == idx["cell_x"]) & (points["_cy"] == idx["cell_y"]),
        how,
    )
    return joined.drop("cell_x", "cell_y")


def containing(cands: Column, px: Column, py: Column) -> Column:
    """Candidates whose polygon contains (px, py), edges included."""
    return F.filter(
        F.coalesce(cands, F.array()),
        lambda c: (c["inside"] != crosses_between(c["edges"], px, py, c["x"], c["y"])) | on_an_edge(c["edges"], px, py),
    )


def nearest_within(cands: Column, px: Column, py: Column, distance: float) -> Column:
    """(dist, of) of the nearest candidate, null if it is more than ``distance`` away; ties go to the smallest payload.

    Edges are only looked at where the bounding box is no farther than the nearest shape so far.
    """

    def beside(low: Column, high: Column, at: Column) -> Column:
        return F.greatest(F.lit(0.0), low - at, at - high)

    def nearer(best: Column, c: Column) -> Column:
        box = c["box"]
        apart = F.hypot(beside(box["xmin"], box["xmax"], px), beside(box["ymin"], box["ymax"], py))
        found = F.struct(edges_distance(c["edges"], px, py).alias("dist"), c["of"].alias("of"))
        return F.least(best, F.when(apart <= F.least(best["dist"], F.lit(float(distance))) + ROUNDING, found))

    nothing = F.struct(F.lit(float("inf")).alias("dist"), F.get(cands, 0)["of"].alias("of"))
    best = F.aggregate(cands, nothing, nearer)
    return F.get(F.filter(F.array(best), lambda b: b["dist"] <= distance), 0)
