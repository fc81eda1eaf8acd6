"""Density-based clustering (DBSCAN) of planar points on Spark.

A point is *core* when at least ``min_pts`` points (itself included, with
repeats counted through a weight) lie within ``eps``. Cores within ``eps``
of each other share a cluster, transitively; a non-core point within
``eps`` of a core joins one of those clusters; the rest are noise.

The work is organised on a square grid of side ``eps / sqrt(2)``, so any two
points of one cell are within ``eps`` of each other:

* a cell holding ``min_pts`` or more points makes all its points core
  without comparing any pair, and all cores of one cell are connected;
* only points of the other (sparse) cells count their neighbours, through
  an equi-join with the 25 cells that can hold a point within ``eps``:
  sparse neighbour cells point by point (fewer than ``min_pts`` each),
  crowded ones through sub-cell weights, with points compared only in
  sub-cells that straddle the distance;
* clusters are the connected components of the graph of *cells* (two cells
  are linked when a core of one lies within ``eps`` of a core of the other),
  in a number of rounds that grows with the logarithm of a cluster's length.

Links between cells are decided on a sub-cell grid first; core positions
are compared only where that grid leaves the answer open.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators.components import connected_components
from geoweave.session import save

# Offsets of the cells that can hold a point within eps of a point of cell (0, 0).
NEAR_CELLS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
# Half of them (the other half is the same link seen from the other side).
FORWARD_CELLS = [(dx, dy) for dx, dy in NEAR_CELLS if dx > 0 or (dx == 0 and dy > 0)]


def _offsets(pairs):
    return F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy")) for a, b in pairs]))


# Sub-cells per cell side used to decide links between crowded cells.
SUB_CELLS = 4


def _sparse_counts(pts: DataFrame, key: list[str], g: float, e2: float, min_pts: int) -> DataFrame:
    """Neighbour weight within eps of every point of a sparse cell.

    Sparse neighbour cells (fewer than ``min_pts`` points) are compared
    point by point. Crowded neighbour cells are first read as sub-cell
    weights: a sub-cell wholly within eps adds its weight, one wholly
    beyond adds nothing; only points of sub-cells that straddle the
    distance are compared, and only for points not yet known to be core.
    """
    s = g / SUB_CELLS
    sparse = pts.where(~F.col("dense")).select(*key, "x", "y", "cx", "cy", _offsets(NEAR_CELLS).alias("o"))
    sparse = sparse.select(
        *key, "x", "y", (F.col("cx") + F.col("o.dx")).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy")
    )
    cells = pts.select(F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("dense").alias("ndense")).distinct()
    near_cells = sparse.join(cells, ["ncx", "ncy"])

    def within(qx: str, qy: str) -> F.Column:
        return F.pow(F.col("x") - F.col(qx), 2) + F.pow(F.col("y") - F.col(qy), 2) <= e2

    # Sparse neighbour cells: point pairs, at most min_pts - 1 per cell.
    sparse_pts = pts.where(~F.col("dense")).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("x").alias("qx"), F.col("y").alias("qy"),
        F.col("w").alias("qw"),
    )
    from_sparse = near_cells.where(~F.col("ndense")).join(sparse_pts, ["ncx", "ncy"]).where(within("qx", "qy"))
    from_sparse = from_sparse.groupBy(*key).agg(F.sum("qw").alias("n"))

    # Crowded neighbour cells: sub-cell weights, at most SUB_CELLS^2 rows per cell.
    crowded = pts.where(F.col("dense")).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
        F.floor(F.col("x") / s).alias("sx"), F.floor(F.col("y") / s).alias("sy"), "w",
    )
    sub_w = crowded.groupBy("ncx", "ncy", "sx", "sy").agg(F.sum("w").alias("sw"))
    vs = near_cells.where(F.col("ndense")).join(sub_w, ["ncx", "ncy"])
    x0, x1 = F.col("sx") * s, (F.col("sx") + 1) * s
    y0, y1 = F.col("sy") * s, (F.col("sy") + 1) * s
    near_dx = F.greatest(x0 - F.col("x"), F.lit(0.0), F.col("x") - x1)
    near_dy = F.greatest(y0 - F.col("y"), F.lit(0.0), F.col("y") - y1)
    far_dx = F.greatest(F.abs(F.col("x") - x0), F.abs(F.col("x") - x1))
    far_dy = F.greatest(F.abs(F.col("y") - y0), F.abs(F.col("y") - y1))
    classed = vs.select(
        *key, "x", "y", "ncx", "ncy", "sx", "sy", "sw",
        (far_dx * far_dx + far_dy * far_dy <= e2).alias("whole"),
        (near_dx * near_dx + near_dy * near_dy <= e2).alias("touch"),
    ).where("touch")
    whole = classed.where("whole").groupBy(*key).agg(F.sum("sw").alias("n"))
    sure = from_sparse.unionByName(whole).groupBy(*key).agg(F.sum("n").alias("n"))
    partial = classed.where(~F.col("whole")).join(sure.where(F.col("n") >= min_pts), key, "left_anti")
    crowded_pts = pts.where(F.col("dense")).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
        F.floor(F.col("x") / s).alias("sx"), F.floor(F.col("y") / s).alias("sy"),
        F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"),
    )
    from_partial = partial.join(crowded_pts, ["ncx", "ncy", "sx", "sy"]).where(within("qx", "qy"))
    from_partial = from_partial.groupBy(*key).agg(F.sum("qw").alias("n"))
    return sure.unionByName(from_partial).groupBy(*key).agg(F.sum("n").alias("nbrs"))


def _cell_links(cores: DataFrame, g: float, e2: float) -> DataFrame:
    """Pairs of cells (forward direction) holding two cores within eps of each other.

    Sub-cells decide first: two occupied ones whose farthest corners are
    within eps prove a link without looking at points, and two whose nearest
    corners are beyond eps rule one out. A cell has at most SUB_CELLS^2 of
    them, so this step is bounded by the number of cells. Core positions are
    compared only between sub-cells that straddle the distance, in cell
    pairs that no other sub-cells have linked.
    """
    s = g / SUB_CELLS
    cores = cores.withColumns({"sx": F.floor(F.col("x") / s), "sy": F.floor(F.col("y") / s)})
    subs = cores.select("cx", "cy", "sx", "sy").distinct()
    fwd_subs = subs.select("*", _offsets(FORWARD_CELLS).alias("o")).select(
        "cx", "cy", "sx", "sy", (F.col("cx") + F.col("o.dx")).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy")
    )
    other_subs = subs.toDF("ncx", "ncy", "tx", "ty")
    dx, dy = F.abs(F.col("sx") - F.col("tx")), F.abs(F.col("sy") - F.col("ty"))
    farthest = (F.pow(dx + 1, 2) + F.pow(dy + 1, 2)) * s * s
    nearest = (F.pow(F.greatest(dx - 1, F.lit(0)), 2) + F.pow(F.greatest(dy - 1, F.lit(0)), 2)) * s * s
    # The small slack keeps rounding from ruling out a pair at exactly eps.
    pairs = fwd_subs.join(other_subs, ["ncx", "ncy"]).where(nearest <= e2 * (1 + 1e-9)).withColumn("sure", farthest <= e2)
    decided = pairs.where("sure").select("cx", "cy", "ncx", "ncy").distinct()
    straddling = pairs.drop("sure").join(decided, ["cx", "cy", "ncx", "ncy"], "left_anti")
    other_cores = cores.toDF("ncx", "ncy", "qx", "qy", "tx", "ty")
    by_points = (
        straddling.join(cores, ["cx", "cy", "sx", "sy"])
        .join(other_cores, ["ncx", "ncy", "tx", "ty"])
        .where(F.pow(F.col("x") - F.col("qx"), 2) + F.pow(F.col("y") - F.col("qy"), 2) <= e2)
        .select("cx", "cy", "ncx", "ncy")
        .distinct()
    )
    return decided.unionByName(by_points)


def dbscan(points: DataFrame, key: list[str], eps: float, min_pts: int) -> DataFrame:
    """Cluster ``points`` (columns ``key``, ``x``, ``y``, ``w``; one row per distinct key).

    Returns the key columns with ``cluster_id`` (null for noise; equal for
    points of one cluster) and ``is_core``.
    """
    g = eps / math.sqrt(2.0)
    e2 = eps * eps
    pts = points.select(
        *key, "x", "y", "w", F.floor(F.col("x") / g).alias("cx"), F.floor(F.col("y") / g).alias("cy")
    )
    pts, _ = save(pts, "dbscan_points")
    cell_w, _ = save(pts.groupBy("cx", "cy").agg(F.sum("w").alias("cw")), "dbscan_cells")
    pts = pts.join(cell_w, ["cx", "cy"]).withColumn("dense", F.col("cw") >= min_pts)

    # Neighbour counts for points of sparse cells only.
    counts = _sparse_counts(pts, key, g, e2, min_pts)
    flagged = pts.join(counts, key, "left").withColumn(
        "is_core", F.col("dense") | (F.coalesce(F.col("nbrs"), F.lit(0)) >= min_pts)
    )
    flagged, _ = save(flagged.drop("nbrs", "cw"), "dbscan_flagged")

    # Links between cells whose cores lie within eps of each other.
    cores = flagged.where("is_core").select("cx", "cy", "x", "y").distinct()
    links = _cell_links(cores, g, e2)
    cell_id = F.col("cx") * F.lit(1 << 31) + F.col("cy")
    edges = links.select(cell_id.alias("a"), (F.col("ncx") * F.lit(1 << 31) + F.col("ncy")).alias("b"))
    linked = connected_components(edges, "a", "b")
    alone = cores.select(cell_id.alias("node")).distinct().join(linked, "node", "left")
    labels, _ = save(alone.select("node", F.coalesce("component", "node").alias("label")), "dbscan_labels")

    # Core points take their cell's label; border points the smallest label of a near core.
    labelled_cores = flagged.where("is_core").withColumn("node", cell_id).join(labels, "node").select(
        *key, F.col("label").alias("cluster_id"), F.lit(True).alias("is_core")
    )
    border = flagged.where(~F.col("is_core")).select(*key, "x", "y", "cx", "cy", _offsets(NEAR_CELLS).alias("o"))
    border = border.select(
        *key, "x", "y", (F.col("cx") + F.col("o.dx")).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy")
    )
    core_pos = cores.select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("x").alias("qx"), F.col("y").alias("qy"),
        (F.col("cx") * F.lit(1 << 31) + F.col("cy")).alias("node"),
    ).join(labels, "node")
    reached = border.join(core_pos, ["ncx", "ncy"]).where(
        F.pow(F.col("x") - F.col("qx"), 2) + F.pow(F.col("y") - F.col("qy"), 2) <= e2
    ).groupBy(*key).agg(F.min("label").alias("cluster_id"))
    non_core = flagged.where(~F.col("is_core")).select(*key).join(reached, key, "left").select(
        *key, "cluster_id", F.lit(False).alias("is_core")
    )
    return labelled_cores.unionByName(non_core)
