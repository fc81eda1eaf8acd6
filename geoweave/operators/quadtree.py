"""Divide the globe into cells that hold few points each: small where points crowd, large elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import save

DEEPEST = 40
AT_ONCE = 8  # levels counted in one pass


def cell_index(value: Column, low: float, span: float, depth: int) -> Column:
    """The position of a coordinate among ``2**depth`` equal steps; one on a border belongs to the higher step."""
    count = 2**depth
    near = F.least(F.floor((value - low) / span * count), F.lit(count - 1))
    # Adding the offset may round a value onto a border; the borders themselves are exact.
    return F.when(value < low + near * (span / count), near - 1).when((near < count - 1) & (value >= low + (near + 1) * (span / count)), near + 1).otherwise(near)


def quadtree(points: DataFrame, lon: str, lat: str, most: int) -> DataFrame:
    """(level, col, row, points, west, south, east, north) of each cell that holds points and is not split.

    The cell of level 0 is the globe in degrees. A cell with more than ``most`` points is split into four,
    unless they all lie at one place or it is of level 40. ``lon`` and ``lat`` must be valid degrees.
    """
    places = points.groupBy(F.col(lon).alias("lon"), F.col(lat).alias("lat")).agg(F.count("*").alias("n"))
    open_, _ = save(places.select(cell_index(F.col("lon"), -180.0, 360.0, DEEPEST).alias("x"), cell_index(F.col("lat"), -90.0, 180.0, DEEPEST).alias("y"), "n"), "quadtree-places")
    found = []
    for base in range(0, DEEPEST + 1, AT_ONCE):
        last = min(base + AT_ONCE - 1, DEEPEST)
        levels = open_.withColumn("level", F.explode(F.sequence(F.lit(base), F.lit(last))))
        at = [F.expr(f"shiftright({c}, {DEEPEST} - level)").alias(name) for c, name in (("x", "col"), ("y", "row"))]
        counted = levels.select("level", *at, "n").groupBy("level", "col", "row").agg(F.sum("n").alias("points"), F.count("*").alias("places"))
        cells, _ = save(counted.withColumn("split", (F.col("points") > most) & (F.col("places") > 1) & (F.col("level") < DEEPEST)), "quadtree-cells")
        above = cells.where("split").select((F.col("level") + 1).alias("level"), F.col("col").alias("c"), F.col("row").alias("r"))
        whole = cells.where("not split")
        inner = whole.withColumns({"c": F.shiftright("col", 1), "r": F.shiftright("row", 1)}).join(above, ["level", "c", "r"], "left_semi")
        found += [whole.where(F.col("level") == base).select("level", "col", "row", "points"), inner.select("level", "col", "row", "points")]
        deeper = cells.where(F.col("split") & (F.col("level") == last)).select(F.col("col").alias("c"), F.col("row").alias("r"))
        if deeper.isEmpty():
            break
        open_ = open_.withColumns({"c": F.shiftright("x", DEEPEST - last), "r": F.shiftright("y", DEEPEST - last)}).join(deeper, ["c", "r"], "left_semi").select("x", "y", "n")
    side = F.pow(F.lit(2.0), -F.col("level"))
    bounds = {"west": F.col("col") * side * 360 - 180, "south": F.col("row") * side * 180 - 90, "east": (F.col("col") + 1) * side * 360 - 180, "north": (F.col("row") + 1) * side * 180 - 90}
    return reduce(DataFrame.unionByName, found).withColumns(bounds)
