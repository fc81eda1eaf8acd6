"""Storage along a Hilbert curve: rows that are near on the map lie in the same few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import valid_lonlat
from geoweave.operators.quadtree import cell_index
from geoweave.sources.layers import write_layer

DEPTH = 24
ROWS_PER_FILE = 1_000_000


def curve_position(col: Column, row: Column, depth: int) -> Column:
    """Position, from 0, of a cell on the Hilbert curve over ``2**depth`` columns and rows.

    The curve starts in the south-west and ends in the south-east corner.
    """

    def enter(at: Column, _: Column) -> Column:
        """From a square to the quarter that holds the cell, turned so that its own curve runs the same way."""
        half = at["half"]
        east, north = at["x"] >= half, at["y"] >= half
        x, y = F.when(east, at["x"] - half).otherwise(at["x"]), F.when(north, at["y"] - half).otherwise(at["y"])
        quarter = F.when(east, F.when(north, 2).otherwise(3)).otherwise(F.when(north, 1).otherwise(0))
        turned_x = F.when(north, x).when(east, half - 1 - y).otherwise(y)
        turned_y = F.when(north, y).when(east, half - 1 - x).otherwise(x)
        return F.struct(turned_x.alias("x"), turned_y.alias("y"), F.shiftright(half, 1).alias("half"), (at["key"] * 4 + quarter).alias("key"))

    start = F.struct(col.cast("long").alias("x"), row.cast("long").alias("y"), F.lit(2 ** (depth - 1)).cast("long").alias("half"), F.lit(0).cast("long").alias("key"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), start, enter, lambda at: at["key"])


def write_along_curve(rows: DataFrame, lon: str, lat: str, path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write all columns of ``rows`` and ``curve_key`` to a new layer at ``path``, in order of the curve; fail if it exists.

    ``curve_key`` is null without valid degrees; such rows come first. The keys of two files share at most
    one value. Rows of one key may fill many files, so a crowded place burdens no single task.
    """
    cell = curve_position(cell_index(F.col(lon), -180.0, 360.0, DEPTH), cell_index(F.col(lat), -90.0, 180.0, DEPTH), DEPTH)
    keyed = rows.withColumns({"curve_key": F.when(valid_lonlat(F.col(lon), F.col(lat)), cell), "_row": F.monotonically_increasing_id()})
    files = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(files, "curve_key", "_row").sortWithinPartitions("curve_key", "_row").drop("_row")
    return write_layer(ordered, path, options={"maxRecordsPerFile": rows_per_file})


def read_window(spark: SparkSession, path: str, lon: str, lat: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """Rows of a stored layer within a window in degrees, borders included.

    The comparison reaches the Parquet reader, which skips files whose own range of degrees lies outside.
    """
    return spark.read.parquet(path).where(F.col(lon).between(west, east) & F.col(lat).between(south, north))
