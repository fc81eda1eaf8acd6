"""Storage along a curve: the curve drawn quarter by quarter, and files that a map window can skip."""

import glob
import math

import pyarrow.parquet as pq
import pytest

from geoweave.operators.hilbert import curve_position, read_window, write_along_curve
from geoweave.plans.common import table


def draw(order):
    """Cells of the curve in turn, built from four copies of the curve of half the size."""
    if order == 0:
        return [(0, 0)]
    part, half = draw(order - 1), 2 ** (order - 1)
    return (
        [(y, x) for x, y in part]
        + [(x, y + half) for x, y in part]
        + [(x + half, y + half) for x, y in part]
        + [(2 * half - 1 - y, half - 1 - x) for x, y in part]
    )


def test_positions_follow_the_drawn_curve(spark):
    cells = spark.createDataFrame(list(enumerate(draw(5))), "at long, cell struct<x:long,y:long>")
    assert cells.where(curve_position(cells.cell.x, cells.cell.y, 5) != cells["at"]).isEmpty()


def test_window_lies_in_few_files(spark, sf01_dir, tmp_path):
    census = table(spark, sf01_dir, "tree_census").where("longitude between -74.3 and -73.6 and latitude between 40.4 and 41")
    to = write_along_curve(census, "longitude", "latitude", str(tmp_path / "layer"), rows_per_file=100)
    window = (-73.99, 40.70, -73.97, 40.72)
    found = read_window(spark, to, "longitude", "latitude", *window)
    west, south, east, north = window
    assert found.count() == census.where(f"longitude between {west} and {east} and latitude between {south} and {north}").count() > 0
    files = glob.glob(f"{to}/*.parquet")

    def meets(path):
        meta = pq.ParquetFile(path).metadata.row_group(0)
        stats = {meta.column(i).path_in_schema: meta.column(i).statistics for i in range(meta.num_columns)}
        return stats["longitude"].min <= east and stats["longitude"].max >= west and stats["latitude"].min <= north and stats["latitude"].max >= south

    assert len(files) > 50 and sum(map(meets, files)) < len(files) / 5
    assert "PushedFilters: [IsNotNull(longitude), IsNotNull(latitude), GreaterThanOrEqual(longitude" in found._jdf.queryExecution().toString()
