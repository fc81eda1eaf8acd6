"""Shared loaders: raw tables turned into tagged layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import (
    GEOMETRY_NAME,
    POINT,
    gcol,
    tag_geometry,
    valid_lonlat,
)
from geoweave.functions.projection import STATE_PLANE_NY_LONG_ISLAND, project_point
from geoweave.operators.project import project
from geoweave.session import table_path
from geoweave.sources.layers import attach_polygon, read_layer

STATE_PLANE = STATE_PLANE_NY_LONG_ISLAND
MILE_FT2_TO_SQ_MI = (1200.0 / 3937.0) ** 2 / 1609.344**2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tree_layer(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The tree census as a point layer (``$geometry`` from longitude/latitude).

    ``columns`` limits the attributes read; longitude and latitude are
    always read to build the point.
    """
    cols = None
    if columns is not None:
        cols = [c for c in columns if c not in ("longitude", "latitude")] + ["longitude", "latitude"]
    return read_layer(
        spark, table_path(data_dir, "tree_census"), xy=("longitude", "latitude"), columns=cols
    )


def valid_tree_points(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Tree rows with a usable point, projected to the state plane (2263)."""
    lyr = tree_layer(spark, data_dir, columns).where(gcol(GEOMETRY_NAME).isNotNull())
    return project(lyr, STATE_PLANE)


def boroughs_layer(spark: SparkSession, data_dir: str, wkid: int | None = None) -> DataFrame:
    lyr = read_layer(spark, table_path(data_dir, "boroughs"), rings="rings")
    return project(lyr, wkid) if wkid else lyr


def lots_layer(spark: SparkSession, data_dir: str, columns: list[str], wkid: int | None = None) -> DataFrame:
    """Tax lots with usable rings as a polygon layer (rings closed and oriented)."""
    raw = table(spark, data_dir, "tax_lots").select(*columns, "rings")
    raw = raw.where(F.col("rings").isNotNull() & (F.size("rings") > 0))
    lyr = attach_polygon(raw, "rings")
    return project(lyr, wkid) if wkid else lyr


def state_plane_xy(lon: str = "longitude", lat: str = "latitude"):
    """Projected point of valid degree columns, else null."""
    lo, la = F.col(lon), F.col(lat)
    pt = F.when(valid_lonlat(lo, la), F.struct(lo.alias("x"), la.alias("y")))
    return project_point(pt, 4326, STATE_PLANE)


def point_column(c, name: str = "geometry", wkid: int = 4326):
    return tag_geometry(c, name, POINT, wkid)
