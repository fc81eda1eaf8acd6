"""Where tree species stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import GEOMETRY_NAME, POLYGON, gcol, tag_geometry, valid_lonlat
from geoweave.operators.clip import clip_points
from geoweave.operators.hulls import convex_hulls
from geoweave.operators.project import project
from geoweave.plans.common import MILE_FT2_TO_SQ_MI, STATE_PLANE, boroughs_layer, table
from geoweave.session import new_path, save
from geoweave.sources.layers import attach_point, write_layer


def species_range_hulls(spark: SparkSession, data_dir: str, to: str | None = None) -> DataFrame:
    """How far each tree species has spread over the city: the convex hull of its trees, dead ones too.

    Trees outside every borough are misplaced and don't count. The outlines are written as a polygon layer
    at ``to`` (by default a fresh place in the work folder), which must not exist yet.
    """
    rows = table(spark, data_dir, "tree_census").select("spc_common", "longitude", "latitude")
    places = rows.where(F.col("spc_common").isNotNull() & valid_lonlat(F.col("longitude"), F.col("latitude"))).distinct()
    at = gcol(GEOMETRY_NAME)
    inside = clip_points(project(attach_point(places, "longitude", "latitude"), STATE_PLANE), boroughs_layer(spark, data_dir))
    located, _ = save(inside.select("spc_common", at["x"].alias("x"), at["y"].alias("y")), "species-places")
    hulls = convex_hulls(located, "spc_common", "x", "y").join(located.groupBy("spc_common").agg(F.count("*").alias("places")), "spc_common")
    wide = F.col("places") > 2
    area = F.when(wide, F.col("area") * MILE_FT2_TO_SQ_MI).otherwise(0.0)
    layer = hulls.select("spc_common", "places", area.alias("area_sq_mi"), tag_geometry(F.when(wide, F.array("ring")), "rings", POLYGON, STATE_PLANE))
    return spark.read.parquet(write_layer(layer, to or new_path(spark, "species_ranges")))
