"""Requests to remove trees, planned as field work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import valid_lonlat
from geoweave.operators.quadtree import quadtree
from geoweave.plans.common import table

REQUESTS_PER_AREA = 100


def removal_request_quadtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work areas of at most 100 removal requests each, small where requests crowd and large elsewhere."""
    located = table(spark, data_dir, "removal_requests").where(valid_lonlat(F.col("longitude"), F.col("latitude")))
    return quadtree(located, "longitude", "latitude", REQUESTS_PER_AREA).withColumnRenamed("points", "requests")
