"""Small jobs that show the plain layer operations on the given tables.

Each reads a table as a layer and applies one operation the spatial jobs
are built from: counting features, counting per key, keeping columns,
filtering by SQL text, previewing, and turning coordinates into a point
and back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import GEOMETRY_NAME, gcol
from geoweave.plans.common import boroughs_layer, tree_layer
from geoweave.plans.icebergs import iceberg_layer
from geoweave.plans.storms import add_geometry_from_xy
from geoweave.session import table_path
from geoweave.sources.layers import flatten_point, read_external_source


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of features of the tree layer, as one distributed aggregate."""
    return tree_layer(spark, data_dir, []).agg(F.count(F.lit(1)).alias("features"))


COUNT_FEATURES_SQL = "SELECT count(*) AS features FROM tree_census"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree records per status as stored; null is a group of its own."""
    return tree_layer(spark, data_dir, ["status"]).groupBy("status").count()


GROUP_COUNT_SQL = "SELECT status, count(*) AS count FROM tree_census GROUP BY status"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two attributes and the point of the iceberg layer; the scan reads only those."""
    lyr = iceberg_layer(spark, data_dir, ["SIGHTING_DATE", "ICEBERG_NUMBER"])
    return lyr.select("SIGHTING_DATE", "ICEBERG_NUMBER", gcol(GEOMETRY_NAME).alias("geometry"))


SELECT_COLUMNS_SQL = "SELECT SIGHTING_DATE, ICEBERG_NUMBER, geometry FROM iceberg_sightings"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borough polygon picked by an SQL-text equality filter."""
    lyr = boroughs_layer(spark, data_dir).filter("boro_name = 'Manhattan'")
    return lyr.select("boro_code", "boro_name", F.size(gcol(GEOMETRY_NAME)).alias("rings"))


FILTER_EQUALS_SQL = (
    "SELECT boro_code, boro_name, CAST(len(rings) AS INTEGER) AS rings FROM boroughs WHERE boro_name = 'Manhattan'"
)


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree records whose status is not 'Alive'; an SQL inequality also drops null status."""
    lyr = tree_layer(spark, data_dir, ["tree_id", "recorded_at", "status"]).filter("status != 'Alive'")
    return lyr.select("tree_id", "recorded_at", "status")


FILTER_NOT_EQUALS_SQL = "SELECT tree_id, recorded_at, status FROM tree_census WHERE status <> 'Alive'"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sightings with the smallest ids: a bounded top-k, not a full sort."""
    lyr = iceberg_layer(spark, data_dir, ["sighting_id", "SIGHTING_DATE", "ICEBERG_NUMBER"])
    return lyr.orderBy("sighting_id").limit(5).select(
        "sighting_id", "SIGHTING_DATE", "ICEBERG_NUMBER", gcol(GEOMETRY_NAME).alias("geometry")
    )


PREVIEW_ROWS_SQL = (
    "SELECT sighting_id, SIGHTING_DATE, ICEBERG_NUMBER, geometry FROM iceberg_sightings "
    "ORDER BY sighting_id LIMIT 5"
)


def geometry_from_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm documents read through a connector, text coordinates packed into a tagged point."""
    docs = read_external_source(spark, table_path(data_dir, "storm_obs"), "parquet")
    lyr = add_geometry_from_xy(docs, GEOMETRY_NAME, "longitude", "latitude")
    return lyr.select("doc_id", "storm_id", gcol(GEOMETRY_NAME).alias("geometry"))


def geometry_to_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The iceberg point layer with the point flattened back into two double columns."""
    flat = flatten_point(iceberg_layer(spark, data_dir, ["sighting_id"]))
    return flat.select("sighting_id", "longitude", "latitude")


GEOMETRY_TO_XY_SQL = (
    "SELECT sighting_id, geometry.x AS longitude, geometry.y AS latitude FROM iceberg_sightings"
)
