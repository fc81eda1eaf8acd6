"""Tool arguments are checked before any job runs."""

import pytest
from pyspark.sql import functions as F

from geoweave.functions.geometry import POINT, tag_geometry
from geoweave.functions.units import length_in_metres
from geoweave.operators.bins import aggregate_points, calculate_density
from geoweave.operators.project import project
from geoweave.sources.layers import attach_point


def _points(spark, rows=((1.0, 2.0),)):
    return attach_point(spark.createDataFrame(list(rows), "x double, y double"), "x", "y", wkid=2263)


def test_units_ignore_case():
    assert length_in_metres(1, "miles") == length_in_metres(1, "Miles") == 1609.344
    with pytest.raises(ValueError):
        length_in_metres(1, "furlongs")


def test_geometry_tag_is_required_and_unique(spark):
    plain = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    with pytest.raises(ValueError):
        project(plain, 2263)
    two = _points(spark).withColumn("other", tag_geometry(F.struct(F.lit(1.0).alias("x"), F.lit(2.0).alias("y")), "other", POINT))
    with pytest.raises(ValueError):
        aggregate_points(two, bin_size=1, bin_size_unit="miles")


def test_density_arguments(spark):
    pts = _points(spark)
    with pytest.raises(ValueError):
        calculate_density(pts, bin_size=1, bin_size_unit="miles", radius=0.5, radius_unit="miles")
    with pytest.raises(ValueError):
        calculate_density(pts, weight="Uniform")
    with pytest.raises(ValueError):
        aggregate_points(pts, bin_type="Square")
    empty = _points(spark).where("false")
    assert calculate_density(empty).count() == 0
    # One point at a bin centre gives the kernel's peak, 3 / (pi R^2), at that bin.
    centre = _points(spark, rows=((0.0, 0.0),))
    row = calculate_density(centre).where("bin_q = 0 AND bin_r = 0").first()
    assert row["density"] == pytest.approx(3 / (3.141592653589793 * 0.5**2))
