"""Hexagon bins and kernel density surfaces of the tree census.

All of these work in the state plane (WKID 2263, US survey feet) with
quarter-mile hexagons and, for density, a half-mile quartic kernel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import GEOMETRY_NAME, POLYGON, gcol, tag_geometry
from geoweave.functions.projection import GEOGRAPHIC, project_rings
from geoweave.operators.bins import aggregate_points, assign_bins, calculate_density
from geoweave.operators.clip import clip_points, clip_polygons
from geoweave.operators.project import project
from geoweave.plans.common import (
    MILE_FT2_TO_SQ_MI,
    STATE_PLANE,
    boroughs_layer,
    tree_layer,
    valid_tree_points,
)
from geoweave.session import new_path
from geoweave.sources.layers import write_layer

# Bin size and kernel radius of the city tree surfaces.
BIN_MILES = 0.25
RADIUS_MILES = 0.5


def _density(points: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    return calculate_density(
        points,
        weight="Kernel",
        bin_type="Hexagon",
        bin_size=BIN_MILES,
        bin_size_unit="Miles",
        radius=RADIUS_MILES,
        radius_unit="Miles",
        area_units="SquareMiles",
        group_by=group_by,
    )


def manhattan_dead_tree_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of non-living trees inside Manhattan, bins clipped to the borough, saved as a layer.

    Trees are clipped to the borough before the status filter, so trees
    just outside contribute nothing; density values are not rescaled by
    the clip.
    """
    trees = tree_layer(spark, data_dir, ["status"])
    boroughs = boroughs_layer(spark, data_dir)
    trees_sp = project(trees, STATE_PLANE)
    boroughs_sp = project(boroughs, STATE_PLANE)
    manhattan = boroughs_sp.filter("boro_name = 'Manhattan'")
    clipped = clip_points(trees_sp.where(gcol(GEOMETRY_NAME).isNotNull()), manhattan)
    density = _density(clipped.filter("status != 'Alive'"))
    bins = clip_polygons(density, manhattan, area_column="_area_ft2")
    out = bins.select(
        "bin_q",
        "bin_r",
        "density",
        (F.col("_area_ft2") * MILE_FT2_TO_SQ_MI).alias("area_sq_mi"),
        gcol(GEOMETRY_NAME).alias(GEOMETRY_NAME, metadata=bins.schema[GEOMETRY_NAME].metadata),
    )
    path = write_layer(out, new_path(spark, "manhattan_tree_density"))
    back = spark.read.parquet(path)
    return back.select("bin_q", "bin_r", "density", "area_sq_mi", gcol(GEOMETRY_NAME).alias("rings"))


def tree_density_citywide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of all tree records over the whole city, no clipping."""
    pts = valid_tree_points(spark, data_dir, [])
    return _density(pts).select("bin_q", "bin_r", "density")


def tree_density_by_survey_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One density surface per calendar year of survey, to compare years bin by bin."""
    pts = valid_tree_points(spark, data_dir, ["created_at"]).withColumn(
        "year", F.year("created_at")
    )
    return _density(pts, group_by=["year"]).select("year", "bin_q", "bin_r", "density")


def tree_density_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: density of the trees inside it, bins clipped to that borough."""
    from geoweave.operators.clip import locate_points

    pts = valid_tree_points(spark, data_dir, [])
    boroughs = boroughs_layer(spark, data_dir, STATE_PLANE)
    located = locate_points(pts, boroughs, ["boro_code"])
    per_borough = located.select(
        F.explode(F.col("_hits.boro_code")).alias("boro_code"), gcol(GEOMETRY_NAME)
    )
    density = _density(per_borough, group_by=["boro_code"])
    bins = clip_polygons(
        density, boroughs, area_column="_area_ft2", match_on=["boro_code"]
    )
    return bins.select(
        "boro_code",
        "bin_q",
        "bin_r",
        "density",
        (F.col("_area_ft2") * MILE_FT2_TO_SQ_MI).alias("area_sq_mi"),
    )


def tree_bins_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree counts in state-plane hexagons, each outline returned in longitude/latitude."""
    pts = valid_tree_points(spark, data_dir, [])
    bins = aggregate_points(pts, bin_size=BIN_MILES, bin_size_unit="Miles")
    rings = project_rings(gcol(GEOMETRY_NAME), STATE_PLANE, GEOGRAPHIC)
    return bins.select(
        "bin_q", "bin_r", "count", tag_geometry(rings, "rings", POLYGON, GEOGRAPHIC)
    )


def _tree_bins(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    pts = valid_tree_points(spark, data_dir, columns)
    binned, _, _ = assign_bins(pts, BIN_MILES, "Miles")
    return binned


def dead_tree_share_by_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-living records (status non-null and not exactly 'Alive') per hexagon."""
    b = _tree_bins(spark, data_dir, ["status"])
    not_alive = F.col("status").isNotNull() & (F.col("status") != "Alive")
    agg = b.groupBy("bin_q", "bin_r").agg(
        F.count(F.lit(1)).alias("trees"), F.count_if(not_alive).alias("not_alive")
    )
    return agg.withColumn("share", F.col("not_alive") / F.col("trees"))


def species_hex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Living trees per species (exact text, null its own group) in each hexagon."""
    b = _tree_bins(spark, data_dir, ["status", "spc_common"]).where(F.col("status") == "Alive")
    return b.groupBy("bin_q", "bin_r", "spc_common").agg(F.count(F.lit(1)).alias("trees"))


def species_richness_by_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species of living trees per hexagon, with the most common one.

    Two aggregation steps: rows per (bin, species) first, then per bin. Both
    combine partially before their shuffle, so a crowded bin stays cheap.
    Ties for the most common species go to the smallest text.
    """
    b = _tree_bins(spark, data_dir, ["status", "spc_common"]).where(
        (F.col("status") == "Alive") & F.col("spc_common").isNotNull()
    )
    per_species = b.groupBy("bin_q", "bin_r", "spc_common").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("spc_common").alias("name")))
    return per_species.groupBy("bin_q", "bin_r").agg(
        F.sum("n").alias("trees"),
        F.count(F.lit(1)).alias("species"),
        top["name"].alias("top_species"),
    )


def approx_density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the citywide density surface, for map class breaks."""
    probs = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    surface = tree_density_citywide(spark, data_dir)
    q = surface.agg(
        F.count(F.lit(1)).alias("bins"),
        F.percentile_approx("density", probs, 10000).alias("qs"),
    )
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("qs").alias("density")
            )
        ),
        "bins",
    ).select("p", "bins", "density")


def tree_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord Gi* z-scores of tree counts on quarter-mile hexagons.

    A bin's neighbourhood is itself plus its occupied neighbours. Counts are
    spread to the six neighbours with an explode and summed back with an
    equi-join on the bin key; the three global figures (n, mean, S) are one
    small aggregate.
    """
    b = _tree_bins(spark, data_dir, [])
    counts = b.groupBy("bin_q", "bin_r").agg(F.count(F.lit(1)).alias("trees")).persist()
    stats = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("trees").alias("mean"),
        F.avg(F.col("trees") * F.col("trees")).alias("mean_sq"),
    ).first()
    n, mean = float(stats["n"]), float(stats["mean"])
    s = (max(float(stats["mean_sq"]) - mean * mean, 0.0)) ** 0.5
    offsets = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    spread = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq, dr in offsets])
        ).alias("o"),
        "bin_q",
        "bin_r",
        "trees",
    ).select(
        (F.col("bin_q") + F.col("o.dq")).alias("tq"),
        (F.col("bin_r") + F.col("o.dr")).alias("tr"),
        F.col("trees").alias("x"),
    )
    sums = spread.groupBy("tq", "tr").agg(F.count(F.lit(1)).alias("w"), F.sum("x").alias("t"))
    joined = counts.join(
        sums, (counts["bin_q"] == sums["tq"]) & (counts["bin_r"] == sums["tr"]), "inner"
    )
    w, t = F.col("w").cast("double"), F.col("t").cast("double")
    denom = F.lit(s) * F.sqrt((F.lit(n) * w - w * w) / F.lit(n - 1)) if n > 1 else F.lit(None)
    gi = F.when(denom > 0, (t - F.lit(mean) * w) / denom)
    return joined.select("bin_q", "bin_r", "trees", gi.cast("double").alias("gi_z"))
