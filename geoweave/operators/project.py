"""Reproject a whole layer: a narrow projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoweave.functions.geometry import (
    POINT,
    POLYGON,
    POLYLINE,
    gcol,
    geometry_field,
    tag_geometry,
)
from pyspark.sql import functions as F

from geoweave.functions.projection import (
    check_wkid,
    finite,
    project_rings,
    with_projected_xy,
)


def project(input_features: DataFrame, output_coord_system: int) -> DataFrame:
    """Same rows and columns, geometry converted to ``output_coord_system`` and re-tagged.

    Projecting to the current system is a no-op. Points whose result is
    not finite become null.
    """
    target = check_wkid(output_coord_system)
    name, kind, source = geometry_field(input_features)
    if source == target:
        return input_features
    g = gcol(name)
    if kind == POINT:
        return _project_points(input_features, name, source, target)
    if kind in (POLYGON, POLYLINE):
        new = project_rings(g, source, target)
    else:
        raise ValueError(f"cannot project geometry type {kind}")
    return input_features.select(
        *[tag_geometry(new, name, kind, target) if c == name else gcol(c) for c in input_features.columns]
    )


def _project_points(df: DataFrame, name: str, source: int, target: int) -> DataFrame:
    """Point projection staged over helper columns, so each term is computed once per row."""
    g = gcol(name)
    staged = df.withColumn("_src_x", g["x"]).withColumn("_src_y", g["y"])
    staged = with_projected_xy(staged, "_src_x", "_src_y", source, target, "_dst_x", "_dst_y")
    px, py = F.col("_dst_x"), F.col("_dst_y")
    new = F.when(g.isNotNull() & finite(px) & finite(py), F.struct(px.alias("x"), py.alias("y")))
    fenced = fence(staged, new, "_projected")
    return fenced.select(
        *[
            tag_geometry(F.col("_projected"), name, POINT, target) if c == name else gcol(c)
            for c in df.columns
        ]
    )


def fence(df: DataFrame, value, name: str) -> DataFrame:
    """Add ``value`` as column ``name`` through a one-row ``inline`` generator.

    Catalyst pushes a filter below a projection by substituting the
    projected expression into it. For a staged projection that inlines the
    whole formula, once per reference, into the scan-side filter. A filter
    on a generator's output cannot move below the generator, so a later
    filter on the projected value is evaluated on the stored column; filters
    on the other columns still reach the scan. Likewise a projection of
    the value is not copied into every later expression that uses it.
    """
    return df.select(*[gcol(c) for c in df.columns], F.inline(F.array(F.struct(value.alias(name)))))
