"""Layers at rest: read with geometry and time attached, write with the tag kept.

A layer is an ordinary DataFrame. Parquet keeps the geometry tag in the file
schema, so a written layer reads back tagged. Text formats cannot hold a
struct or its tag: CSV and JSON writers flatten a point into two columns and
the matching readers rebuild and re-tag it from an explicit schema.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.geometry import (
    GEOMETRY_NAME,
    POINT,
    POLYGON,
    TIME_NAME,
    gcol,
    geometry_field,
    geometry_metadata,
    lonlat_point,
    tag_geometry,
    tag_time,
    with_oriented_rings,
)
from geoweave.functions.projection import GEOGRAPHIC

log = logging.getLogger("geoweave")

_TEXT_FORMATS = ("csv", "json", "text")

# CSV settings that keep values exact: null apart from the empty text, quotes doubled inside quoted
# values, no trimming, and six digits of a second. Line breaks are escaped, so files can be split.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The escape comes first when writing and last when reading.
_ESCAPES = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")]


def _escape_text(df: DataFrame) -> DataFrame:
    """Write backslash, line feed, carriage return and NUL of every text column as a backslash and a letter."""
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            text = F.col(f"`{f.name}`")
            for raw, escaped in _ESCAPES:
                text = F.replace(text, F.lit(raw), F.lit(escaped))
            df = df.withColumn(f.name, text)
    return df


def _unescape_text(df: DataFrame) -> DataFrame:
    """Undo ``_escape_text``."""
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts = F.split(F.col(f"`{f.name}`"), r"\\\\", -1)  # between escaped backslashes

            def plain(part: Column) -> Column:
                for raw, escaped in _ESCAPES[1:]:
                    part = F.replace(part, F.lit(escaped), F.lit(raw))
                return part

            df = df.withColumn(f.name, F.array_join(F.transform(parts, plain), "\\"))
    return df


def attach_point(
    df: DataFrame,
    x: str,
    y: str,
    name: str = GEOMETRY_NAME,
    wkid: int = GEOGRAPHIC,
) -> DataFrame:
    """Replace columns ``x`` and ``y`` by a tagged point at the position of ``x``.

    The point is null (not a struct of nulls) unless both values are finite
    and, in WKID 4326, within +-180 / +-90.
    """
    if x not in df.columns or y not in df.columns:
        raise ValueError(f"columns {x!r} and {y!r} are required")
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    pt = lonlat_point(xc, yc) if wkid == GEOGRAPHIC else F.when(
        xc.isNotNull() & yc.isNotNull() & ~F.isnan(xc) & ~F.isnan(yc),
        F.struct(xc.alias("x"), yc.alias("y")),
    )
    cols: list[Column] = []
    for c in df.columns:
        if c == x:
            cols.append(tag_geometry(pt, name, POINT, wkid))
        elif c != y and c != name:
            cols.append(gcol(c))
    return df.select(*cols)


def attach_polygon(
    df: DataFrame, rings: str, name: str = GEOMETRY_NAME, wkid: int = GEOGRAPHIC
) -> DataFrame:
    """Turn a rings column into a tagged polygon with closed, consistently wound rings."""
    staged = with_oriented_rings(df, rings, "_shape")
    cols = [
        tag_geometry(F.col("_shape"), name, POLYGON, wkid) if c == rings else gcol(c)
        for c in df.columns
        if c != name or c == rings
    ]
    return staged.select(*cols)


def attach_time(df: DataFrame, column: str | Column, fmt: str | None = None) -> DataFrame:
    """Append ``$time`` from a timestamp column or text parsed with ``fmt``."""
    c = F.col(column) if isinstance(column, str) else column
    if fmt is not None:
        c = F.try_to_timestamp(c, F.lit(fmt))
    return df.withColumn(TIME_NAME, c).select(
        *[gcol(n) for n in df.columns if n != TIME_NAME], tag_time(F.col(f"`{TIME_NAME}`"))
    )


def read_layer(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    xy: tuple[str, str] | None = None,
    rings: str | None = None,
    point: str | None = None,
    time: str | Column | None = None,
    time_format: str | None = None,
    wkid: int = GEOGRAPHIC,
    schema: T.StructType | str | None = None,
    options: dict | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Load a layer and attach ``$geometry`` and ``$time``.

    Geometry comes from a stored tag, from two coordinate columns (``xy``),
    from a stored point struct (``point``) or from a rings column (``rings``).
    ``columns`` restricts the read to the attributes needed, so the scan
    reads only those.
    """
    reader = spark.read.format(format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if columns is not None:
        df = df.select(*[gcol(c) for c in columns])
    given = sum(v is not None for v in (xy, rings, point))
    if given > 1:
        raise ValueError("give at most one of xy, rings and point")
    if xy is not None:
        df = attach_point(df, xy[0], xy[1], wkid=wkid)
    elif rings is not None:
        df = attach_polygon(df, rings, wkid=wkid)
    elif point is not None:
        meta = geometry_metadata(POINT, wkid)
        df = df.select(
            *[
                gcol(c).alias(GEOMETRY_NAME, metadata=meta) if c == point else gcol(c)
                for c in df.columns
            ]
        )
    if time is not None:
        df = attach_time(df, time, time_format)
    return df


def read_external_source(
    spark: SparkSession, resource: str, format: str, options: dict | None = None
) -> DataFrame:
    """Load a dataset through any Spark connector, passing its options through untouched.

    Node, port and login options of a search-index or database connector
    go in ``options``; the connector jar must be on the classpath.
    """
    return spark.read.format(format).options(**(options or {})).load(resource)


def flatten_point(df: DataFrame, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Replace the tagged point by two double columns ``x`` and ``y`` at its position."""
    name, kind, _ = geometry_field(df)
    if kind != POINT:
        raise ValueError(f"only point layers can be flattened, got {kind}")
    g = gcol(name)
    cols: list[Column] = []
    for c in df.columns:
        if c == name:
            cols += [g["x"].alias(x), g["y"].alias(y)]
        else:
            cols.append(gcol(c))
    return df.select(*cols)


geometry_to_xy = flatten_point


def write_layer(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Save a layer; by default fail when ``path`` already exists.

    Text formats get the point flattened to ``longitude`` and ``latitude``.
    Output is written in parallel as several part files.
    """
    out = df
    if format in _TEXT_FORMATS:
        tagged = [f for f in df.schema.fields if "geometry" in (f.metadata or {})]
        if tagged:
            out = flatten_point(df)
    w = out.write.format(format).mode(mode).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", format: str = "parquet") -> str:
    """Save a result without geometry; the same fail-if-exists rule applies."""
    df.write.format(format).mode(mode).save(path)
    return path


def write_file_share(df: DataFrame, path: str, format: str = "csv", mode: str = "errorifexists") -> str:
    """Save a layer to a file folder that other jobs read back as tool input.

    CSV is written with a header; commas, quotes, line breaks, backslashes, empty texts, nulls and
    microseconds come back as they were.
    """
    opts = CSV_OPTIONS if format == "csv" else {}
    return write_layer(_escape_text(df) if format == "csv" else df, path, format=format, mode=mode, options=opts)


def read_file_share(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    format: str = "csv",
    xy: tuple[str, str] = ("longitude", "latitude"),
) -> DataFrame:
    """Read a flattened layer back with its declared schema and rebuild the tagged point."""
    opts = CSV_OPTIONS if format == "csv" else {}
    df = spark.read.format(format).options(**opts).schema(schema).load(path)
    return attach_point(_unescape_text(df) if format == "csv" else df, xy[0], xy[1])


def export_json(df: DataFrame, uri: str, mode: str = "errorifexists") -> str:
    """Write a folder of JSON-lines part files to any Hadoop URI, points flattened."""
    out = flatten_point(df) if any("geometry" in (f.metadata or {}) for f in df.schema.fields) else df
    out.write.mode(mode).option("ignoreNullFields", "false").json(uri)
    return uri


def describe_layer(df: DataFrame) -> DataFrame:
    """One row per field: position, field, data_type, role and the feature count.

    The schema is known on the driver; the count is one distributed
    aggregate, and the per-field rows are generated next to it with
    ``inline``, so no data passes through the driver.
    """
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        meta = f.metadata or {}
        role = "geometry" if "geometry" in meta else "time" if "time" in meta else "attribute"
        rows.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("field"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(role).alias("role"),
            )
        )
    counted = df.agg(F.count(F.lit(1)).alias("feature_count"))
    return counted.select(F.inline(F.array(*rows)), "feature_count")
