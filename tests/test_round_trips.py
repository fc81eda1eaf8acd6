"""Clipping many masks, tables of several part files and exact CSV files, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.geometry import tag_geometry
from geoweave.sources.layers import attach_point, read_file_share, write_file_share
from geoweave.streaming.jobs import tree_census_stream_current, tree_census_stream_ingest


def square(x, y, size=1.0):
    return [[{"x": float(a), "y": float(b)} for a, b in ((x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y))]]


def layer(spark, rows):
    df = spark.createDataFrame(rows, "use string, shape array<array<struct<x:double,y:double>>>")
    return df.select("use", tag_geometry(F.col("shape"), "shape", "polygon", 2263))


def test_streams_read_a_folder_of_parts(spark, sf_dir, tmp_path):
    table = spark.read.parquet(f"{sf_dir}/tree_census.parquet")
    table.repartition(4).write.parquet(str(tmp_path / "tree_census.parquet"))
    spark.read.parquet(f"{sf_dir}/boroughs.parquet").write.parquet(str(tmp_path / "boroughs.parquet"))
    for job in (tree_census_stream_current, tree_census_stream_ingest):
        one, many = (sorted(map(str, job(spark, str(d)).collect())) for d in (sf_dir, tmp_path))
        assert one == many and one


def test_csv_keeps_texts_and_times(spark, tmp_path):
    texts = ["", None, "a\nb\r\nc", 'say "x", y', "\\", "\\N", "\\n", "a\\\\nb", " pad ", "\t"]
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.StringType()), T.StructField("at", T.TimestampNTZType()), *(T.StructField(c, T.DoubleType()) for c in ("longitude", "latitude"))])
    rows = spark.createDataFrame([(i, t, at, 1.5, 2.5) for i, t in enumerate(texts)], schema)
    path = write_file_share(attach_point(rows, "longitude", "latitude"), str(tmp_path / "share"))
    back = read_file_share(spark, path, schema)
    assert [(r.t, r.at) for r in back.orderBy("k").collect()] == [(t, at) for t in texts]
