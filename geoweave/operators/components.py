"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import discard, save


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each node hands its
    larger neighbours, then its smaller ones, to the smallest it knows, until all edges point at
    the smallest node of their component. That takes a number of rounds that grows with the
    logarithm of the longest path. Each round is one table in the shared work folder, and the
    round before it is deleted.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).filter("u != v").distinct()
    now, path = save(pairs, "components")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).filter("u != v").distinct()
        new, new_path = save(small, "components")
        discard(spark, path)
        new_state = _state(new)
        if new_state == state:
            roots = new.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return new.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        now, path, state = new, new_path, new_state


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
