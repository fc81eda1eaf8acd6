"""Current versions, upserts and consecutive-version changes of keyed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str], count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    Written as a ``max`` over a struct that leads with the order columns,
    so partial aggregation combines rows before the shuffle and a key with
    very many versions costs no more than any other. Rows tied on ``order``
    must be identical (their largest struct is taken).
    """
    payload = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload])
    aggs = [F.max(packed).alias("_latest")]
    if count_versions:
        aggs.append(F.count_distinct(*[F.col(c) for c in order]).alias(count_versions))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_latest._p_{c}").alias(c) for c in payload]
    if count_versions:
        cols.append(F.col(count_versions))
    return out.select(*cols)


def upsert(stored: DataFrame, delta: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Merge ``delta`` into ``stored``: a later version replaces, a new key inserts.

    The merge is idempotent (merging the same delta again changes nothing)
    and an older version arriving late never replaces a newer one.
    """
    return latest_per_key(stored.unionByName(delta), key, order)


def consecutive_changes(
    df: DataFrame, key: str, order: str, value: str, bucket: Column
) -> DataFrame:
    """Pairs of consecutive versions (by ``order``) per ``key`` whose ``value`` differs.

    ``df`` holds one row per version. Pairs are formed inside (key, bucket)
    groups first; only the first and last version of each bucket take part
    in a second pass that links one bucket to the next, so one key with a
    very long history is never gathered into a single window.
    Null counts as a value of its own.
    """
    v = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(key, "_b").orderBy(order)
    inner = v.select(
        key,
        F.lag(value).over(w_in).alias("_from"),
        F.col(value).alias("_to"),
        F.col(order).alias("_at"),
        F.lag(order).over(w_in).alias("_prev_at"),
    ).where(F.col("_prev_at").isNotNull())
    ends = v.groupBy(key, "_b").agg(
        F.min(F.struct(order, value)).alias("_first"), F.max(F.struct(order, value)).alias("_last")
    )
    w_out = Window.partitionBy(key).orderBy("_b")
    links = ends.select(
        key,
        F.lag("_last").over(w_out).alias("_p"),
        F.col("_first").alias("_f"),
    ).where(F.col("_p").isNotNull()).select(
        key,
        F.col(f"_p.{value}").alias("_from"),
        F.col(f"_f.{value}").alias("_to"),
        F.col(f"_f.{order}").alias("_at"),
        F.col(f"_p.{order}").alias("_prev_at"),
    )
    pairs = inner.unionByName(links)
    return pairs.where(~F.col("_from").eqNullSafe(F.col("_to"))).select(
        key, F.col("_from").alias(f"from_{value}"), F.col("_to").alias(f"to_{value}"), F.col("_at").alias("changed_at")
    )
