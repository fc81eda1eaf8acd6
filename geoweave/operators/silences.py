"""Silences: long stretches without a sign of an object.

What is kept of an object are its spells, stretches in which no two signs that follow each other are as far
apart as a silence. Spells of earlier and later rows merge in any order to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.operators.tracks import seconds


def to_spells(signs: DataFrame, key: str, time: str, hours: int) -> DataFrame:
    """(``key``, since, until) of the signs within each stretch of ``hours`` on the clock, a first step to spells."""
    stretch = F.floor(seconds(F.col(time)) / (hours * 3600))
    return signs.groupBy(key, stretch.alias("_stretch")).agg(F.min(time).alias("since"), F.max(time).alias("until")).drop("_stretch")


def merge_spells(spells: DataFrame, key: str, hours: int) -> DataFrame:
    """Spells joined wherever less than ``hours`` lie between them."""
    order = Window.partitionBy(key).orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (seconds(F.col("since")) - seconds(before) >= hours * 3600)
    numbered = spells.withColumn("_opens", opens.cast("int")).withColumn("_spell", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_spell").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_spell")


def silences(spells: DataFrame, key: str, hours: int) -> DataFrame:
    """(``key``, silent_since, resumed_at) between merged spells, and after an object's last one.

    The last silence lasts until the latest sign of any object and has no ``resumed_at``.
    """
    latest = spells.agg(F.max("until").alias("_latest"))
    following = spells.withColumn("resumed_at", F.lead("since").over(Window.partitionBy(key).orderBy("since")))
    lasting = seconds(F.col("_latest")) - seconds(F.col("until")) >= hours * 3600
    return following.crossJoin(F.broadcast(latest)).where(F.col("resumed_at").isNotNull() | lasting).select(key, F.col("until").alias("silent_since"), "resumed_at")
