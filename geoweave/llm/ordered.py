"""Order all rows of a table within their groups, however large a group is.

Rows are sorted by ranges of (group, order), so one group spreads over many tasks. The sorted table is
written, and what lies before each of its parts follows from one sum for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.session import save


def in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` sorted by (``group``, ``order``), nulls first, with ``part`` and ``at``, the place over all parts.

    The result is a written table: ``at`` stays the same however often it is read. Rows equal in all of
    ``group`` and ``order`` follow each other in any order.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    return save(dealt.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), name)[0]


def sums_before(ordered: DataFrame, group: str, value: Column | str) -> DataFrame:
    """(``group``, part, first, before): for each part of a group its first place and the sum of ``value`` over earlier parts."""
    parts = ordered.groupBy(group, "part").agg(F.min("at").alias("first"), F.sum(value).alias("own"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(group, "part", "first", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))


def with_sums_before(ordered: DataFrame, group: str, value: Column | str) -> DataFrame:
    """``ordered`` with ``first`` and ``before`` of its part."""
    sums = sums_before(ordered, group, value).withColumnsRenamed({group: "same_group", "part": "same_part"})
    return ordered.join(sums, F.col(group).eqNullSafe(F.col("same_group")) & (F.col("part") == F.col("same_part"))).drop("same_group", "same_part")
