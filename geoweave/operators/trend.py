"""Rank test for a trend over years (Mann 1945, Kendall 1975), from sparse yearly counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, v: s + of(v))


def yearly_trend(counts: DataFrame, keys: list[str], year: str, count: str, first: int, last: int) -> DataFrame:
    """(``keys``, total, s, trend_z): how steadily the counts of each group rise (above 0) or fall over the years.

    ``counts`` has a row for each group and year with a count above 0; every other year from ``first`` to
    ``last`` counts as 0. ``s`` is the number of pairs of years that rise less those that fall, ``trend_z``
    that number in standard deviations, with ties allowed for. A group keeps at most one number a year.
    """
    n = last - first + 1
    grouped = counts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(year).alias("year"), F.col(count).cast("long").alias("n")))).alias("_years"))
    some = F.size("_years").cast("long")
    # A year without a count rises to all later counts and falls from all earlier ones.
    empty = F.aggregate(
        F.transform("_years", lambda y, i: (y["year"] - first - i) - (last - y["year"] - (F.size("_years") - 1 - i))), F.lit(0).cast("long"), lambda s, v: s + v
    )
    pairs = F.transform("_years", lambda a: _total(F.filter("_years", lambda b: b["year"] > a["year"]), lambda b: F.signum(b["n"] - a["n"]).cast("long")))
    sizes = F.transform(F.array_distinct("_years.n"), lambda v: F.size(F.filter("_years", lambda y: y["n"] == v)).cast("long"))
    staged = grouped.withColumns({"_sizes": F.concat(sizes, F.array(F.lit(n) - some)), "s": empty + _total(pairs, lambda v: v), "total": _total(F.col("_years.n"), lambda v: v)})
    spread = (F.lit(float(n * (n - 1) * (2 * n + 5))) - _total(F.col("_sizes"), lambda t: t * (t - 1) * (2 * t + 5))) / 18
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt(spread))
    return staged.select(*keys, "total", "s", z.alias("trend_z"))
