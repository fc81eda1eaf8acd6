"""Mix sources of a corpus to target weights, with built-in Spark functions only.

Each source gets a target in words. It gives all its documents as often as they fit whole (complete
epochs), and the rest of the target as a weighted sample without replacement (Efraimidis and Spirakis
2006): each document draws an exponential key divided by its quality weight, and the smallest keys are
taken until their words reach the target. Keys are hashes of the document, so every run takes the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.ordered import in_order, with_sums_before
from geoweave.session import save

LEAST_WEIGHT = 1e-9
PLAN = "name string, source_size long, target double, epochs long, last_key double"


def word_count(text: str) -> Column:
    """Number of words of a text, runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: str) -> Column:
    """A quality weight from 0 to 1: words over words and signs. Markup and shouting weigh little."""
    return F.coalesce(F.try_divide(word_count(text), word_count(text) + F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]"))), F.lit(0.0))


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], words: float, epochs: float) -> dict[str | None, float]:
    """Words to take of each source: ``words`` shared by weight, none above ``epochs`` times its size.

    What a source can't give is shared among the others by weight, until all fit. A source without a
    weight, or with one of 0, gives nothing.
    """
    left, share = words, {s: 0.0 for s in sizes}
    open_ = {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        unit = left / sum(weights[s] for s in sorted(open_, key=str))
        full = sorted((s for s in open_ if unit * weights[s] > epochs * sizes[s]), key=str)
        if not full:
            return share | {s: unit * weights[s] for s in open_}
        share |= {s: float(epochs * sizes[s]) for s in full}
        left = max(left - sum(share[s] for s in full), 0.0)
        open_ -= set(full)
    return share


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float], share: float, epochs: float = 2, quality: Column | None = None,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", out: str = "mix",
) -> DataFrame:
    """``docs`` with a column ``out`` that says how often the mix takes each document.

    ``out`` is a struct: size (words of the document), source_size, target (words to take of its
    source), copies and taken (words taken, copies counted). The mix holds ``share`` times the words of
    ``docs``, divided by ``weights``, which names each source (None for rows without one). A source's
    taken words differ from its target by at most half the document at the edge.

    ``quality`` is a positive weight for each document (default: ``prose_weight``); null, NaN and 0
    count as almost 0. Null texts have no words. Rows equal in id and text are taken or left together.
    An existing column called ``out`` is replaced.
    """
    chance = F.greatest(F.nanvl(F.coalesce(quality if quality is not None else prose_weight(text), F.lit(0.0)).cast("double"), F.lit(0.0)), F.lit(LEAST_WEIGHT))
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, text), 11) + 0.5) * 2.0**-53
    drawn = {"drawn_key": -F.log(uniform) / chance, "drawn_size": word_count(text)}

    sized, _ = save(docs.withColumns(drawn).select(F.col(source).cast("string").alias("name"), "drawn_key", "drawn_size"), "mix-sizes")
    sizes = {r.name: r.size for r in sized.groupBy("name").agg(F.sum("drawn_size").alias("size")).collect()}
    goal = targets(sizes, weights, share * sum(sizes.values()), epochs)
    whole = {s: int(goal[s] // n) if n else 0 for s, n in sizes.items()}
    spark = docs.sparkSession
    rest = spark.createDataFrame([(s, goal[s] - whole[s] * n) for s, n in sizes.items()], "source string, rest double")

    ordered = with_sums_before(in_order(sized, "name", ["drawn_key"], "mix-order"), "name", "drawn_size")
    up_to = F.col("before") + F.sum("drawn_size").over(Window.partitionBy("name", "part").orderBy("drawn_key"))
    summed = ordered.withColumn("up_to", up_to).join(F.broadcast(rest), F.col("name").eqNullSafe(F.col("source")))
    last = {r.name: r.key for r in summed.filter(F.col("up_to") - F.col("drawn_size") / 2 <= F.col("rest")).groupBy("name").agg(F.max("drawn_key").alias("key")).collect()}

    plan = spark.createDataFrame([(s, n, goal[s], whole[s], last.get(s, -1.0) if goal[s] > whole[s] * n else -1.0) for s, n in sizes.items()], PLAN)
    planned = plan.select(F.col("name").alias("planned_name"), F.struct("source_size", "target", "epochs", "last_key").alias("planned"))
    copies = F.col("planned.epochs") + F.when(F.col("drawn_key") <= F.col("planned.last_key"), 1).otherwise(0)
    facts = F.struct(
        F.col("drawn_size").alias("size"), "planned.source_size", "planned.target", copies.alias("copies"), (copies * F.col("drawn_size")).alias("taken")
    )
    joined = docs.withColumns(drawn).join(F.broadcast(planned), F.col(source).cast("string").eqNullSafe(F.col("planned_name")))
    return joined.withColumn(out, facts).select(*[c for c in docs.columns if c != out], out)
