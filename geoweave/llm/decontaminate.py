"""Find passages of benchmark items in documents, with built-in Spark functions only.

A document is cut into windows as long as an item wherever the item could lie: a window that is
similar enough must share most of the item's shingles with the document, and starts where one of
them lines up. Each window and item has two 64-bit SimHashes, by weight and by count. Eight blocks of eight bits index the items
under every value within two bits, so each item within ``RADIUS`` bits of a window is found: of
eight blocks, one at least differs by two bits or fewer. The shingles of the pairs found are then
compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoweave.session import save, small_or_not

RADIUS = 23  # bits; 8 blocks of 2 bits each, and 7 more before all blocks differ by 3
NEAR = sorted({sum(1 << b for b in bits) for n in range(3) for bits in combinations(range(8), n)})
SENT_ROWS = 1_000_000


def shingle_column(text: Column, size: int = 5) -> Column:
    """64-bit hashes of the runs of ``size`` words of a text in order; none if it has fewer words."""
    words = F.array_remove(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), "")

    def shingles(w: Column) -> Column:
        starts = F.when(F.size(w) >= size, F.sequence(F.lit(1), F.size(w) - (size - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, size)))

    # As a variable of the outer function the words are split once, not once for each shingle.
    return F.element_at(F.transform(F.array(words), shingles), 1)


def simhashes(weighed: DataFrame, key: str) -> DataFrame:
    """(``key``, by_weight, bits): the sign of each bit's sum over a key's shingles, packed in a long.

    Each key has two rows, one with the shingles' weights and one in which all count the same.
    """
    spread = weighed.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).withColumn("sign", F.expr("if(shiftrightunsigned(shingle, bit) & 1 = 1, 1, -1)"))
    votes = spread.groupBy(key, "bit").agg(F.sum(F.col("sign") * F.col("weight")).alias("vote"), F.sum("sign").alias("count_vote"))
    packed = votes.groupBy(key).agg(*[F.bit_or(F.expr(f"if({v} > 0, shiftleft(1L, bit), 0L)")).alias(v) for v in ("vote", "count_vote")])
    return packed.selectExpr(key, "inline(array(struct(true as by_weight, vote as bits), struct(false as by_weight, count_vote as bits)))")


def contaminated_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", percent: int = 80, size: int = 5
) -> DataFrame:
    """(``doc_id``, ``item_id``, begin, end, distance, similarity) for each window of a document that is like an item.

    ``begin`` and ``end`` (exclusive) are word numbers; of windows of one document and item, only the
    most similar is returned, the first among equals. ``similarity`` is the shared part of all
    shingles of ``size`` words, by count or by weight, whichever is more: a shingle weighs 1/n if n
    different item texts hold it, and as much as the item's average if none does. So what items have
    in common counts less, but never hides a copy. ``distance`` is the number of SimHash bits that differ.

    Null and empty texts, and items of fewer than ``size`` words, match nothing. Rows without an id are
    left out. Items that share an id are judged each by its own text.
    """
    parts = items.select(F.col(item_id).alias("item"), F.array_distinct(shingle_column(F.col(item_text), size)).alias("own"), F.size(shingle_column(F.col(item_text), size)).alias("length"))
    parts = parts.filter("item is not null and length > 0").withColumn("item_key", F.xxhash64("length", "own"))
    rows = parts.dropDuplicates(["item_key"]).select("item_key", "length", F.posexplode("own").alias("place", "shingle"))
    weights = rows.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    known, _ = save(rows.join(weights, "shingle"), "benchmark")
    totals = known.groupBy("item_key", "length").agg(F.sum("weight").alias("item_weight"), F.count("*").alias("item_size"))
    whole, _ = save(totals.join(simhashes(known, "item_key").withColumnRenamed("bits", "item_bits"), "item_key"), "items")

    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).filter("doc is not null and text is not null")
    places = source.select("doc", F.posexplode(shingle_column(F.col("text"), size)).alias("at", "shingle"))
    hits = places.join(small_or_not(known, SENT_ROWS), "shingle").groupBy("doc", "item_key", "length", "shingle", "weight").agg(F.collect_set(F.greatest(F.col("at") - F.col("place"), F.lit(0))).alias("starts"))
    enough = hits.groupBy("doc", "item_key", "length").agg(F.sum("weight").alias("held"), F.count("*").alias("held_size"), F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))
    mostly = (F.col("held") * 100 >= F.col("item_weight") * percent * 0.999999) | (F.col("held_size") * 100 >= F.col("item_size") * percent)
    opened = enough.join(whole.filter("by_weight").select("item_key", "item_weight", "item_size"), "item_key").filter(mostly)
    windows, _ = save(opened.select("doc", "length", F.explode("starts").alias("begin")).distinct(), "windows")

    cut = source.join(small_or_not(windows.groupBy("doc").agg(F.collect_set(F.struct("length", "begin")).alias("wanted")), SENT_ROWS), "doc")
    one = F.transform(
        "wanted",
        lambda w: F.struct(w["length"].alias("length"), w["begin"].alias("begin"), F.array_distinct(F.slice("all", w["begin"] + 1, w["length"])).alias("shingles")),
    )
    cut = cut.withColumn("all", shingle_column(F.col("text"), size)).select("doc", F.explode(one).alias("w")).select("doc", "w.*")
    cuts, _ = save(cut.withColumn("window", F.xxhash64("length", "shingles")), "cuts")

    # Windows of the same shingles are judged once, however many documents hold them.
    contents = cuts.select("window", "length", "shingles").dropDuplicates(["window"])
    rows = contents.select("window", F.explode("shingles").alias("shingle")).join(small_or_not(weights, SENT_ROWS), "shingle", "left")
    average = F.avg("weight").over(Window.partitionBy("window"))
    signed = contents.select("window", "length").join(simhashes(rows.withColumn("weight", F.coalesce("weight", average)), "window"), "window")

    def block(bits: str) -> Column:
        return F.posexplode(F.array(*[F.expr(f"cast(shiftrightunsigned({bits}, {8 * b}) & 255 as int)") for b in range(8)])).alias("block", "value")

    index = whole.select("*", block("item_bits")).withColumn("near", F.explode(F.array(*[F.lit(n) for n in NEAR]))).withColumn("value", F.col("value").bitwiseXOR(F.col("near")))
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits")))
    found = signed.select("*", block("bits")).join(small_or_not(index, SENT_ROWS), ["length", "by_weight", "block", "value"]).withColumn("distance", distance)
    pair = ["window", "length", "item_key", "item_weight", "item_size"]
    pairs = found.filter(F.col("distance") <= RADIUS).groupBy(*pair).agg(F.min("distance").alias("distance"))
    both = pairs.join(rows, "window").join(known.select("item_key", "shingle", F.lit(1).alias("shared")), ["item_key", "shingle"], "left")
    sums = both.withColumn("weight", F.coalesce("weight", F.col("item_weight") / F.col("item_size"))).groupBy(*pair, "distance").agg(
        F.sum("weight").alias("window_weight"), F.sum(F.expr("if(shared = 1, weight, 0)")).alias("both"), F.count("*").alias("window_size"), F.count("shared").alias("both_size")
    )
    by_weight = F.col("both") / (F.col("window_weight") + F.col("item_weight") - F.col("both"))
    by_count = F.col("both_size") / (F.col("window_size") + F.col("item_size") - F.col("both_size"))
    alike = sums.withColumn("similarity", F.greatest(by_weight, by_count)).filter(F.col("similarity") * 100 >= percent - 1e-6)
    named = alike.join(parts.select("item_key", "item").distinct(), "item_key").select("window", "item", "distance", "similarity")
    best = cuts.select("doc", "length", "begin", "window").join(named, "window").groupBy("doc", "item").agg(
        F.max(F.struct("similarity", (-F.col("begin")).alias("first"), "length", "distance")).alias("b")
    )
    return best.select(
        F.col("doc").alias(doc_id), F.col("item").alias(item_id), (-F.col("b.first")).cast("long").alias("begin"),
        (F.col("b.length") + size - 1 - F.col("b.first")).cast("long").alias("end"), F.col("b.distance").alias("distance"), F.col("b.similarity").alias("similarity"),
    )
