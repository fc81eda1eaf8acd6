"""Fingerprint texts by consistent weighted sampling.

Each sample picks one (word, level) of a text, where a word's weight is its number of occurrences.
Two texts pick the same one with a chance equal to their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger (Ioffe 2010). The draws behind a sample, two gamma
variables and a uniform one, come from hashes of the word, so they agree in every text. They are made
once for all texts of a batch if many of them hold the word equally often.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLES = 128  # the estimate has a standard error of at most 0.044
UNIT = 2.0**-21
KEPT_WORDS = 50_000  # frequent words of a batch whose draws are kept, 1 kB each
AT_ONCE = 64  # words drawn for at once, so that the numbers stay in the processor's cache
_P1, _P2, _P3, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


_NUMBERS = np.arange(2 * SAMPLES, dtype=np.uint64) * _P1


def _hashed(seeds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``xxhash64(term, number)`` for terms whose own ``xxhash64`` are the seeds, and multiples of numbers."""
    h = seeds + (_P5 + np.uint64(4)) ^ numbers
    h = (h << np.uint64(23) | h >> np.uint64(41)) * _P2 + _P3
    h = (h ^ h >> np.uint64(33)) * _P2
    h = (h ^ h >> np.uint64(29)) * _P3
    return h ^ h >> np.uint64(32)


def _ln(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of positive numbers by the steps of fdlibm, as Spark's ``ln`` takes it.

    NumPy's own may differ in the last bit from one processor to the next, and fingerprints with it.
    """
    bits = x.view(np.int64)
    high = bits >> 32 & 0xFFFFF
    up = high + 0x95F64 & 0x100000
    k = ((bits >> 52) - 1023 + (up >> 20)).astype(np.float64)
    f = (bits & 0xFFFFFFFFFFFFF | (up ^ 0x3FF00000) << 32).view(np.float64) - 1.0
    s = f / (2.0 + f)
    z = s * s
    w = z * z
    odd = z * (6.666666666666735130e-01 + w * (2.857142874366239149e-01 + w * (1.818357216161805012e-01 + w * 1.479819860511658591e-01)))
    r = odd + w * (3.999999999940941908e-01 + w * (2.222219843214978396e-01 + w * 1.531383769920937332e-01))
    low = k * 1.90821492927058770002e-10
    rest = np.where((high - 0x6147A | 0x6B851 - high) > 0, 0.5 * f * f - (s * (0.5 * f * f + r) + low), s * (f - r) - low)
    rest = np.where((high + 2 & 0xFFFFF) < 3, f * f * (0.5 - 0.33333333333333333 * f) - low, rest)
    return k * 6.93147180369123816490e-01 - (rest - f)


def _draws(seeds: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each word, the logs of the variables whose smallest over a text name its samples."""
    out = np.empty((len(seeds), SAMPLES))
    weight_log = _ln(times.astype(np.float64))[:, None]
    for at in range(0, len(seeds), AT_ONCE):
        own = slice(at, at + AT_ONCE)
        first, second = (_hashed(seeds[own, None], _NUMBERS[i::2]) for i in (0, 1))
        parts = ((first, 0), (first, 21), (first, 42), (second, 0), (second, 21))
        a, b, uniform, c, d = (((h >> np.uint64(s) & np.uint64(2097151)).astype(np.float64) + 0.5) * UNIT for h, s in parts)
        gamma = -_ln(a * b)
        out[own] = _ln(-_ln(c * d)) - gamma * (np.floor(weight_log[own] / gamma + uniform) - uniform + 1)
    return out


def _named(draws: np.ndarray) -> np.ndarray:
    """Spark's ``hash`` of each draw."""

    def turn(x: np.ndarray, n: int) -> np.ndarray:
        return x << np.uint32(n) | x >> np.uint32(32 - n)

    h = np.full(len(draws), 42, dtype=np.uint32)
    for half in draws.view(np.uint32).reshape(-1, 2).T:
        h = turn(h ^ turn(half * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593), 13) * np.uint32(5) + np.uint32(0xE6546B64)
    h ^= np.uint32(8)
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return (h ^ h >> np.uint32(16)).view(np.int32)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _samples(counted: pa.Array) -> pa.Array:
    """The samples of each text, from the (seed, times) of its words."""
    ends = np.concatenate([[0], np.cumsum(counted.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    seed, times = (np.asarray(c) for c in counted.flatten().flatten())
    seed = seed.view(np.uint64)
    _, first, word, count = np.unique(seed + times.astype(np.uint64) * _P3, return_index=True, return_inverse=True, return_counts=True)
    often = np.argsort(-count, kind="stable")[:KEPT_WORDS]
    often = often[count[often] > 1]
    kept = _draws(seed[first[often]], times[first[often]])
    place = np.full(len(first), -1)
    place[often] = np.arange(len(often))
    place = place[word]
    least = np.full((len(counted), SAMPLES), np.inf)
    for t, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
        own = place[a:b]
        rare = np.flatnonzero(own < 0) + a
        for draws in (kept[own[own >= 0]], _draws(seed[rare], times[rare])):
            least[t] = np.minimum(least[t], draws.min(axis=0, initial=np.inf))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(counted) + 1, dtype=np.int32) * SAMPLES), pa.array(_named(least.ravel())))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _counted(text: str) -> Column:
    """(seed, times) of each distinct word of a text: the runs of its sorted word hashes."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    some = _let(words, lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(F.lit(""))))

    def count(terms: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(terms)), lambda i: ~F.get(terms, i - 1).eqNullSafe(F.get(terms, i)))
        return _let(ends, lambda e: F.transform(e, lambda end, k: F.struct(F.xxhash64(F.get(terms, end - 1)).alias("seed"), (end - F.coalesce(F.get(e, k - 1), F.lit(0))).alias("times"))))

    return _let(F.sort_array(F.transform(some, lambda w: F.xxhash64(w))), count)


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(``keys``, samples array<int>) for each row.

    A text without words has the fingerprint of the empty word. Words are counted within their row and
    never shuffled. Samples are 32-bit hashes.
    """
    # As a row of its own, since Spark does not find a Python function around nested lambdas.
    counted = texts.select(*keys, F.inline(F.array(F.struct(_counted(text).alias("_counted")))))
    return counted.select(*keys, _samples("_counted").alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples on which two fingerprints agree, an estimate of the similarity of their texts."""
    agree = F.zip_with(a, b, lambda x, y: F.when(x == y, 1.0).otherwise(0.0))
    return F.aggregate(agree, F.lit(0.0), lambda s, x: s + x) / SAMPLES


def fingerprint_text(samples: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def with_next_text(docs: DataFrame, doc_id: str, text: str, buckets: int) -> DataFrame:
    """(bucket, place, id, text, next_text, next_bucket, next_place) with the text of the next row by
    descending id; the first follows the last. Rows without an id come last, equal ids by their text.

    Rows are dealt by ranges of the id, and each range also gets the first row of the next one, so that
    the order is known without bringing all rows to one task.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    edges = sorted(set(source.approxQuantile("id", [k / buckets for k in range(1, buckets)], 0.1 / buckets)))
    bounds = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    bucket = F.when(F.col("id").isNull(), -1).otherwise(F.size(F.filter(bounds, lambda e: e <= F.col("id"))))
    ranged = source.withColumn("bucket", bucket)
    heads = sorted(ranged.groupBy("bucket").agg(F.max("id").alias("id")).collect(), reverse=True)  # a row for each range
    before = {h.bucket: heads[i - 1].bucket for i, h in enumerate(heads)}
    after = {b: a for a, b in before.items()}

    def lookup(pairs: dict[int, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for p in pairs.items() for x in p]), F.col("bucket"))

    first = F.col("id").isin([h.id for h in heads if h.id is not None]) | F.col("id").isNull()
    ends = ranged.filter(first) if heads else ranged
    if heads:
        top = F.element_at(F.create_map(*[F.lit(x) for h in heads for x in (h.bucket, h.id if h.id is not None else 0)]), F.col("bucket"))
        least = ends.filter(F.col("id").isNull() | (F.col("id") == top)).groupBy("bucket", "id").agg(F.min("text").alias("text"))
        rows = ranged.withColumn("end", F.lit(0)).unionByName(least.withColumn("bucket", lookup(before)).withColumn("end", F.lit(1)))
    else:
        return ranged.selectExpr("bucket", "1 as place", "id", "text", "text as next_text", "bucket as next_bucket", "1 as next_place")
    order = "partition by bucket order by end, id desc nulls last, text"
    placed = rows.selectExpr("*", f"row_number() over ({order}) as place", f"lead(text) over ({order}) as next_text", f"lead(end) over ({order}) as leaves").filter("end = 0")
    leaves = F.col("leaves") == 1
    return placed.select(
        "bucket", "place", "id", "text", "next_text",
        F.when(leaves, lookup(after)).otherwise(F.col("bucket")).alias("next_bucket"), F.when(leaves, 1).otherwise(F.col("place") + 1).alias("next_place"),
    )
