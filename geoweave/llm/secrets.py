"""Find keys, tokens and passwords in texts, and tell them from harmless strings with a random forest.

Any long run of key-like characters with a digit is a candidate, and so is any value that follows a
marker such as ``password =``, whatever its length and characters. The forest judges it by its length,
how its characters follow each other, how much of it dictionary words cover, the document's path and
the words beside it, as learnt from labelled findings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import save

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_\-])(?=[A-Za-z+/=_\-]*[0-9])[A-Za-z0-9+/_\-]{12,}=*")
MARKER = r"""(?i:password|passwd|token|secret|key)["']?\s*[=:]\s*"""
MARKED = re.compile(MARKER + r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']\S*))""")
CLOSING = ".,;)]}>\"'"  # not part of a value without quotes
SIDE = 40  # characters looked at on each side
HASHED = 32
DICTIONARY = 50_000  # words


def _kind(c: str) -> str:
    return "d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s"


def features(candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate."""
    n, kinds = len(candidate), [_kind(c) for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    spread = -sum(k / n * math.log2(k / n) for k in (candidate.count(c) for c in set(candidate)))
    words = re.findall(r"[a-z]{4,}", candidate.lower())
    covered = sum(max((k for k in range(4, len(w) + 1) if w[:k] in dictionary), default=0) for w in words)
    beside = [0.0] * HASHED
    for side, text in (("<", before), (">", after)):
        near = re.findall(r"\w+", text.lower())
        for w in near[-2:] if side == "<" else near[:2]:
            beside[zlib.crc32((side + w).encode()) % HASHED] = 1.0
    shares = [kinds.count(k) / n for k in "duls"]
    signs = [float(before[-1:] in ("=", ":", '"', "'")), float(after[:1] in ('"', "'"))]
    return [float(n), changes / n, spread, covered / n, *shares, *signs, float(zlib.crc32(path.encode()) % 16), *beside]


def common_words(docs: DataFrame, text: str = "text", most: int = DICTIONARY) -> frozenset[str]:
    """The ``most`` words of 4 to 20 letters a-z that most documents hold, of those in two or more."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\b[a-z]{4,20}\b"), F.lit(0)))).alias("word"))
    counted, _ = save(words.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1"), "word-counts")
    # Words rarer than a power of two that enough words reach are left out first, so that few go to the driver.
    power = F.floor(F.log2("n"))
    least, enough = 0, 0
    for r in sorted(counted.groupBy(power.alias("power")).count().collect(), reverse=True):
        least, enough = r.power, enough + r["count"]
        if enough >= most:
            break
    return frozenset(r.word for r in counted.filter(power >= least).orderBy(F.desc("n"), "word").limit(most).collect())


def spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text begin and end, in order."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    for m in MARKED.finditer(text):
        a, b = m.span(m.lastindex)
        found.add((a, b if m.lastindex < 3 else a + len(m[3].rstrip(CLOSING))))
    return sorted((a, b) for a, b in found if a < b)


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source", dictionary: frozenset[str] = frozenset()) -> DataFrame:
    """(``doc_id``, begin, end, candidate, before, after, features) for every candidate in whole texts.

    ``begin`` and ``end`` are code points. Null and empty texts have none; a null path reads as empty.
    ``dictionary`` holds lower-case words, such as ``common_words`` finds.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, (t, p) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                t = t.as_py() or ""
                for a, b in spans(t):
                    before, after = t[max(0, a - SIDE) : a], t[b : b + SIDE]
                    rows.append(i)
                    found.append((a, b, t[a:b], before, after, features(t[a:b], before, after, p.as_py() or "", dictionary)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64())]
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=["id", "begin", "end", "candidate", "before", "after", "features"])

    schema = f"id {kind}, begin long, end long, candidate string, before string, after string, features array<double>"
    return docs.select(doc_id, text, F.col(path).cast("string")).mapInArrow(scan, schema).withColumnRenamed("id", doc_id)


def format_labels() -> Column:
    """Whether a candidate is a secret by its format alone, a stand-in where no reviewed findings exist.

    Keys with a known prefix are, and so are values after a marker. One plain word after "key:" or the
    like is prose; after "password:" it is a password.
    """
    plain_word = F.col("candidate").rlike("^[A-Za-z]?[a-z]*$") & ~F.col("before").rlike("(?i)passw[^=:]*[=:][^=:]*$")
    return F.col("candidate").rlike("^AKIA[A-Z0-9]{16}$") | F.col("before").rlike(MARKER + "[\"']?$") & ~plain_word


def train_secret_filter(findings: DataFrame, label: str = "is_secret", sample: int = 20_000, trees: int = 30) -> RandomForestClassificationModel | float:
    """Fit the forest on labelled candidates: at most ``sample`` of them, the first by a hash of their text.

    Without examples of both labels there is no forest; every candidate then scores the one label, or 0 without any.
    """
    kinds = [r[0] for r in findings.filter(F.col(label).isNotNull()).select(F.col(label).cast("double")).distinct().collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else 0.0
    known = findings.filter(F.col(label).isNotNull()).orderBy(F.xxhash64("candidate", "before"), "candidate").limit(sample)
    rows = known.select(array_to_vector("features").alias("inputs"), F.col(label).cast("double").alias("label"))
    return RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=trees, maxDepth=8, seed=7).fit(rows)


def judge(candidates: DataFrame, model: RandomForestClassificationModel | float) -> DataFrame:
    """``candidates`` with ``score``, the chance that each is a secret."""
    if isinstance(model, float):
        return candidates.withColumn("score", F.lit(model))
    judged = model.transform(candidates.withColumn("inputs", array_to_vector("features")))
    return judged.withColumn("score", vector_to_array("probability")[1]).drop("inputs", "rawPrediction", "probability", "prediction")
