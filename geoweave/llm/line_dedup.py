"""Drop lines that many documents repeat, keeping each in one document.

Two Bloom filters note which lines were seen once and which were seen again. Only lines in the
second filter are shuffled, as 16-byte digests, to count their documents exactly. Most lines of a
corpus are unique and never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm import bits
from geoweave.session import save

BLANK = " \t\n\x0b\x0c\r"
FILTER_BITS = 1 << 26
LINE = np.dtype([("filter", "<u8"), ("rest", "<u8")])


def _digests(text: str, min_chars: int) -> list[bytes | None]:
    """The digest of each line's key; None for a line that is too short to count."""
    keys = (line.strip(BLANK) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(k.encode().lower()) if len(k) >= min_chars else None for k in keys]


def _as_array(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=LINE)["filter"]


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 3, min_chars: int = 20, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, save in the largest id.

    Lines end at ``\\n``. Two lines are the same if they agree after white space is stripped at both
    ends and A-Z is lower-cased; those of fewer than ``min_chars`` code points always stay. Adds
    ``n_lines`` (before dropping) and ``n_dropped``. A null or empty text is one empty line and stays
    as it is. Rows that share an id are one document; a row without an id keeps all its lines.

    ``filter_bits`` (a power of two, about 16 for each line is ample) bounds the filter that is sent
    to each task. Fewer bits cost shuffled lines, never results.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("doc is not null")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [_as_array([d for d in {*_digests(t.as_py(), min_chars)} if d]) for b in batches for t in b.column(0)]
        yield from bits.task_filters(seen, filter_bits)

    again = bits.seen_again(source.select("text").mapInArrow(build, bits.SCHEMA), filter_bits)
    sent = docs.sparkSession.sparkContext.broadcast(again)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, lines = [], []
            for i, t in enumerate(b.column(1)):
                own = [d for d in {*_digests(t.as_py(), min_chars)} if d]
                hits = [own[k] for k in np.flatnonzero(bits.contains(sent.value, _as_array(own)))] if own else []
                rows += [i] * len(hits)
                lines += hits
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows, pa.int64())), pa.array(lines, pa.binary())], names=["doc", "line"])

    kind = source.schema["doc"].dataType.simpleString()
    suspect = source.mapInArrow(suspects, f"doc {kind}, line binary")
    repeated = suspect.groupBy("line").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper")).filter(F.col("n") >= min_docs)
    # As a table its size is known: Spark sends a small one to each task, and splits the most common lines of a large one.
    repeated, _ = save(repeated.select("line", "keeper"), "repeated-lines")
    dropped = suspect.join(repeated, "line").filter("doc != keeper").groupBy(F.col("doc").alias("_line_doc")).agg(F.collect_set("line").alias("_lines"))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, total, lost = [], [], []
        for t, drop in zip(texts, lines, strict=True):
            t, drop = t.as_py(), drop.as_py()
            every = (t or "").split("\n")
            stay = every
            if drop:
                drop = {*drop}
                stay = [x for x, d in zip(every, _digests(t, min_chars), strict=True) if d not in drop]
            kept.append("\n".join(stay) if drop else t)
            total.append(len(every))
            lost.append(len(every) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(lost, pa.int64())], names=["text", "n_lines", "n_dropped"])

    joined = docs.join(dropped, docs[doc_id] == dropped["_line_doc"], "left")
    done = joined.withColumn("_clean", clean(docs[text], F.col("_lines")))
    others = [docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped", text)]
    return done.select(*others, F.col("_clean.text").alias(text), "_clean.n_lines", "_clean.n_dropped").select(
        *[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"
    )
