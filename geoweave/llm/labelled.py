"""A bounded sample of labelled documents for fitting a model on the driver."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_label: int, longest: int) -> tuple[pa.Table, dict[int, int]]:
    """(rows of id, label and text; how often each label occurs in ``labels``).

    Takes the ``per_label`` documents of each label that come first by a hash of their id, and of
    those the ones of at most ``longest`` characters. Rows without an id or a label are left out,
    and an id that was labelled or stored more than once counts once.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    share = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picks = [known.filter(F.col("label") == v).dropDuplicates().orderBy(F.xxhash64("id"), "id").limit(per_label) for v in sorted(share)] or [known.limit(0)]
    chosen = F.broadcast(reduce(DataFrame.unionByName, picks).dropDuplicates(["id"]))
    found = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(chosen, F.col("doc") == F.col("id"))
    rows = found.filter(F.length("text") <= longest).dropDuplicates(["id"]).select("id", "label", "text")
    return rows.toArrow().sort_by("id").combine_chunks(), share
