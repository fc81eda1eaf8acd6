"""Rank documents for each of a set of queries by the words they share.

A word scores by how rare it is and how often the document holds it, with shorter documents ahead (the
BM25 family), in whole numbers so that every run and machine gives the same ranks. For each query, the
documents of a batch are grouped by which of its words they hold, a bit mask. All documents of a group
have the same highest possible score, so groups are scored from the highest down until none of the rest
can reach the ranks. Each task keeps the best of its documents only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm import textbatch
from geoweave.session import save

TERMS_AT_ONCE = 1 << 14  # words of queries that are answered in one pass over the documents
CELLS = 1 << 24  # of the table of words by documents that a task holds
LENGTH_SHARE = 50  # per cent of a word's damping that follows the document's length
DAMPING = 20


def query_terms(texts: pa.Array) -> list[np.ndarray]:
    """The distinct words of each text as hashes. Words are runs of ASCII letters and digits and all other characters beyond ASCII."""
    hashes, _, _, first = textbatch.words(texts, breaks=textbatch.SIGNS)
    return [np.unique(hashes[a:b]) for a, b in zip(first, first[1:], strict=False)]


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids, terms) of queries whose words fit into one pass together; a longer query comes alone."""
    ids, terms, total = [], [], 0
    for row in queries.dropDuplicates().toLocalIterator():
        (own,) = query_terms(pa.array([row[1]], pa.string()))
        if ids and total + len(own) > TERMS_AT_ONCE:
            yield ids, terms
            ids, terms, total = [], [], 0
        ids.append(row[0])
        terms.append(own)
        total += len(own)
    if ids:
        yield ids, terms


def term_counts(docs: DataFrame, doc_id: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """(id, length, terms, times): words of each whole text, and which of the sorted ``vocabulary`` it holds how often."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in textbatch.slices(whole, whole.schema.names[1]):
                hashes, _, _, first = textbatch.words(batch.column(1), breaks=textbatch.SIGNS)
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                known = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, dtype=np.int64)
                owner = np.searchsorted(first, known, side="right") - 1
                pairs, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
                begin = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(begin, pa.array(v.astype(np.int32))) for v in (pairs % max(len(vocabulary), 1), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), *lists], names=["id", "length", "terms", "times"])

    return docs.select(doc_id, text).mapInArrow(count, f"id {kind}, length long, terms array<int>, times array<int>")


def _corpus_figures(counts: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """(documents with words, their words, documents that hold each term)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = np.zeros(size, dtype=np.int64), 0, 0
        for batch in batches:
            length = batch.column(0).to_numpy()
            docs += int((length > 0).sum())
            total += int(length.sum())
            held += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], some])), pa.array(np.concatenate([[docs, total], held[some]]))], names=["term", "n"])

    found = {r.term: r.n for r in counts.select("length", "terms").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(size)], dtype=np.int64)


def _groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, group): documents grouped by the mask of terms they hold, from a table of terms by documents."""
    packed = np.packbits(present, axis=0)
    masks = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), dtype=np.uint8)
    masks[:, : len(packed)] = packed.T
    first, group = np.zeros(min(1, len(masks)), dtype=np.int64), np.zeros(len(masks), dtype=np.int64)
    for word in masks.view(np.uint64).T:
        _, own = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(masks) + own, return_index=True, return_inverse=True)
    return first, group


def best_documents(impact: np.ndarray, weight: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores): all that score at least ``least`` and may be among the ``top``, ties included.

    ``impact`` has a row for each term and a column for each document, ``weight`` a value for each term.
    """
    first, group = _groups(impact > 0)
    highest = ((impact[:, first] > 0) * (weight * impact.max(axis=1, initial=0))[:, None]).sum(axis=0)
    order = np.argsort(-highest[group], kind="stable")
    reach = highest[group][order]
    docs, scores = [np.zeros(0, dtype=np.int64)], np.zeros(0, dtype=np.int64)
    at, step = 0, 4 * top
    while at < len(order) and reach[at] >= least:
        some = order[at : at + step]
        own = (impact[:, some] * weight[:, None]).sum(axis=0)
        keep = own >= least
        docs.append(some[keep])
        scores = np.concatenate([scores, own[keep]])
        if len(scores) >= top:
            least = max(least, int(np.partition(scores, -top)[-top]))
        at, step = at + step, 2 * step
    keep = scores >= least
    return np.concatenate(docs)[keep], scores[keep]


def _ranked(counts: DataFrame, terms: list[np.ndarray], weights: np.ndarray, corpus: tuple[int, int], top: int) -> DataFrame:
    """(query, id, score) of each task's ``top`` documents for each query; ``corpus`` counts documents and words."""
    kind = counts.schema["id"].dataType.simpleString()
    rows = max(64, CELLS // max(len(weights), 1))
    order = [("query", "ascending"), ("score", "descending"), ("id", "ascending")]
    docs, total = corpus

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(terms), dtype=np.int64)
        kept = None
        for whole in batches:
            for batch in (whole.slice(a, rows) for a in range(0, len(whole), rows)):
                length, held, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3)
                damping = DAMPING * (100 - LENGTH_SHARE + LENGTH_SHARE * length * docs // total)
                owner = np.repeat(np.arange(len(batch)), pc.list_value_length(held).to_numpy())
                often = times.flatten().to_numpy().astype(np.int64)
                impact = np.zeros((len(weights), len(batch)), dtype=np.int32)
                impact[held.flatten().to_numpy(), owner] = 1_000_000_000 * often // (1000 * often + damping[owner])
                found = [best_documents(impact[t].astype(np.int64), weights[t], top, least[q]) for q, t in enumerate(terms)]
                query = np.repeat(np.arange(len(terms)), [len(d) for d, _ in found])
                ids = batch.column(0).take(pa.array(np.concatenate([d for d, _ in found])))
                new = pa.table({"query": query, "id": ids, "score": np.concatenate([s for _, s in found])})
                kept = (pa.concat_tables([kept, new]) if kept else new).combine_chunks()
                kept = kept.take(pc.sort_indices(kept, sort_keys=order, null_placement="at_end"))
                query = kept["query"].to_numpy()
                place = np.arange(len(query)) - np.searchsorted(query, query)
                last = np.flatnonzero(place == top - 1)
                least[query[last]] = kept["score"].to_numpy()[last]
                kept = kept.filter(pa.array(place < top))
        if kept:
            yield from kept.to_batches()

    return counts.mapInArrow(rank, f"query long, id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(``query_id``, rank, ``doc_id``, score): the ``top`` documents for each query that share a word with it.

    Ranks begin at 1; equal scores rank by ascending id, rows without an id last. Queries are read in
    blocks, each answered by one pass over all documents. Equal rows of ``queries`` count once; rows that
    share an id but not their text are ranked apart. Null and empty texts match nothing.
    """
    found = []
    for ids, hashes in _blocks(queries.select(query_id, query_text)):
        vocabulary = np.unique(np.concatenate(hashes))
        counts, _ = save(term_counts(docs, doc_id, text, vocabulary), "term-counts")
        n, total, held = _corpus_figures(counts, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in held], dtype=np.int64)
        ranked = _ranked(counts.filter("size(terms) > 0"), [np.searchsorted(vocabulary, h) for h in hashes], weights, (n, total), top)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"query long, name {queries.schema[query_id].dataType.simpleString()}")
        for group in (["query", F.spark_partition_id() % 64], ["query"]):
            place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id")))
            ranked = ranked.withColumn("rank", place).filter(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(names), "query").select(F.col("name").alias(query_id), "rank", F.col("id").alias(doc_id), "score"))
    if not found:
        none = f"{query_id} {queries.schema[query_id].dataType.simpleString()}, rank int, {doc_id} {docs.schema[doc_id].dataType.simpleString()}, score long"
        return docs.sparkSession.createDataFrame([], none)
    return reduce(DataFrame.unionByName, found)
