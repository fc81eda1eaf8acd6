"""Source mixing, ranked search and the dataset manifest against plain versions. All texts are made up."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.llm.manifest import block_height, build_manifest, completed, log_place, prove, row_digest
from geoweave.llm.mixing import mix_sources, targets
from geoweave.llm.ordered import in_order, with_sums_before
from geoweave.llm.search import best_documents, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["Été", "日本", "x-y", "a_b"]
    out = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40))), "big" if i % 3 else rng.choice(["a", "é", None]), 7) for i in range(700)]
    odd = [(None, "w1 w2", "a", 7), (None, "w1 w2", "a", 7), (3, "w1", "big", 7), (3, "w1", "big", 7), (900, None, "a", None), (901, "", "empty", 1), (902, "-- !", None, 1), (903, "w5 " * 9000, "one", 1)]
    return out + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)


def test_targets_stop_at_the_limit():
    assert targets({"a": 100, "b": 100, None: 10}, {"a": 3, "b": 1, None: 2}, 210, 2) == {"a": 142.5, "b": 47.5, None: 20.0}
    assert targets({"a": 10, "b": 10}, {"a": 1}, 100, 2) == {"a": 20.0, "b": 0.0}
    assert targets({"a": 0}, {"a": 1}, 0, 2) == {"a": 0.0} and targets({}, {}, 0, 2) == {}


def test_mix_meets_its_targets(docs, rows):
    weights = {"a": 3.0, "big": 1.0, "empty": 2.0, "one": 3.0, "é": 1.0, None: 2.0}
    first, again = (mix_sources(d, weights, 1.5).select("*", "mix.*").drop("mix").toPandas() for d in (docs.drop("size"), docs.drop("size").repartition(3)))
    key = ["doc_id", "text", "copies"]
    assert first.sort_values(key)[key].reset_index(drop=True).equals(again.sort_values(key)[key].reset_index(drop=True))
    assert len(first) == len(rows) and (first["size"] == [len((t or "").split()) for t in first.text]).all()
    longest = first.groupby("source", dropna=False)["size"].max()
    for source, own in first.groupby("source", dropna=False):
        assert own.source_size.iloc[0] == own["size"].sum() and abs(own.taken.sum() - own.target.iloc[0]) <= longest.get(source, 40) / 2 + 1
        assert own.copies.max() <= 2 and own.copies.max() - own.copies.min() <= 1
    assert abs(first.drop_duplicates("source").target.sum() - 1.5 * first["size"].sum()) < 1e-6


def test_mix_prefers_documents_of_high_quality(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "'one two' as text", "'s' as source", "if(id % 2 = 0, 4.0, 1.0) as fit", "'kept' as size")
    mixed = mix_sources(df, {"s": 1.0}, 0.2, quality=F.col("fit"))
    got = {r.fit: r.n for r in mixed.groupBy("fit").agg(F.sum("mix.copies").alias("n")).collect()}
    # A fifth of all is taken: with x the highest key, the mean of 1 - exp(-4x) and 1 - exp(-x) is 0.2.
    assert sum(got.values()) == 800 and abs(got[4.0] / got[1.0] - 3.39) < 0.6
    assert mixed.columns == [*df.columns, "mix"] and mixed.filter("size = 'kept'").count() == 4000


def test_mix_of_nothing(docs):
    assert mix_sources(docs.limit(0), {}, 1.5).count() == 0
    nothing = mix_sources(docs, {"big": 0.0}, 1.5, quality=F.lit(None)).agg(F.sum("mix.taken")).first()[0]
    assert nothing == 0


def test_sums_within_groups_that_span_parts(docs):
    ordered = with_sums_before(in_order(docs.select("source", "doc_id"), "source", ["doc_id"], "test-order"), "source", F.lit(1)).toPandas()
    ordered["place"] = ordered["at"] - ordered["first"] + ordered["before"]
    for _, own in ordered.groupby("source", dropna=False):
        ids = own.sort_values("place").doc_id.fillna(-1).tolist()
        assert sorted(own.place) == list(range(len(own))) and ids == sorted(ids)


def test_search_equals_brute_force(spark, docs, rows):
    queries = [(1, "w1 w1 W2 été 日本"), (2, "y"), (3, None), (None, "w5, w6"), (5, " ".join(f"w{k}" for k in range(60)) + " x-y a_b " + " ".join(f"v{k}" for k in range(90))), (1, "w7"), (1, "w7")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    counts = [(r[0], Counter(WORD.findall(lower(r[1])))) for r in rows]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    want = Counter()
    for name, text in set(queries):
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(WORD.findall(lower(text))) & set(c))
            scores += [(-s, doc is None, doc)] if s else []
        want += Counter((name, k, doc, -s) for k, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:20], 1))
    assert Counter(tuple(r) for r in search(docs, asked, top=20).collect()) == want
    assert search(docs.limit(0), asked).count() == search(docs, asked.limit(0)).count() == 0


def test_groups_scored_from_the_highest_down():
    rng = np.random.default_rng(4)
    for terms in (1, 5, 70, 130):
        impact = rng.integers(0, 900, (terms, 500)) * (rng.random((terms, 500)) < 0.2)
        weight = rng.integers(0, 9000, terms)
        scores = (impact * weight[:, None]).sum(axis=0)
        docs, own = best_documents(impact, weight, 10, 1)
        last = max(1, np.sort(scores)[-10])
        assert sorted(docs) == np.flatnonzero(scores >= last).tolist() and (own == scores[docs]).all()


def test_log_places_follow_from_sizes():
    for size in (1, 2, 16, 17, 256, 257, 300, 4095, 4096):
        level = [f"{i:064x}" for i in range(size)]
        log = list(completed(level, block_height(size)))
        height = 0
        while True:
            assert [log[log_place(height, i, size)] for i in range(len(level))] == level
            if len(level) == 1:
                break
            level, height = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)], height + 1
        assert height == block_height(size) and log[-1] == level[0]


def tree(nodes):
    """(top, for each leaf the digests before and after it in each run), level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            start = k - k % 16
            proofs[i].append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + 16])))
            at[i] = k // 16
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_manifest_equals_plain_trees(spark):
    # Made up: one source longer than a block, short ones, and rows that were altered later.
    data = [(i, "long" if i < 4200 else ["é", "a", None][i % 3], f"text {i}", 1) for i in range(4260)] + [(None, "a", None, 2), (7, "lone", "", 3)]
    df = spark.createDataFrame(data, "doc_id long, source string, text string, tree int").repartition(4)
    rows = df.withColumns({"leaf": row_digest("doc_id", "source", "text"), "now": row_digest("doc_id", "source", F.when(F.col("doc_id") != 5, F.col("text")).otherwise("changed"))})
    manifest = build_manifest(rows, "source", "doc_id", "leaf")
    sources = sorted({r[1] for r in data}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in data if r[1] == s), key=lambda r: (r[0] is not None, r[0])) for s in sources}
    trees = {s: tree([digest(*map(field, r[:3])) for r in own[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    want = {(r[0], r[1]): (trees[s][0], [*proof, *tops[k]]) for k, s in enumerate(sources) for r, proof in zip(own[s], trees[s][1], strict=True)}
    got = prove(manifest, "now").collect()
    assert manifest.root == root and len(got) == len(data) and got[0].tree in (1, 2, 3)
    for r in got:
        assert (r.subroot, [tuple(s) for s in r.proof]) == want[r.doc_id, r.source]
        assert (r.folded_root == root) == (r.doc_id not in (5, None))


def test_manifest_of_nothing(docs):
    none = docs.limit(0).withColumn("leaf", row_digest("doc_id"))
    manifest = build_manifest(none, "source", "doc_id", "leaf")
    assert manifest.root == digest("") and prove(manifest, "leaf").count() == 0
