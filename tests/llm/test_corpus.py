"""Corpus operators against brute-force versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from geoweave.llm import bits, jobs, textbatch
from geoweave.llm.decontaminate import contaminated_passages
from geoweave.llm.fingerprints import fingerprints, likeness, with_next_text
from geoweave.llm.jaccard_join import NOWHERE, common_tokens, similar_documents, with_partner
from geoweave.llm.line_dedup import drop_repeated_lines
from geoweave.llm.passages import compact_windows, repeated_passages, stretches
from geoweave.llm.pieces import SHORT, MergeEncoder, add_token_ids
from geoweave.llm.quality import add_grades, train_grades
from geoweave.llm.secrets import common_words, find_candidates
from geoweave.llm.toxicity import add_toxicity, train_toxicity
from geoweave.llm.url_rules import filter_urls

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "r", "lin", "va", "do", "pe", "sta")]


def text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def edited(rng, words, times):
    words = words.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(1000))
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, passage = text(rng, 150), text(rng, 60)
    out = [edited(rng, base, rng.randrange(12)) for _ in range(40)] + [base] * 5 + [text(rng, rng.randrange(1, 300)) for _ in range(40)]
    out += [text(rng, 90) + " " + passage + " " + text(rng, 50) for _ in range(4)]
    out += ["", None, " \n ", "one two", "ONE two", "one\ttwo ", "a\x00b", "日本語  x", "x" * 5000, "again " * 400]
    return [(i if i != 7 else None, t, 1) for i, t in enumerate(out)] + [(3, "one two", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, key int")


def shingle_set(t):
    w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_equal_brute_force(docs, rows):
    sets = [shingle_set(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(s), least[g] if r[0] is not None else None) for r, s, g in zip(rows, sets, group, strict=True)), key=str)
    assert sorted((tuple(r) for r in similar_documents(docs).collect()), key=str) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar_documents(none).count() == drop_repeated_lines(none).count() == repeated_passages(none).count() == 0
    assert contaminated_passages(none, none, item_id="key").count() == 0


def test_lines_keep_one_copy(spark):
    line = "This line is shared by all"
    lines = [f"own {i}\n  {line.upper() if i % 2 else line} \nshort" for i in range(5)] + [None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(lines)], "doc_id long, text string, line string")
    got = {r.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert [got[i].n_dropped for i in range(7)] == [1, 1, 1, 1, 0, 0, 0]
    assert got[0].text == "own 0\nshort" and got[4].text == lines[4] and got[5].text is None and got[5].n_lines == 1
    assert set(got[0].asDict()) == {"doc_id", "text", "line", "n_lines", "n_dropped"}


def test_ids_equal_the_library(docs, rows):
    path = jobs.piece_model_path()
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in add_token_ids(docs, path).collect():
        ids = own.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == own.decode(ids)


def test_short_words_are_encoded_together(monkeypatch):
    path = jobs.piece_model_path()
    with open(path, "rb") as f:
        own = MergeEncoder(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(31)
    # Made-up words of letters, signs and characters that the model does not know.
    texts = [" ".join("".join(rng.choices("abeilnorst\u00e9TH.,-\u65e5\u8a9e\U0001f600\x00", k=rng.randrange(1, 30))) for _ in range(40)) for _ in range(200)]
    texts += ["", "x" * 500, "\n \n", *texts[:5]]
    alone, word = [], own.word
    monkeypatch.setattr(own, "word", lambda w: alone.append(w) or word(w))
    monkeypatch.setattr("geoweave.llm.pieces.GROUP", 20_000)
    monkeypatch.setattr("geoweave.llm.pieces.CACHED_WORDS", 1000)
    assert [np.frombuffer(i, "<u4").tolist() for i in own.packed(texts, True, True)] == library.encode(texts, add_bos=True, add_eos=True)
    assert alone and all(len(w) >= SHORT for w in alone) and len(own.known) < 1000


def test_compact_windows_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(50):
        values = rng.integers(0, 30, rng.integers(0, 60)).astype(np.uint64)
        want = []
        for c, v in enumerate(values):
            a, b = c, c + 1
            while a and values[a - 1] > v:
                a -= 1
            while b < len(values) and values[b] >= v:
                b += 1
            want += [(c, a, b)] if b - a >= 7 else []
        assert [tuple(map(int, x)) for x in zip(*compact_windows(values, 7), strict=True)] == want


def test_shared_passage_is_found(docs, rows):
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert {(86, 85), (87, 85), (88, 85)} <= found
    assert not any(45 <= a < 85 for a, _ in found)


def test_passage_of_which_a_smaller_id_holds_a_part(spark):
    rng = random.Random(21)
    data = []
    for k in range(60):
        own = [f"w{rng.randrange(10**6)}" for _ in range(51)]
        for n, words in enumerate((own[:40], own[11:], own, own)):
            data.append((n * 1000 + k, " ".join([*(f"x{rng.randrange(10**6)}" for _ in range(60)), *words, *(f"y{rng.randrange(10**6)}" for _ in range(60))])))
    found = {(r.doc_id, r.source_id) for r in repeated_passages(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found == {(3000 + k, 2000 + k) for k in range(60)}


def test_edited_passage_of_which_a_smaller_id_holds_a_part(spark):
    rng = random.Random(22)
    data = []  # made-up words
    for k in range(60):
        own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        edited = [*own[:30], "edited", *own[31:]]
        for n, words in enumerate((own[:45], own, edited)):
            data.append((n * 1000 + k, " ".join([*(f"x{rng.randrange(10**6)}" for _ in range(60)), *words, *(f"y{rng.randrange(10**6)}" for _ in range(60))])))
    found = {(r.doc_id, r.source_id) for r in repeated_passages(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found == {(2000 + k, 1000 + k) for k in range(60)}


def test_passages_link_all_that_brute_force_links(spark):
    rng = random.Random(23)
    data = []  # made-up words: versions of a few passages, each with edits of its own, and some equal texts
    for k in range(8):
        own = [f"w{rng.randrange(10**6)}" for _ in range(90)]
        for n in range(12):
            low = rng.randrange(30)
            words = [w if rng.random() > 0.02 else f"e{rng.randrange(10**6)}" for w in own[low : low + rng.randrange(45, 75)]]
            data.append((n * 100 + k, " ".join([f"x{rng.randrange(10**6)}" for _ in range(20)] + words)))
    data += [(5000 + i, t) for i, t in data[::9]]
    own = {i: textbatch.shingles(*textbatch.words(pa.array([t]))[::3], 5)[0] for i, t in data}
    want = {(a, b) for a in own for b in own if b < a and stretches(own[a], own[b], 46, 80)}
    found = {(r.doc_id, r.source_id) for r in repeated_passages(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found <= want

    def groups(pairs):
        root = {i: i for i in own}
        for a, b in sorted(pairs):
            old, new = root[a], root[b]
            root = {i: new if r == old else r for i, r in root.items()}
        return {frozenset(i for i in root if root[i] == r) for r in root.values()}

    assert groups(found) == groups(want)
    assert {a for a, _ in found} == {a for a, _ in want}


def test_passage_whose_beginning_stands_twice():
    passage = np.arange(100, 156, dtype=np.uint64)
    other = np.concatenate([passage[:26], np.arange(500, 540, dtype=np.uint64), passage])
    assert stretches(passage, other, 46, 80) == [(0, 56, 66, 122, 1.0)]
    head = np.arange(10, dtype=np.uint64)
    assert stretches(np.concatenate([head, passage]), np.concatenate([head, other]), 46, 80) == [(10, 66, 76, 132, 1.0)]


def test_benchmark_passages_exact_and_edited(spark):
    rng = random.Random(9)
    item = text(rng, 40)
    texts = [text(rng, 30) + " " + item.upper() + " " + text(rng, 9), text(rng, 30) + " " + edited(rng, item, 0).replace(item.split()[-1], "end"), text(rng, 80), None, "", item + " " + item]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, weight double")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    got = {r.doc_id: r for r in contaminated_passages(df, items).collect()}
    assert {0, 5} <= set(got) <= {0, 1, 5} and (got[0].begin, got[0].end, got[0].similarity) == (30, 70, 1.0)


def test_edited_copy_of_a_repeated_benchmark_item(spark):
    rng = random.Random(12)
    # Made up: one question under three ids, and two others that share its first 40 words.
    words = text(rng, 60).split()
    copy = " ".join([*words[:50], "changed", *words[51:]])
    others = [(k, " ".join(words[:40]) + " " + text(rng, 20)) for k in (4, 5)]
    items = spark.createDataFrame([(k, " ".join(words)) for k in (1, 2, 3)] + others, "item_id long, text string")
    df = spark.createDataFrame([(0, text(rng, 30) + " " + copy + " " + text(rng, 9))], "doc_id long, text string")
    got = {r.item_id: (r.begin, r.end, round(r.similarity, 3)) for r in contaminated_passages(df, items).collect()}
    assert got == dict.fromkeys((1, 2, 3), (30, 90, 0.836))


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(2)
    pairs = [(i, a := text(rng, 60), a + " " + text(rng, 30)) for i in range(300)]
    df = spark.createDataFrame(pairs, "k long, a string, b string")
    a, b = (fingerprints(df, ["k"], c).withColumnRenamed("samples", f"s{c}") for c in "ab")
    same = fingerprints(df.selectExpr("k", "a as c"), ["k"], "c")
    near = a.join(b, "k").join(same, "k").select(likeness(F.col("sa"), F.col("sb")).alias("n"), (F.col("sa") == F.col("samples")).alias("equal")).toPandas()
    assert near.equal.all() and abs(near.n.mean() - 60 / 90) < 0.04
    assert near.n.std() < 0.06


def test_fingerprints_are_the_smallest_draws_of_the_words(spark):
    """Each row has its own, also if rows share a key."""
    df = spark.createDataFrame([(1, "one two two"), (1, "two"), (2, "one two two"), (3, None)], "k long, c string")
    found = [(r.k, r.samples) for r in fingerprints(df, ["k"], "c").collect()]
    assert found[0][1] == found[2][1] != found[1][1] and [k for k, _ in found] == [1, 1, 2, 3]
    u = [f"((shiftrightunsigned(xxhash64(term, 2 * k + {i}), {s}) & 2097151) + 0.5D) * {2.0**-21!r}D" for i, s in ((0, 0), (0, 21), (0, 42), (1, 0), (1, 21))]
    drawn = spark.sql("select xxhash64(w) as term, ln(n) as weight, explode(sequence(0, 127)) as k from values ('one', 1D), ('two', 2D) as t(w, n)")
    drawn = drawn.selectExpr("k", "weight", f"-ln({u[0]} * {u[1]}) as gamma", f"{u[2]} as u", f"ln(-ln({u[3]} * {u[4]})) as other")
    want = drawn.groupBy("k").agg(F.expr("hash(min(other - gamma * (floor(weight / gamma + u) - u + 1)))").alias("s")).orderBy("k").collect()
    assert found[0][1] == [r.s for r in want]


def test_next_text_follows_descending_ids(docs, rows):
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = sorted((str(r[0]), r[1] or "", order[(i + 1) % len(order)][1] or "") for i, r in enumerate(order))
    got = with_next_text(docs, "doc_id", "text", 6).collect()
    assert sorted((str(r.id), r.text, r.next_text) for r in got) == want


def test_toxicity_and_grades_on_held_out_texts(spark):
    rng = random.Random(4)
    data = []
    for i in range(600):
        words = text(rng, 60).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), "grubble" + rng.choice(["", "d", "r", "s."]))
        body = " ".join(words)
        data.append((i, body if i % 4 else "%% ".join(words), int(i % 3 == 0), int(i % 4 > 0)))
    df = spark.createDataFrame([*data, (9999, None, None, None), (9998, "", None, None)], "doc_id long, text string, toxic int, grade int")
    train, test = df.filter("doc_id % 5 > 0"), df.filter("doc_id % 5 = 0 or doc_id > 9000")
    scored = add_toxicity(test.drop("toxicity"), train_toxicity(train, train)).toPandas().set_index("doc_id")
    assert ((scored.toxicity >= 0.5) == (scored.toxic == 1)).mean() > 0.97 and scored.toxicity[9999] < 0.5
    spans = scored[scored.toxic == 1].iloc[0]
    assert all("grubble" in spans.text[s["begin"] : s["end"]] for s in spans.toxic_spans) and len(spans.toxic_spans) == 3
    graded = add_grades(test, train_grades(train, train)).toPandas().dropna(subset=["grade"])
    assert ((graded.expected_grade >= 0.5) == (graded.grade == 1)).mean() > 0.97


def test_pipeline_drops_what_counts_as_toxic(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "train_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "add_toxicity", lambda docs, model: docs.withColumn("toxicity", F.col("doc_id") / 10))
    docs = spark.range(10).selectExpr("id as doc_id", "'' as text")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf_dir).orderBy("doc_id").collect()] == [0, 1, 2]


def test_urls(spark):
    urls = ["http://a.com/x", "https://example.com/en/1", "http://www.example.com/en/1?q=://", "http://B.NET/es/", "http://net/fr/", "http://x.org/de/", None, "no scheme", "http://a.com"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(df, jobs.URL_RULES).orderBy("page_id").collect()]
    assert got[:5] == [("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("b.net", "/es/", "net/es/", "block"), ("net", "/fr/", "net/fr/", "block")]
    assert got[6][:3] == got[7][:3] == ("", "", None) and got[8][:3] == ("a.com", "", None)


def test_secret_candidates(spark):
    key = "AB12" * 5  # made up
    df = spark.createDataFrame([(1, f"key = {key} end", None), (2, None, "x"), (3, "plain words only", "x")], "doc_id long, text string, source string")
    (found,) = find_candidates(df).collect()
    assert (found.doc_id, found.begin, found.end, found.candidate) == (1, 6, 26, key)


def test_any_value_after_a_marker_is_a_candidate(spark):
    # Made-up passwords and tokens.
    texts = ["password: correct-horse-battery.", "PASSWORD=Tr0ub4dor&3, then", '{"secret": "two words!", "n": 1}', "token = 'x'", "no keys here", "key="]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = [(r.doc_id, r.candidate, texts[r.doc_id][r.begin : r.end]) for r in find_candidates(df).orderBy("doc_id", "begin").collect()]
    assert got == [(i, v, v) for i, v in enumerate(("correct-horse-battery", "Tr0ub4dor&3", "two words!", "x"))]


def test_dictionary_covers_strings_of_words(spark):
    df = spark.createDataFrame([(1, "Summer-holiday-2024 is near", "x"), (2, "a summer holiday, once", "x"), (3, None, "x")], "doc_id long, text string, source string")
    words = common_words(df)
    assert words == {"summer", "holiday"} and len(common_words(df, most=1)) == 1
    (found,) = find_candidates(df, dictionary=words).collect()
    assert found.candidate == "Summer-holiday-2024" and found.features[3] == 13 / 19


def test_line_job_digest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r.doc_id: r for r in jobs.document_line_dedup(spark, folder).filter("n_dropped = 0").collect()}
    texts = jobs.documents(spark, folder).select("doc_id", "text").collect()
    assert got and all(got[r.doc_id].kept_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in texts if r.doc_id in got)


def test_filter_holds_what_two_tasks_or_one_saw_twice(spark):
    def build(batches):
        seen = [(b.column(0).to_numpy().astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) for b in batches]
        yield from bits.task_filters(seen, 1 << 20)

    numbers = spark.range(0, 500, 1, 3).union(spark.range(400, 600, 1, 2)).union(spark.createDataFrame([(700,), (700,)], "id long").coalesce(1))
    again = bits.seen_again(numbers.mapInArrow(build, bits.SCHEMA), 1 << 20)
    hashes = (np.arange(701, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    assert np.flatnonzero(bits.contains(again, hashes)).tolist() == [*range(400, 500), 700]


def test_sets_without_a_likely_partner_leave_their_cluster():
    a, b, c = np.arange(12), np.arange(2, 14), np.array([0, 1, 50, 51])  # c shares two tokens with a, too few for 100 shingles
    n, alone = np.array([100, 100, 100]), np.zeros(3, dtype=bool)

    def found(pivots, side=alone):
        return with_partner([a, b, c], [np.full(len(t), p) for t, p in zip((a, b, c), pivots, strict=True)], n, side, 5, 80).tolist()

    assert found([5, 5, 5]) == [False, False, False]  # ten tokens in common, and eleven are needed
    b = np.arange(1, 13)
    assert found([5, 5, 5]) == [True, True, False]
    assert found([5, 5, 5], np.array([False, False, True])) == [False, False, False]  # a and b are of one block
    assert found([3, 3, 5]) == [False, False, False]  # they meet in the cluster of pivot 3


def test_common_tokens_shuffle_the_prefixes_once(spark):
    # Sets of ten tokens have a plain prefix of three; sets 5 and 5 are copies.
    data = [(5, [1, 2, 3, 4]), (5, [1, 2, 3, 4]), (7, [8, 3, 9, 1]), (9, [6, 7, 0, 4]), (2, [11, 12, 13, 9])]
    signed = spark.createDataFrame([(k, 10, p) for k, p in data] + [(None, 0, [])], "key long, n long, prefix array<long>")
    found = common_tokens(signed, 80)
    holders = {t: {k for k, p in data if t in p} for _, p in data for t in p}
    pivot = {t: min((k for k, p in data if t in p[:3]), default=None) for t in holders}
    want = [(k, 10, t, pivot[t] if t in p[:3] else NOWHERE) for k, p in data for t in p if len(holders[t]) > 1]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Window") == 1
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
