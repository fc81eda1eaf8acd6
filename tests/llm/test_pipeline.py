"""The whole preparation of a small corpus, with repeated rows, shared ids and columns of any name."""

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from geoweave.llm.jobs import piece_model_path


pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer models")


def words(seed, n):
    """Made-up text of ``n`` words out of fifty."""
    return " ".join(random.Random(seed).choices([f"plain{i}" for i in range(50)], k=n))


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = words(77, 9)
    rows = [
        (1, words(1, 60)),
        (1, words(1, 60)),  # the same row again
        (2, words(1, 59) + " other"),  # a near copy of document 1
        (3, words(3, 40)),
        (3, words(4, 40) + " " + words(900, 30)),  # another text of the same id, with a benchmark item
        (5, words(5, 30) + " vile scum " + words(6, 30)),  # stands for a toxic text
        (None, words(6, 30)),
        (None, words(6, 30)),
        (7, None),
        (8, ""),
        *[(k, f"{shared}\n{words(k, 20)}") for k in (10, 11, 12)],
    ]
    # Columns that have the names of what the stages add.
    extra = "toxicity string, toxic_spans string, n_lines string, n_dropped string, ids string, decoded string, n_tokens string, _key string, rest string, key string"
    names = [c.split()[0] for c in extra.split(", ")]
    docs = spark.createDataFrame([(i, t, len(t or ""), *names) for i, t in rows], f"doc_id long, text string, n_chars int, {extra}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, words(900, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Ids 100 and more are labelled examples outside the corpus' own rows, all made up.
    toxic = [(i, words(i, 20) + " vile scum " + words(i + 1000, 20)) for i in range(100, 600, 5)]
    clean = [(i, words(i, 40)) for i in range(100, 600) if i % 5]
    more = spark.createDataFrame([(i, t, len(t), *names) for i, t in toxic + clean], docs.schema)
    more.write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100, 600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return names, corpus_pipeline.run(spark, folder)


def test_pipeline_from_end_to_end(prepared):
    names, out = prepared
    rows = out.collect()
    own = [r for r in rows if r.doc_id is None or r.doc_id < 100]
    kept = sorted(((r.doc_id or 0, r.text) for r in own), key=str)
    want = [(0, words(6, 30)), (1, words(1, 60)), (3, words(3, 40)), (7, None), (8, ""), (10, words(10, 20)), (11, words(11, 20)), (12, words(77, 9) + "\n" + words(12, 20))]
    assert kept == sorted(want, key=str)
    assert {r.doc_id for r in rows if r.doc_id and r.doc_id >= 100} == {i for i in range(100, 600) if i % 5}
    assert all(r[c] == c for r in rows for c in names)
    assert all(r.n_chars == len(r.text or "") for r in own if r.text is not None)
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    for r in rows:
        ids = model.encode(r.text or "", add_bos=True, add_eos=True)
        assert r["n_tokens_"] == len(ids) and r["ids_"] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_stages_on_no_documents(spark, prepared, tmp_path):
    _, out = prepared
    none = out.drop("ids_", "n_tokens_").limit(0)
    spark.createDataFrame([(1, words(900, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).isEmpty()
