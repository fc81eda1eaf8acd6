"""Jobs over the text tables: each applies one operator to a whole table and returns its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.decontaminate import contaminated_passages
from geoweave.llm.fingerprints import fingerprint_text, fingerprints, likeness
from geoweave.llm.jaccard_join import similar_documents
from geoweave.llm.line_dedup import drop_repeated_lines
from geoweave.llm.mixing import mix_sources
from geoweave.llm.passages import repeated_passages
from geoweave.llm.pieces import add_token_ids
from geoweave.llm.quality import add_grades, train_grades
from geoweave.llm.search import search
from geoweave.llm.secrets import common_words, find_candidates, format_labels, judge, train_secret_filter
from geoweave.llm.toxicity import add_toxicity, train_toxicity
from geoweave.llm.url_rules import filter_urls
from geoweave.session import save, table_path

PIECE_MODEL = "piece_bpe_32k.model"
TOXIC = 0.3  # score from which a document counts as toxic


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they decode to."""
    done = add_token_ids(documents(spark, data_dir).select("doc_id", "text"), piece_model_path())
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document before and after dropping lines that three or more documents share."""
    done = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 per cent of their five-word shingles, each named by its smallest id."""
    return similar_documents(documents(spark, data_dir))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labels of documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out())
    scored = add_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        "toxic_spans",
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected fitness of each document for training, and whether it is worth keeping.

    Ratings have three grades: poor text, good text that is toxic, and good clean text. A document is
    kept if it is more likely than not to be of the first grade above poor.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out())
    ratings = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2).alias("grade"))
    graded = add_grades(docs, train_grades(docs, ratings))
    good = F.coalesce(F.get("at_least", F.lit(0)), F.lit(0.0))
    return graded.select(
        "doc_id",
        "expected_grade",
        good.alias("p_good"),
        F.coalesce(F.get("at_least", F.lit(1)), F.lit(0.0)).alias("p_good_and_clean"),
        (good >= 0.5).alias("keep"),
    )


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the listed rules or by rules mined from them."""
    return filter_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url"), URL_RULES)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items found in documents, exact or edited."""
    return contaminated_passages(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string in the documents with its chance to be a secret, learnt from documents that are not held out."""
    docs = documents(spark, data_dir)
    found, _ = save(find_candidates(docs, dictionary=common_words(docs)), "candidates")
    judged = judge(found, train_secret_filter(found.filter(~held_out()).withColumn("is_secret", format_labels())))
    return judged.select("doc_id", "begin", "end", "candidate", "score", (F.col("score") >= 0.5).alias("is_secret"))


def version_fingerprints(placed: DataFrame) -> DataFrame:
    """Fingerprints of each document's text and of its ``edited`` version, with how alike they and the next document are.

    ``placed`` comes from ``with_next_text``, with the column ``edited``.
    """
    facts = ["bucket", "place", "id", "n_chars", "next_bucket", "next_place", "edited_sha256"]
    both = placed.withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
    sides = both.selectExpr(*facts, "inline(array(struct(0 as side, text as words), struct(1 as side, edited as words)))")
    own, edited = (F.max(F.when(F.col("side") == side, F.col("samples"))) for side in (0, 1))
    table, _ = save(fingerprints(sides, [*facts, "side"], "words").groupBy(*facts).agg(own.alias("samples"), edited.alias("edited_samples")), "fingerprints")
    following = table.select(F.col("bucket").alias("next_bucket"), F.col("place").alias("next_place"), F.col("samples").alias("following"))
    return table.join(following, ["next_bucket", "next_place"]).select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        fingerprint_text(F.col("samples")).alias("fingerprint"), fingerprint_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"), likeness(F.col("samples"), F.col("following")).alias("near_next"),
    )


MIX_WEIGHTS = (3.0, 1.0, 2.0)  # of sources in order of their names, repeating
MIX_SHARE = 1.5  # words of the mix for each word of the documents


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document, with sources weighted 3 to 1 to 2 by name."""
    docs = documents(spark, data_dir)
    names = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s))
    mixed = mix_sources(docs, {s: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, s in enumerate(names)}, MIX_SHARE)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by the words they share."""
    return search(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
