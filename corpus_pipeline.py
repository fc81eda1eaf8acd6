"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns the same columns; the last one
adds token ids. Stages are written as Parquet in the shared work folder and read again.

Documents may have any further columns, whatever their names. Rows are judged each by its own text, also
if they share an id or have none; of rows that agree in id and text one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.decontaminate import contaminated_passages
from geoweave.llm.jaccard_join import similar_documents
from geoweave.llm.jobs import TOXIC, documents, held_out, piece_model_path
from geoweave.llm.line_dedup import drop_repeated_lines
from geoweave.llm.pieces import add_token_ids
from geoweave.llm.toxicity import add_toxicity, train_toxicity
from geoweave.session import save, small_or_not, table_path

SENT_KEYS = 1_000_000  # rows to drop that are sent to every task; more are joined by a shuffle


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, rest), so that no column clashes with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct([docs[c] for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(0).alias("none")]).alias("rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> list[Column]:
    return [packed[c] if c in ("doc_id", "text") else packed["rest"][c].alias(c) for c in columns]


def _free(name: str, docs: DataFrame) -> str:
    """``name``, with as many ``_`` at the end as tell it from the columns of ``docs``."""
    return name if name.lower() not in map(str.lower, docs.columns) else _free(f"{name}_", docs)


def _row_key() -> Column:
    """Tells rows apart by id and text; of two keys the one with the smaller id is less, and one without an id greater."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))


def _rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose keys are ("left_semi") or are not ("left_anti") in the column ``key`` of ``keys``."""
    own = _free("key", docs)
    return docs.withColumn(own, _row_key()).join(small_or_not(keys.select(F.col("key").alias(own)), SENT_KEYS), own, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, trained on the labels, does not call toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out())
    model = train_toxicity(docs.select("doc_id", "text"), labels)
    kept = add_toxicity(_packed(docs), model).filter(F.col("toxicity") < TOXIC)
    return kept.select(_unpacked(kept, docs.columns))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that three or more of them share; ``n_chars`` follows the text."""
    done = drop_repeated_lines(_packed(docs))
    out = done.select(_unpacked(done, docs.columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its shingles: the one of the smallest id."""
    found, _ = save(similar_documents(docs.select(_row_key().alias("key"), "text"), "key"), "similar-documents")
    kept = _rows(docs, found.filter("key != component_id").select("key").distinct(), "left_anti").select(*docs.columns)
    repeated, _ = save(found.groupBy("key").count().filter("count > 1").select("key"), "repeated-rows")
    once = _rows(kept, repeated, "left_semi").dropDuplicates([_free("key", kept)])
    return _rows(kept, repeated, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage that is like a benchmark item."""
    leaks = contaminated_passages(docs.select(_row_key().alias("key"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")), "key")
    return _rows(docs, leaks.select("key").distinct(), "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids, ``ids``, and token count, ``n_tokens``.

    Where documents have columns of these names, those of the tokens get ``_`` at the end.
    """
    done = add_token_ids(_packed(docs), piece_model_path())
    count = (F.octet_length("ids") / 4).cast("long")
    return done.select(*_unpacked(done, docs.columns), F.col("ids").alias(_free("ids", docs)), count.alias(_free("n_tokens", docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole pipeline over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs, _ = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
