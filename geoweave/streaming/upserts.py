"""Keyed tables kept current by a stream, with exactly-once updates.

The stream's state (what has been seen, the running aggregate per key)
lives in Spark's state store inside the query checkpoint, so a restart
resumes where the last committed batch ended. Each micro-batch writes the
rows it changed into a folder of its own, named by batch id, with an
overwrite: a batch replayed after a failure rewrites the same folder and
changes nothing. Readers take the latest row of each key across batch
folders (merge on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoweave.operators.versions import latest_per_key
from geoweave.session import new_path, path_kind

# Large states belong on local disk of the executors, not in their heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None, landing: str | None = None
) -> DataFrame:
    """Table ``name`` read as a file stream with the schema declared by ``data_dir``.

    Without ``landing`` the stream is the table in ``data_dir``, one file or a folder of part files;
    with it, every Parquet file that lands in that folder, in arrival order. ``max_files`` bounds the
    files of one batch; without it a batch takes all there are.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if landing is not None:
        return reader.parquet(landing)
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_upserts(
    updates: DataFrame,
    out: str,
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Run ``updates`` until the available input is consumed, one folder per batch under ``out``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """Latest row of every key across the batch folders."""
    rows = spark.read.parquet(out)
    return latest_per_key(rows, key, ["batch"]).drop("batch")


def upsert_job(
    spark: SparkSession, updates: DataFrame, key: list[str], name: str, base: str | None = None
) -> DataFrame:
    """Run a keyed update stream over the input available now and return the current table.

    A fresh ``base`` folder is taken unless one is given; running again with
    the same ``base`` resumes from its checkpoint.
    """
    use_rocksdb(spark)
    base = base or new_path(spark, name)
    run_upserts(updates, f"{base}/table", f"{base}/_checkpoint")
    return read_current(spark, f"{base}/table", key)
