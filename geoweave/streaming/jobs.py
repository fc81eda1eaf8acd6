"""Streaming jobs: running bin counts, daily windows, silent storms, ingest, current versions, density.

Every job reads its table as a stream (any batching gives the same final
result), runs until the input available now is consumed, and returns the
table it maintains. ``landing`` names a folder that files arrive in (by
default the table itself is the stream) and ``base`` the folder of the
maintained table and its checkpoint (by default a fresh one); calling a job
again with the same ``base`` resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.geometry import GEOMETRY_NAME
from geoweave.functions.parsing import parse_observation_time, sighting_time
from geoweave.operators.bins import assign_bins, calculate_density
from geoweave.plans.common import STATE_PLANE
from geoweave.plans.icebergs import _good_xy
from geoweave.plans.storms import STORM_BIN_MILES, _located
from geoweave.plans.tree_bins import BIN_MILES, RADIUS_MILES
from geoweave.plans.tree_layers import tree_reasons
from geoweave.operators.project import project
from geoweave.operators.silences import merge_spells, silences, to_spells
from geoweave.session import discard, new_path, path_kind
from geoweave.sources.layers import attach_point
from geoweave.streaming.upserts import stream_table, upsert_job, use_rocksdb


def storm_obs_stream_hex_counts(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None
) -> DataFrame:
    """Running count of distinct documents per 10-mile hexagon.

    Re-delivered documents are dropped against the state of every doc_id
    seen so far, so a document counts once however often it arrives.
    """
    docs = stream_table(spark, data_dir, "storm_obs", landing=landing).dropDuplicates(["doc_id"])
    binned, _, _ = assign_bins(_located(docs), STORM_BIN_MILES, "miles")
    counts = binned.groupBy("bin_q", "bin_r").agg(F.count(F.lit(1)).alias("obs"))
    return upsert_job(spark, counts, ["bin_q", "bin_r"], "storm_stream_bins", base)


# How long after a day ends its window still accepts observations.
DAILY_WINDOW_LATENESS = "2 days"


def storm_obs_stream_daily_windows(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None
) -> DataFrame:
    """Observations per basin in daily event-time windows; too-late observations are dropped.

    The watermark trails the latest observation time by two days; an
    observation older than that when it arrives no longer changes its
    window, and windows behind the watermark leave the state.
    """
    docs = stream_table(spark, data_dir, "storm_obs", landing=landing).dropDuplicates(["doc_id"])
    # Watermarks need an instant: the wall-clock time is read as UTC, which
    # keeps day windows on wall-clock midnights whatever the session zone.
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', _t)")
    timed = docs.withColumn("_t", parse_observation_time(F.col("iso_time"))).withColumn(
        "obs_time", F.timestamp_micros(micros)
    )
    timed = timed.where(F.col("obs_time").isNotNull()).withWatermark("obs_time", DAILY_WINDOW_LATENESS)
    counts = timed.groupBy(F.window("obs_time", "1 day").alias("w"), F.upper("basin").alias("basin")).agg(
        F.count(F.lit(1)).alias("obs")
    )
    flat = counts.select(
        "basin",
        _wall(F.col("w.start")).alias("window_start"),
        _wall(F.col("w.end")).alias("window_end"),
        "obs",
    )
    return upsert_job(spark, flat, ["basin", "window_start"], "storm_stream_daily", base)


def _wall(instant):
    """Back from an instant read as UTC to the wall-clock time it stood for."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_micros(instant) / 1_000_000)


# A storm without an observation for this long is reported as silent.
SILENCE_HOURS = 12


def storm_stream_silence(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Storms that fall silent for 12 hours while their observations stream in.

    Each batch merges its observation times into the spells kept so far, so a late row splits, shortens or
    removes a silence however late it comes. What a batch newly finds silent is written to
    ``flags/batch=N`` under ``base``, once for each silence, also after a restart. The result is the
    silences that stand once all rows have arrived.
    """
    base = base or new_path(spark, "storm_silence")
    docs = stream_table(spark, data_dir, "storm_obs", max_files, landing)
    timed = docs.select("storm_id", parse_observation_time(F.col("iso_time")).alias("t")).where("t is not null")
    schema = "storm_id string, since timestamp_ntz, until timestamp_ntz"
    kept, written = f"{base}/spells", []

    def spells(batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{kept}/batch={batch_id}") if batch_id >= 0 else spark.createDataFrame([], schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before, path = spells(batch_id - 1), f"{kept}/batch={batch_id}"
        new = to_spells(batch, "storm_id", "t", SILENCE_HOURS)
        merge_spells(before.unionByName(new), "storm_id", SILENCE_HOURS).write.mode("overwrite").parquet(path)
        now, then = (silences(s, "storm_id", SILENCE_HOURS) for s in (spells(batch_id), before))
        fresh = now.join(then.select("storm_id", "silent_since"), ["storm_id", "silent_since"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{base}/flags/batch={batch_id}")
        written.append(path)
        if len(written) > 2:  # a replayed batch needs the one before it
            discard(spark, written.pop(0))

    query = timed.writeStream.option("checkpointLocation", f"{base}/_checkpoint").foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    # Spells only grow, so the last batch has some if any batch has.
    last = None if path_kind(spark, kept) == "nothing" else spark.read.schema(f"{schema}, batch int").parquet(kept).agg(F.max("batch")).first()[0]
    return silences(spells(-1 if last is None else last), "storm_id", SILENCE_HOURS)


def tree_census_stream_ingest(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None
) -> DataFrame:
    """Validate streamed census files into the point layer or quarantine, exactly once.

    Each batch writes its valid rows and its quarantined rows into folders
    named by batch id; a replayed batch overwrites its own folders.
    """
    use_rocksdb(spark)
    base = base or new_path(spark, "tree_stream_ingest")
    stream = stream_table(spark, data_dir, "tree_census", landing=landing)
    checked = tree_reasons(spark, data_dir, stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = attach_point(batch.where(F.col("reason").isNull()).drop("reason"), "longitude", "latitude")
        good.write.mode("overwrite").parquet(f"{base}/layer/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{base}/quarantine/batch={batch_id}"
        )
        batch.unpersist()

    query = (
        checked.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    layer = _read_if_written(spark, f"{base}/layer")
    held = _read_if_written(spark, f"{base}/quarantine")
    kinds = {f.name: f.dataType for f in stream.schema.fields}
    out = spark.createDataFrame([], T.StructType([*(T.StructField(c, kinds[c]) for c in ("tree_id", "recorded_at")), T.StructField("reason", T.StringType())]))
    if layer is not None:
        out = out.unionByName(layer.select("tree_id", "recorded_at", F.lit(None).cast("string").alias("reason")))
    if held is not None:
        out = out.unionByName(held.select("tree_id", "recorded_at", "reason"))
    return out


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no batch has written it. A table that cannot be read is an error."""
    return spark.read.parquet(path) if path_kind(spark, path) == "folder" else None


def tree_census_stream_current(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None
) -> DataFrame:
    """Current version per tree kept by a streaming max over (recorded_at, values).

    An older version arriving late cannot replace a newer one, and a
    replayed batch changes nothing.
    """
    stream = stream_table(spark, data_dir, "tree_census", landing=landing)
    latest = stream.groupBy("tree_id").agg(F.max(F.struct("recorded_at", "status", "health")).alias("v"))
    flat = latest.select("tree_id", "v.recorded_at", "v.status", "v.health")
    return upsert_job(spark, flat, ["tree_id"], "tree_stream_current", base)


def iceberg_stream_latest_position(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None
) -> DataFrame:
    """Latest known position per iceberg as reports stream in (ties: larger sighting_id)."""
    stream = stream_table(spark, data_dir, "iceberg_sightings", landing=landing)
    g = F.col("geometry")
    usable = stream.where(F.col("ICEBERG_NUMBER").isNotNull() & _good_xy(g)).select(
        "ICEBERG_NUMBER",
        "sighting_id",
        sighting_time(F.col("SIGHTING_DATE"), F.col("SIGHTING_TIME")).alias("sighted_at"),
        g["x"].alias("longitude"),
        g["y"].alias("latitude"),
    ).where(F.col("sighted_at").isNotNull())
    latest = usable.groupBy("ICEBERG_NUMBER").agg(
        F.max(F.struct("sighted_at", "sighting_id", "longitude", "latitude")).alias("v")
    )
    flat = latest.select("ICEBERG_NUMBER", "v.sighting_id", "v.sighted_at", "v.longitude", "v.latitude")
    return upsert_job(spark, flat, ["ICEBERG_NUMBER"], "iceberg_stream_latest", base)


def tree_density_stream(
    spark: SparkSession, data_dir: str, landing: str | None = None, base: str | None = None
) -> DataFrame:
    """Citywide quarter-mile density kept current as records stream in.

    Density is a sum of kernel weights per bin, so each batch adds its
    contribution to the bin's running total in the state store.
    """
    stream = stream_table(spark, data_dir, "tree_census", landing=landing).select("longitude", "latitude")
    pts = attach_point(stream, "longitude", "latitude")
    pts = project(pts.where(F.col(f"`{GEOMETRY_NAME}`").isNotNull()), STATE_PLANE)
    dens = calculate_density(
        pts,
        bin_size=BIN_MILES,
        bin_size_unit="Miles",
        radius=RADIUS_MILES,
        radius_unit="Miles",
        area_units="SquareMiles",
    ).select("bin_q", "bin_r", "density")
    return upsert_job(spark, dens, ["bin_q", "bin_r"], "tree_stream_density", base)
