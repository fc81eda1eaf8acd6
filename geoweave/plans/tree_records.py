"""Census record jobs: current versions, merges, changes, progress, lateness and quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.geometry import valid_lonlat
from geoweave.operators.versions import consecutive_changes, latest_per_key, upsert
from geoweave.plans.common import table
from geoweave.session import new_path
from geoweave.sources.layers import write_table

CURRENT_COLUMNS = ["tree_id", "recorded_at", "status", "health", "spc_common", "longitude", "latitude"]


def current_trees(df: DataFrame, columns: list[str], count_versions: str | None = None) -> DataFrame:
    return latest_per_key(df.select(*columns), ["tree_id"], ["recorded_at"], count_versions)


def _write_keyed(df: DataFrame, path: str, key: str = "tree_id") -> str:
    """Write a table keyed by ``key``: rows clustered and sorted by key within each file."""
    return write_table(df.repartition(key).sortWithinPartitions(key), path)


def tree_census_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every tree (latest recorded_at) with its number of versions."""
    cur = current_trees(table(spark, data_dir, "tree_census"), CURRENT_COLUMNS, "versions")
    path = _write_keyed(cur, new_path(spark, "tree_current"))
    return spark.read.parquet(path)


# First record time of the later batch in the merge job.
MERGE_CUTOFF = "2025-06-01 00:00:00"


def tree_census_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current layer from an earlier batch, then upsert a later batch into it.

    The base layer and the merged layer are written to their own folders;
    a rerun after a stop recomputes the merge from the stored base and the
    delta, so it can neither duplicate nor lose a tree.
    """
    cols = ["tree_id", "recorded_at", "status", "health"]
    raw = table(spark, data_dir, "tree_census").select(*cols)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    base = raw.where(F.col("recorded_at") < cutoff)
    delta = raw.where(F.col("recorded_at") >= cutoff)
    base_path = _write_keyed(current_trees(base, cols), new_path(spark, "tree_base"))
    stored = spark.read.parquet(base_path)
    merged_path = _write_keyed(
        upsert(stored, delta, ["tree_id"], ["recorded_at"]), new_path(spark, "tree_merged")
    )
    return spark.read.parquet(merged_path)


def tree_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive versions of each tree (null counts as a value)."""
    versions = table(spark, data_dir, "tree_census").select("tree_id", "recorded_at", "status")
    versions = versions.dropDuplicates(["tree_id", "recorded_at"])
    return consecutive_changes(
        versions, "tree_id", "recorded_at", "status", F.trunc(F.to_date("recorded_at"), "month")
    )


def tree_survey_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trees first surveyed per recorded borough and week, with a running total.

    A tree counts in the week of its earliest created_at, under the
    borough of that row (smallest name on a tie). The running total is a
    window over one borough's weeks, which stays small.
    """
    df = table(spark, data_dir, "tree_census")
    first = df.groupBy("tree_id").agg(F.min(F.struct("created_at", "boroname")).alias("f"))
    d = F.to_date(F.col("f.created_at"))
    week = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    weekly = first.groupBy(F.col("f.boroname").alias("boroname"), week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("trees")
    )
    w = Window.partitionBy("boroname").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative", F.sum("trees").over(w))


def late_tree_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records entered more than 30 days after the survey, per recorded borough and survey month."""
    df = table(spark, data_dir, "tree_census")
    delay_us = F.expr("timestampdiff(MICROSECOND, created_at, recorded_at)")
    month = F.trunc(F.to_date("created_at"), "month")
    return df.groupBy("boroname", month.alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us > F.lit(30 * 86400 * 1_000_000)).alias("late"),
        F.max(delay_us / F.lit(86400.0 * 1_000_000)).alias("max_delay_days"),
    )


def top_blocks_dead_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 survey blocks with the most non-living records (ties: smaller block_id).

    Counting is a partial aggregate; the top 20 is a bounded top-k that
    keeps 20 rows per partition before the final merge.
    """
    df = table(spark, data_dir, "tree_census")
    not_alive = F.col("status").isNotNull() & (F.col("status") != "Alive")
    per_block = df.groupBy("block_id").agg(
        F.count_if(not_alive).alias("dead"), F.count(F.lit(1)).alias("_all")
    ).where(F.col("dead") > 0)
    top = per_block.orderBy(F.col("dead").desc(), F.col("block_id").asc()).limit(20)
    w = Window.orderBy(F.col("dead").desc(), F.col("block_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "block_id",
        "dead",
        (F.col("dead") / F.col("_all")).alias("share"),
    )


def _column_profile(df: DataFrame, field: T.StructField) -> DataFrame:
    """(column, rows, nulls, nans, distinct) of one column."""
    value, n = F.col("value"), F.col("n")
    nan = F.isnan(value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.lit(False)
    none = F.lit(0).cast("bigint")
    values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        F.coalesce(F.sum("n"), none).alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), none).alias("nulls"),
        F.coalesce(F.sum(F.when(nan, n)), none).alias("nans"),
        F.count(value).alias("distinct"),
    ).select(F.lit(field.name).alias("column"), "rows", "nulls", "nans", "distinct")


def tree_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the census: rows, nulls, NaN values and exact distinct non-null values.

    Each column is counted by its values alone, so a task holds the values of one column at a time.
    The profile is written next to the loaded layer, then read back.
    """
    df = table(spark, data_dir, "tree_census")
    profile = reduce(DataFrame.unionByName, [_column_profile(df, f) for f in df.schema.fields])
    path = write_table(profile, new_path(spark, "tree_census_profile"))
    return spark.read.parquet(path)


def tree_sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Bernoulli one-percent sample of located tree rows for a preview map."""
    df = table(spark, data_dir, "tree_census").select("tree_id", "longitude", "latitude")
    pts = df.where(valid_lonlat(F.col("longitude"), F.col("latitude")))
    return pts.sample(withReplacement=False, fraction=0.01)


def approx_dbh_quantiles_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trunk diameter per species.

    Quantile sketches (relative rank error 1/10000) merge before the
    shuffle, so a dominant species needs no more memory than a rare one.
    """
    df = table(spark, data_dir, "tree_census").where(F.col("tree_dbh").isNotNull())
    q = F.percentile_approx("tree_dbh", [0.5, 0.9], 10000)
    return df.groupBy("spc_common").agg(F.count(F.lit(1)).alias("trees"), q.alias("q")).select(
        "spc_common",
        "trees",
        F.col("q")[0].cast("int").alias("dbh_p50"),
        F.col("q")[1].cast("int").alias("dbh_p90"),
    )


# Reference SQL (DuckDB) for the record jobs, over the raw tables.

TREE_CENSUS_CURRENT_SQL = """
WITH ranked AS (
  SELECT tree_id, recorded_at, status, health, spc_common, longitude, latitude,
         row_number() OVER (PARTITION BY tree_id ORDER BY recorded_at DESC) AS rn
  FROM tree_census
), versions AS (
  SELECT tree_id, count(DISTINCT recorded_at) AS versions FROM tree_census GROUP BY tree_id
)
SELECT r.tree_id, r.recorded_at, r.status, r.health, r.spc_common, r.longitude, r.latitude,
       CAST(v.versions AS BIGINT) AS versions
FROM ranked r JOIN versions v USING (tree_id)
WHERE r.rn = 1
"""

TREE_STATUS_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT tree_id, recorded_at, status FROM tree_census),
p AS (
  SELECT tree_id, recorded_at, status,
         lag(status) OVER w AS prev_status, lag(recorded_at) OVER w AS prev_at
  FROM v WINDOW w AS (PARTITION BY tree_id ORDER BY recorded_at)
)
SELECT tree_id, prev_status AS from_status, status AS to_status, recorded_at AS changed_at
FROM p WHERE prev_at IS NOT NULL AND prev_status IS DISTINCT FROM status
"""

TREE_SURVEY_PROGRESS_SQL = """
WITH f AS (SELECT tree_id, min(created_at) AS first_at FROM tree_census GROUP BY tree_id),
b AS (
  SELECT t.tree_id, min(t.boroname) AS boroname, f.first_at
  FROM tree_census t JOIN f ON t.tree_id = f.tree_id AND t.created_at = f.first_at
  GROUP BY t.tree_id, f.first_at
),
w AS (
  SELECT boroname, CAST(date_trunc('week', first_at) AS DATE) AS week_start, count(*) AS trees
  FROM b GROUP BY 1, 2
)
SELECT boroname, week_start, CAST(trees AS BIGINT) AS trees,
       CAST(sum(trees) OVER (PARTITION BY boroname ORDER BY week_start
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM w
"""

LATE_TREE_RECORDS_SQL = """
SELECT boroname, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) AS records,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(created_at) > CAST(30 AS BIGINT) * 86400 * 1000000) AS late,
       max((epoch_us(recorded_at) - epoch_us(created_at)) / 86400e6) AS max_delay_days
FROM tree_census GROUP BY 1, 2
"""

TOP_BLOCKS_DEAD_TREES_SQL = """
WITH per AS (
  SELECT block_id,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Alive') AS dead,
         count(*) AS total
  FROM tree_census GROUP BY block_id
)
SELECT CAST(row_number() OVER (ORDER BY dead DESC, block_id) AS INTEGER) AS rank,
       block_id, dead, dead / total AS share
FROM per WHERE dead > 0
ORDER BY dead DESC, block_id LIMIT 20
"""
