"""Streaming jobs end equal to the batch jobs that compute the same table."""

import pytest

from geoweave.plans import tree_bins, tree_records
from geoweave.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_current_equals_batch(spark, sf_dir):
    cols = ["tree_id", "recorded_at", "status", "health"]
    assert _rows(jobs.tree_census_stream_current(spark, sf_dir), cols) == _rows(
        tree_records.tree_census_current(spark, sf_dir), cols
    )


def test_stream_density_equals_batch(spark, sf_dir):
    got = {(r["bin_q"], r["bin_r"]): r["density"] for r in jobs.tree_density_stream(spark, sf_dir).collect()}
    want = {(r["bin_q"], r["bin_r"]): r["density"] for r in tree_bins.tree_density_citywide(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_current_table_resumes_and_ignores_older_versions(spark, sf_dir, tmp_path):
    census = spark.read.parquet(f"{sf_dir}/tree_census.parquet")
    newer = census.where("recorded_at >= '2025-01-01'")
    older = census.where("recorded_at < '2025-01-01'")
    landing = str(tmp_path / "landing")
    base = str(tmp_path / "current")
    newer.coalesce(1).write.mode("append").parquet(landing)
    jobs.tree_census_stream_current(spark, sf_dir, landing=landing, base=base)
    older.coalesce(1).write.mode("append").parquet(landing)
    got = jobs.tree_census_stream_current(spark, sf_dir, landing=landing, base=base)
    cols = ["tree_id", "recorded_at", "status", "health"]
    assert _rows(got, cols) == _rows(tree_records.tree_census_current(spark, sf_dir), cols)
