"""Silent storms, streamed in any order, against one pass over sorted times."""

import datetime as dt

from geoweave.functions.parsing import parse_observation_time
from geoweave.plans.common import table
from geoweave.streaming.jobs import storm_stream_silence

GAP = dt.timedelta(hours=12)


def expected(rows):
    times = {}
    for storm, t in rows:
        times.setdefault(storm, set()).add(t)
    latest = max(t for ts in times.values() for t in ts)
    out = set()
    for storm, ts in times.items():
        ts = sorted(ts)
        out |= {(storm, a, b) for a, b in zip(ts, ts[1:]) if b - a >= GAP}
        if latest - ts[-1] >= GAP:
            out.add((storm, ts[-1], None))
    return out


def test_late_rows_and_restarts(spark, sf_dir, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "job")
    # Made-up deliveries: B goes on while A is silent; then rows of A arrive late, one of them within its silence.
    deliveries = [
        [("A", "2020-01-01 00:00:00"), ("B", "2020-01-01 00:00:00"), ("B", "2020-01-02 00:00:00"), ("A", "soon")],
        [("A", "2020-01-03T00:00:00Z")],
        [("A", "01/01/2020 1159"), ("A", "2020-01-01 20:00:00")],
        [("A", "2019-12-01 00:00:00"), ("B", "2020-01-01 12:00:00")],
    ]
    seen, flags = [], set()
    for rows in deliveries:
        batch = spark.createDataFrame(rows, "storm_id string, iso_time string")
        batch.coalesce(1).write.mode("append").parquet(landing)
        seen += [(r.storm_id, r.t) for r in batch.select("storm_id", parse_observation_time(batch.iso_time).alias("t")).where("t is not null").collect()]
        for _ in range(2):  # the second start finds nothing new
            got = [tuple(r) for r in storm_stream_silence(spark, sf_dir, landing, base).collect()]
            assert len(got) == len(set(got)) and set(got) == expected(seen)
        told = [(r.storm_id, r.silent_since) for r in spark.read.parquet(f"{base}/flags").collect()]
        assert len(told) == len(set(told)) and flags <= set(told) and {g[:2] for g in got} <= set(told)
        flags = set(told)
    assert ("A", dt.datetime(2020, 1, 1)) in flags and ("A", dt.datetime(2020, 1, 1)) not in {g[:2] for g in got}


def test_any_batching_gives_the_same_silences(spark, sf_dir, odd_dir, tmp_path):
    for n, folder in enumerate((sf_dir, odd_dir)):
        obs = table(spark, folder, "storm_obs")
        rows = [(r.storm_id, r.t) for r in obs.select("storm_id", parse_observation_time(obs.iso_time).alias("t")).where("t is not null").collect()]
        landing = f"{tmp_path}/landing-{n}"
        obs.repartition(5).write.parquet(landing)
        for got in (storm_stream_silence(spark, folder), storm_stream_silence(spark, folder, landing, max_files=1)):
            assert {tuple(r) for r in got.collect()} == expected(rows) and got.count() == len(expected(rows))
