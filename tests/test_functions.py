"""Column expressions against known answers and NumPy references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.functions import hexgrid as H
from geoweave.functions import parsing as P
from geoweave.functions import projection as PR
from tests import reference as ref


def test_projection_known_answers(spark):
    df = spark.createDataFrame(
        [(-74.0, 40 + 10 / 60), (-73.9857, 40.7484), (180.0, 90.0)], "lon double, lat double"
    )
    x, y = PR.project_xy(F.col("lon"), F.col("lat"), 4326, 2263)
    ex, ey = PR.project_xy(F.col("lon"), F.col("lat"), 4326, 6933)
    rows = df.select(x.alias("x"), y.alias("y"), ex.alias("ex"), ey.alias("ey")).collect()
    assert rows[0]["x"] == pytest.approx(984250.0, abs=1e-6)
    assert rows[0]["y"] == pytest.approx(0.0, abs=1e-6)
    assert rows[1]["x"] == pytest.approx(988212.237, abs=1e-3)
    assert rows[1]["y"] == pytest.approx(211939.279, abs=1e-3)
    assert rows[2]["ex"] == pytest.approx(17367530.445, abs=1e-3)
    assert rows[2]["ey"] == pytest.approx(7342230.136, abs=1e-3)


def test_projection_round_trip_and_staged_form(spark):
    rng = np.random.default_rng(7)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(-74.3, -73.7, 200), rng.uniform(40.4, 41.0, 200))]
    df = spark.createDataFrame(pts, "lon double, lat double")
    staged = PR.with_projected_xy(df, "lon", "lat", 4326, 2263, "x", "y")
    back = PR.with_projected_xy(staged, "x", "y", 2263, 4326, "lon2", "lat2")
    eq = PR.with_projected_xy(df, "lon", "lat", 4326, 6933, "ex", "ey")
    eq_back = PR.with_projected_xy(eq, "ex", "ey", 6933, 4326, "lon3", "lat3")
    rows = back.join(eq_back, ["lon", "lat"]).collect()
    lon = np.array([r["lon"] for r in rows])
    lat = np.array([r["lat"] for r in rows])
    rx, ry = ref.lcc_2263(lon, lat)
    assert np.allclose([r["x"] for r in rows], rx, atol=1e-6)
    assert np.allclose([r["y"] for r in rows], ry, atol=1e-6)
    assert np.allclose([r["lon2"] for r in rows], lon, atol=1e-9)
    assert np.allclose([r["lat2"] for r in rows], lat, atol=1e-9)
    ex, ey = ref.cea_6933(lon, lat)
    assert np.allclose([r["ex"] for r in rows], ex, atol=1e-6)
    assert np.allclose([r["lon3"] for r in rows], lon, atol=1e-9)
    assert np.allclose([r["lat3"] for r in rows], lat, atol=1e-7)


def test_hex_cell_is_nearest_centre(spark):
    rng = np.random.default_rng(3)
    h = 1320.0
    xs = rng.uniform(-50000, 50000, 3000)
    ys = rng.uniform(-50000, 50000, 3000)
    # Odd rows: points exactly on a centre, negative coordinates, the origin.
    xs = np.concatenate([xs, [0.0, math.sqrt(3) / 2 * h, -3 * h]])
    ys = np.concatenate([ys, [0.0, h / 2, -7 * h]])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    df = df.withColumn("p", F.struct("x", "y"))
    rows = H.with_hex_cell(df, "p", h, "q", "r").collect()
    q = np.array([r["q"] for r in rows])
    r_ = np.array([r["r"] for r in rows])
    eq, er = ref.nearest_hex(np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows]), h)
    assert (q == eq).all() and (r_ == er).all()
    col_rows = df.select(H.hex_cell(F.col("x"), F.col("y"), h).alias("c")).collect()
    assert [(c["c"]["q"], c["c"]["r"]) for c in col_rows] == list(zip(q.tolist(), r_.tolist()))


def test_neighbour_reach():
    assert H.reach(2.0, 1.0) == 2
    assert len(H.neighbour_offsets(2)) == 19
    assert len(H.neighbour_offsets(5)) == 91


SQUARE_WITH_HOLE = [
    [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
    [(4.0, 4.0), (4.0, 6.0), (6.0, 6.0), (6.0, 4.0), (4.0, 4.0)],
    [(20.0, 0.0), (22.0, 0.0), (22.0, 2.0), (20.0, 2.0)],  # an open island ring
]


def _rings_df(spark, rings):
    return spark.createDataFrame([(rings,)], "rings array<array<struct<x:double,y:double>>>")


def test_containment_edges_holes_and_islands(spark):
    closed = [ref.close(r) for r in SQUARE_WITH_HOLE]
    pts = [(5.0, 5.0), (1.0, 1.0), (10.0, 5.0), (0.0, 0.0), (5.0, 10.0), (21.0, 1.0), (4.0, 5.0), (11.0, 5.0), (5.0, 0.0)]
    df = _rings_df(spark, SQUARE_WITH_HOLE).crossJoin(
        spark.createDataFrame(pts, "px double, py double")
    )
    edges = G.polygon_edges(G.close_rings(F.col("rings")))
    got = {
        (r["px"], r["py"]): r["inside"]
        for r in df.select("px", "py", G.edges_contain(edges, F.col("px"), F.col("py")).alias("inside")).collect()
    }
    want = ref.contains(closed, [p[0] for p in pts], [p[1] for p in pts])
    assert [got[p] for p in pts] == want.tolist()
    assert got[(5.0, 5.0)] is False and got[(4.0, 5.0)] is True and got[(21.0, 1.0)] is True


def test_area_orientation_and_repair(spark):
    df = _rings_df(spark, SQUARE_WITH_HOLE)
    out = G.with_oriented_rings(df, "rings", "oriented")
    out = G.with_region_area(out.withColumn("closed", G.close_rings(F.col("rings"))), "closed", "area")
    row = out.select("area", G.oriented_area(F.col("oriented")).alias("signed"), "oriented").first()
    assert row["area"] == pytest.approx(100 - 4 + 4)
    assert row["signed"] == pytest.approx(100 - 4 + 4)
    # Outer rings counter-clockwise, holes clockwise, first vertex kept.
    areas = [ref.ring_area([(p["x"], p["y"]) for p in ring]) for ring in row["oriented"]]
    assert areas[0] > 0 and areas[1] < 0 and areas[2] > 0
    assert (row["oriented"][1][0]["x"], row["oriented"][1][0]["y"]) == (4.0, 4.0)


def test_drop_repeated_vertices(spark):
    df = _rings_df(spark, [[(0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (1.0, 1.0), (0.0, 0.0)]])
    ring = df.select(G.drop_repeated_vertices(F.col("rings")[0]).alias("r")).first()["r"]
    assert [(p["x"], p["y"]) for p in ring] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]


def test_text_parsers(spark):
    # Made-up coordinate and date text covering the malformed forms.
    rows = [
        (" 1.5 ", "2.25", "2024-03-01 12:30:00", "2024-03-01", "0930"),
        ("n/a", "1", "2024-03-01T06:00:00Z", "3/7/2024 ", "2400"),
        ("NaN", "1", "07/03/2024 1845", "2024-02-30", None),
        ("Infinity", "1", "2024-03-01T06:00:00", "2024/03/01", "12"),
        ("1,5", "1", None, None, "1260"),
        ("", None, "bad", "13/1/2024", "0000"),
    ]
    df = spark.createDataFrame(rows, "lon string, lat string, t string, d string, hm string")
    out = df.select(
        P.point_from_text(F.col("lon"), F.col("lat")).alias("p"),
        P.parse_observation_time(F.col("t")).cast("string").alias("t"),
        P.parse_sighting_date(F.col("d")).cast("string").alias("d"),
        P.sighting_time(F.col("d"), F.col("hm")).cast("string").alias("st"),
    ).collect()
    assert out[0]["p"]["x"] == 1.5 and out[0]["p"]["y"] == 2.25
    assert all(r["p"] is None for r in out[1:])
    assert [r["t"] for r in out] == [
        "2024-03-01 12:30:00",
        "2024-03-01 06:00:00",
        "2024-03-07 18:45:00",
        None,
        None,
        None,
    ]
    assert [r["d"] for r in out] == ["2024-03-01", "2024-03-07", None, None, None, None]
    assert out[0]["st"] == "2024-03-01 09:30:00" and out[1]["st"] == "2024-03-07 00:00:00"
