"""Clustering jobs against brute-force answers."""

import os

import numpy as np
import pandas as pd


def _brute_dbscan(x, y, w, eps, min_pts):
    d2 = (x[:, None] - x[None, :]) ** 2 + (y[:, None] - y[None, :]) ** 2
    near = d2 <= eps * eps
    core = (near * w[None, :]).sum(axis=1) >= min_pts
    label = np.arange(len(x))
    changed = True
    while changed:
        changed = False
        for i in np.where(core)[0]:
            nb = np.where(near[i] & core)[0]
            m = label[nb].min()
            if (label[nb] > m).any():
                label[nb] = m
                changed = True
    return near, core, label


def test_dbscan_hot_spot_against_brute_force(spark):
    from geoweave.operators.dbscan import dbscan

    # Made-up points: a crowded spot, a ring of points around it at varied
    # distances, a second crowded spot just out of reach, and scattered noise.
    rng = np.random.default_rng(11)
    hot = rng.normal(0, 20, size=(400, 2))
    ring_r = rng.uniform(150, 420, 120)
    ring_a = rng.uniform(0, 2 * np.pi, 120)
    ring = np.c_[ring_r * np.cos(ring_a), ring_r * np.sin(ring_a)]
    far = rng.normal(0, 15, size=(60, 2)) + [900.0, 0.0]
    noise = rng.uniform(-3000, 3000, size=(80, 2))
    xy = np.vstack([hot, ring, far, noise])
    w = np.ones(len(xy))
    w[:5] = 3  # repeated rows
    rows = [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(xy, w))]
    df = spark.createDataFrame(rows, "id long, x double, y double, w long")
    got = {r["id"]: (r["cluster_id"], r["is_core"]) for r in dbscan(df, ["id"], 300.0, 5).collect()}
    near, core, label = _brute_dbscan(xy[:, 0], xy[:, 1], w, 300.0, 5)
    assert [got[i][1] for i in range(len(xy))] == core.tolist()
    groups = {}
    for i in np.where(core)[0]:
        groups.setdefault(label[i], set()).add(got[i][0])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == len(groups)
    for i in np.where(~core)[0]:
        near_core = np.where(near[i] & core)[0]
        if len(near_core) == 0:
            assert got[i][0] is None
        else:
            assert got[i][0] in {got[j][0] for j in near_core}


def test_long_chain_is_one_cluster(spark):
    from geoweave.operators.dbscan import dbscan

    chain = spark.range(200).selectExpr("id", "id * 250.0D as x", "0.0D as y", "5L as w")
    got = dbscan(chain, ["id"], 300.0, 5).toPandas()
    assert len(got) == 200 and got["is_core"].all() and got["cluster_id"].nunique() == 1
