"""Jobs against brute-force pandas/NumPy answers on the smallest tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from geoweave.plans import  tree_bins
from tests import reference as ref

MILE_FT = ref.MILE / ref.FT


def _pdf(sf_dir, name):
    return pd.read_parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _valid(df):
    lon, lat = df["longitude"], df["latitude"]
    return lon.notna() & lat.notna() & np.isfinite(lon) & np.isfinite(lat) & (lon.abs() <= 180) & (lat.abs() <= 90)


def _boroughs_sp(sf_dir):
    out = {}
    for _, b in _pdf(sf_dir, "boroughs").iterrows():
        rings = []
        for ring in b["rings"]:
            xs, ys = ref.lcc_2263([p["x"] for p in ring], [p["y"] for p in ring])
            rings.append(ref.close(list(zip(xs.tolist(), ys.tolist()))))
        out[int(b["boro_code"])] = (b["boro_name"], rings)
    return out


def _trees_sp(sf_dir):
    t = _pdf(sf_dir, "tree_census")
    t = t[_valid(t)].copy()
    t["x"], t["y"] = ref.lcc_2263(t["longitude"].to_numpy(), t["latitude"].to_numpy())
    return t


def test_density_matches_brute_force(spark, sf_dir):
    trees = _trees_sp(sf_dir)
    h = 0.25 * MILE_FT
    want = ref.quartic_density(trees["x"], trees["y"], h, 0.5 * MILE_FT, MILE_FT**2)
    got = {(r["bin_q"], r["bin_r"]): r["density"] for r in tree_bins.tree_density_citywide(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    # Mass is about conserved: density times bin area sums to about the tree count.
    area_sq_mi = math.sqrt(3) / 2 * 0.25**2
    assert sum(got.values()) * area_sq_mi == pytest.approx(len(trees), rel=0.03)


def test_flagship_density_and_clip(spark, sf_dir):
    trees = _trees_sp(sf_dir)
    boroughs = _boroughs_sp(sf_dir)
    name, rings = boroughs[1]
    assert name == "Manhattan"
    keep = ref.contains(rings, trees["x"], trees["y"])
    status = trees["status"]
    keep &= status.notna().to_numpy() & (status != "Alive").to_numpy()
    h = 0.25 * MILE_FT
    want = ref.quartic_density(trees["x"][keep], trees["y"][keep], h, 0.5 * MILE_FT, MILE_FT**2)
    rows = tree_bins.manhattan_dead_tree_density(spark, sf_dir).collect()
    hex_sq_mi = math.sqrt(3) / 2 * 0.25**2
    kept = {(q, r): ref.shared_area([ref.hexagon(q, r, h)], rings) * ref.FT**2 / ref.MILE**2 for q, r in want}
    assert {(r["bin_q"], r["bin_r"]): r["area_sq_mi"] for r in rows} == pytest.approx({k: a for k, a in kept.items() if a > 1e-9 * hex_sq_mi}, abs=1e-9)
    manhattan_sq_mi = ref.region_area(rings) * ref.FT**2 / ref.MILE**2
    for r in rows:
        assert r["density"] == pytest.approx(want[(r["bin_q"], r["bin_r"])], rel=1e-9)
        assert 0 < r["area_sq_mi"] <= hex_sq_mi * (1 + 1e-9)
        ring_area = sum(ref.ring_area([(p["x"], p["y"]) for p in ring]) for ring in r["rings"])
        assert ring_area * ref.FT**2 / ref.MILE**2 == pytest.approx(r["area_sq_mi"], rel=1e-9)
    assert sum(r["area_sq_mi"] for r in rows) <= manhattan_sq_mi * (1 + 1e-9)


def _parse_time(s):
    import re
    from datetime import datetime

    if s is None:
        return None
    for pattern, fmt in (
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
        (r"\d{2}/\d{2}/\d{4} \d{4}", "%d/%m/%Y %H%M"),
    ):
        if re.fullmatch(pattern, s):
            try:
                return datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def _num(s):
    import re

    if s is None:
        return None
    t = s.strip()
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None


def test_hot_spots_match_numpy(spark, sf_dir):
    trees = _trees_sp(sf_dir)
    q, r = ref.nearest_hex(trees["x"].to_numpy(), trees["y"].to_numpy(), 0.25 * MILE_FT)
    counts = pd.Series(list(zip(q.tolist(), r.tolist()))).value_counts().to_dict()
    n = len(counts)
    xs = np.array(list(counts.values()), dtype=float)
    mean = xs.mean()
    s = math.sqrt((xs**2).mean() - mean**2)
    offsets = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    got = {(row["bin_q"], row["bin_r"]): row for row in tree_bins.tree_hot_spots(spark, sf_dir).collect()}
    assert len(got) == n
    for (bq, br), x in counts.items():
        nb = [counts[(bq + a, br + b)] for a, b in offsets if (bq + a, br + b) in counts]
        w, t = len(nb), sum(nb)
        z = (t - mean * w) / (s * math.sqrt((n * w - w * w) / (n - 1)))
        assert got[(bq, br)]["trees"] == x
        assert got[(bq, br)]["gi_z"] == pytest.approx(z, rel=1e-9, abs=1e-12)


def _sighting_date(s):
    import re
    from datetime import date

    if s is None:
        return None
    t = s.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return date(int(t[:4]), int(t[5:7]), int(t[8:10]))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
        if m:
            return date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None
