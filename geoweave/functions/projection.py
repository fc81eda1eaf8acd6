"""Map projections as native Spark column expressions (Snyder 1987).

Three coordinate systems are supported, converting through geographic
longitude and latitude with no datum shift (NAD83 and WGS 84 are treated as
the same datum, an error of a metre or two):

* 4326 -- longitude and latitude in degrees.
* 2263 -- NAD83 / New York Long Island: Lambert conformal conic with two
  standard parallels, US survey feet.
* 6933 -- WGS 84 / EASE-Grid 2.0 global: cylindrical equal-area with a
  standard parallel of 30 degrees, metres.

Every formula is a closed expression of ``sin``, ``cos``, ``tan``, ``pow``,
``log`` and ``atan2``, so a projection stays inside whole-stage codegen and
costs no shuffle. Results that are not finite become null.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.functions.units import METRE, US_SURVEY_FOOT

GEOGRAPHIC = 4326
STATE_PLANE_NY_LONG_ISLAND = 2263
EQUAL_AREA_GLOBAL = 6933


@dataclass(frozen=True)
class _Ellipsoid:
    a: float
    inv_f: float

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)


# Semi-major axis in metres and inverse flattening of the two ellipsoids used.
GRS80 = _Ellipsoid(6378137.0, 298.257222101)
WGS84 = _Ellipsoid(6378137.0, 298.257223563)


@dataclass(frozen=True)
class LambertConformalConic:
    """Two-standard-parallel Lambert conformal conic (Snyder, ch. 15)."""

    ellipsoid: _Ellipsoid
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float

    def _m(self, phi: float) -> float:
        e2 = self.ellipsoid.e2
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        e = self.ellipsoid.e
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        a_f = self.ellipsoid.a * big_f
        rho0 = a_f * t0**n
        return n, a_f, rho0

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        e = self.ellipsoid.e
        n, a_f, rho0 = self.constants
        phi = F.radians(lat)
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
        rho = F.lit(a_f) * F.pow(t, F.lit(n))
        theta = F.lit(n) * (F.radians(lon) - F.lit(math.radians(self.lon0)))
        x = (rho * F.sin(theta) + F.lit(self.false_easting_m)) / F.lit(self.unit_m)
        y = (F.lit(rho0) - rho * F.cos(theta) + F.lit(self.false_northing_m)) / F.lit(self.unit_m)
        return x, y

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        e = self.ellipsoid.e
        e2 = self.ellipsoid.e2
        n, a_f, rho0 = self.constants
        xm = x * F.lit(self.unit_m) - F.lit(self.false_easting_m)
        ym = F.lit(rho0) - (y * F.lit(self.unit_m) - F.lit(self.false_northing_m))
        rho = F.sqrt(xm * xm + ym * ym)
        t = F.pow(rho / F.lit(a_f), F.lit(1.0 / n))
        theta = F.atan2(xm, ym)
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0)
        chi = F.lit(math.pi / 2) - 2 * F.atan(t)
        # Series from conformal to geodetic latitude (Snyder eq. 3-5).
        c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
        c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
        c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
        c8 = 4279 * e2**4 / 161280
        phi = (
            chi
            + F.lit(c2) * F.sin(2 * chi)
            + F.lit(c4) * F.sin(4 * chi)
            + F.lit(c6) * F.sin(6 * chi)
            + F.lit(c8) * F.sin(8 * chi)
        )
        # One fixed-point step of Snyder eq. 7-9 takes the series to full precision.
        es = F.lit(e) * F.sin(phi)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(e / 2)))
        return lon, F.degrees(phi)


@dataclass(frozen=True)
class CylindricalEqualArea:
    """Normal-aspect cylindrical equal-area on the ellipsoid (Snyder, ch. 10)."""

    ellipsoid: _Ellipsoid
    standard_parallel: float
    lon0: float
    unit_m: float

    def _q(self, sin_phi):
        e = self.ellipsoid.e
        e2 = self.ellipsoid.e2
        return (1 - e2) * (
            sin_phi / (1 - e2 * sin_phi * sin_phi)
            - (1 / (2 * e)) * _ln((1 - e * sin_phi) / (1 + e * sin_phi))
        )

    @property
    def k0(self) -> float:
        e2 = self.ellipsoid.e2
        p = math.radians(self.standard_parallel)
        return math.cos(p) / math.sqrt(1 - e2 * math.sin(p) ** 2)

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        a, k0 = self.ellipsoid.a, self.k0
        x = F.lit(a * k0) * (F.radians(lon) - F.lit(math.radians(self.lon0))) / F.lit(self.unit_m)
        y = F.lit(a / (2 * k0)) * self._q(F.sin(F.radians(lat))) / F.lit(self.unit_m)
        return x, y

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        a, k0 = self.ellipsoid.a, self.k0
        e2 = self.ellipsoid.e2
        qp = self._q(1.0)
        lon = F.degrees(x * F.lit(self.unit_m) / F.lit(a * k0)) + F.lit(self.lon0)
        ratio = F.lit(2 * k0 / (a * qp)) * y * F.lit(self.unit_m)
        beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
        # Authalic to geodetic latitude (Snyder eq. 3-18).
        b2 = e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040
        b4 = 23 * e2**2 / 360 + 251 * e2**3 / 3780
        b6 = 761 * e2**3 / 45360
        phi = beta + F.lit(b2) * F.sin(2 * beta) + F.lit(b4) * F.sin(4 * beta) + F.lit(b6) * F.sin(6 * beta)
        return lon, F.degrees(phi)


def _ln(v):
    if isinstance(v, Column):
        return F.log(v)
    return math.log(v)


class _Geographic:
    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        return lon, lat

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        return x, y


# The supported coordinate systems, keyed by well-known ID.
SYSTEMS = {
    GEOGRAPHIC: _Geographic(),
    STATE_PLANE_NY_LONG_ISLAND: LambertConformalConic(
        ellipsoid=GRS80,
        lat1=41 + 2 / 60,
        lat2=40 + 40 / 60,
        lat0=40 + 10 / 60,
        lon0=-74.0,
        false_easting_m=300000.0,
        false_northing_m=0.0,
        unit_m=US_SURVEY_FOOT,
    ),
    EQUAL_AREA_GLOBAL: CylindricalEqualArea(
        ellipsoid=WGS84, standard_parallel=30.0, lon0=0.0, unit_m=METRE
    ),
}

# Metres per linear unit of each projected system.
LINEAR_UNIT_M = {STATE_PLANE_NY_LONG_ISLAND: US_SURVEY_FOOT, EQUAL_AREA_GLOBAL: METRE}


def check_wkid(wkid: int) -> int:
    if wkid not in SYSTEMS:
        raise ValueError(f"unsupported coordinate system WKID {wkid}; known: {sorted(SYSTEMS)}")
    return int(wkid)


def linear_unit_m(wkid: int) -> float:
    """Metres per map unit of a projected system."""
    check_wkid(wkid)
    if wkid == GEOGRAPHIC:
        raise ValueError("WKID 4326 is geographic; project to a planar system first")
    return LINEAR_UNIT_M[wkid]


def finite(c: Column) -> Column:
    """True when ``c`` is a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def project_xy(x: Column, y: Column, source: int, target: int) -> tuple[Column, Column]:
    """Project coordinates from ``source`` to ``target`` WKID as two columns.

    Projecting to the same system returns the input unchanged.
    """
    check_wkid(source)
    check_wkid(target)
    if source == target:
        return x, y
    lon, lat = SYSTEMS[source].inverse(x, y)
    return SYSTEMS[target].forward(lon, lat)


def project_point(p: Column, source: int, target: int) -> Column:
    """Project a ``struct<x,y>`` point; null in, or a non-finite result, gives null."""
    if source == target:
        return p
    x, y = project_xy(p["x"], p["y"], source, target)
    return F.when(
        p.isNotNull() & finite(x) & finite(y), F.struct(x.alias("x"), y.alias("y"))
    )


def project_rings(rings: Column, source: int, target: int) -> Column:
    """Project every vertex of ``array<array<struct<x,y>>>`` rings, keeping order and count."""
    if source == target:
        return rings

    def vertex(p: Column) -> Column:
        x, y = project_xy(p["x"], p["y"], source, target)
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(rings, lambda ring: F.transform(ring, vertex))


# ---------------------------------------------------------------- staged forms
#
# The forms below compute a projection as a sequence of named columns, one
# intermediate value per column. Catalyst keeps an expensive intermediate
# that is used more than once in its own projection instead of inlining it
# into every use, so each sine or power is evaluated once per row and the
# generated code stays small enough for whole-stage codegen.


def _lcc_forward_steps(p: LambertConformalConic, lon: str, lat: str, ox: str, oy: str, tmp: str):
    e = p.ellipsoid.e
    n, a_f, rho0 = p.constants
    c = F.col
    return [
        (f"{tmp}phi", F.radians(c(lat))),
        (f"{tmp}es", F.lit(e) * F.sin(c(f"{tmp}phi"))),
        (
            f"{tmp}t",
            F.tan(F.lit(math.pi / 4) - c(f"{tmp}phi") / 2)
            / F.pow((1 - c(f"{tmp}es")) / (1 + c(f"{tmp}es")), F.lit(e / 2)),
        ),
        (f"{tmp}rho", F.lit(a_f) * F.pow(c(f"{tmp}t"), F.lit(n))),
        (f"{tmp}theta", F.lit(n) * (F.radians(c(lon)) - F.lit(math.radians(p.lon0)))),
        (ox, (c(f"{tmp}rho") * F.sin(c(f"{tmp}theta")) + F.lit(p.false_easting_m)) / F.lit(p.unit_m)),
        (
            oy,
            (F.lit(rho0) - c(f"{tmp}rho") * F.cos(c(f"{tmp}theta")) + F.lit(p.false_northing_m))
            / F.lit(p.unit_m),
        ),
    ]


def _lcc_inverse_steps(p: LambertConformalConic, x: str, y: str, olon: str, olat: str, tmp: str):
    e = p.ellipsoid.e
    e2 = p.ellipsoid.e2
    n, a_f, rho0 = p.constants
    c = F.col
    c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
    c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
    c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
    c8 = 4279 * e2**4 / 161280
    return [
        (f"{tmp}xm", c(x) * F.lit(p.unit_m) - F.lit(p.false_easting_m)),
        (f"{tmp}ym", F.lit(rho0) - (c(y) * F.lit(p.unit_m) - F.lit(p.false_northing_m))),
        (
            f"{tmp}t",
            F.pow(
                F.sqrt(c(f"{tmp}xm") * c(f"{tmp}xm") + c(f"{tmp}ym") * c(f"{tmp}ym")) / F.lit(a_f),
                F.lit(1.0 / n),
            ),
        ),
        (olon, F.degrees(F.atan2(c(f"{tmp}xm"), c(f"{tmp}ym")) / F.lit(n)) + F.lit(p.lon0)),
        (f"{tmp}chi", F.lit(math.pi / 2) - 2 * F.atan(c(f"{tmp}t"))),
        (
            f"{tmp}phi0",
            c(f"{tmp}chi")
            + F.lit(c2) * F.sin(2 * c(f"{tmp}chi"))
            + F.lit(c4) * F.sin(4 * c(f"{tmp}chi"))
            + F.lit(c6) * F.sin(6 * c(f"{tmp}chi"))
            + F.lit(c8) * F.sin(8 * c(f"{tmp}chi")),
        ),
        (f"{tmp}es", F.lit(e) * F.sin(c(f"{tmp}phi0"))),
        (
            olat,
            F.degrees(
                F.lit(math.pi / 2)
                - 2
                * F.atan(
                    c(f"{tmp}t") * F.pow((1 - c(f"{tmp}es")) / (1 + c(f"{tmp}es")), F.lit(e / 2))
                )
            ),
        ),
    ]


def _cea_forward_steps(p: CylindricalEqualArea, lon: str, lat: str, ox: str, oy: str, tmp: str):
    a, k0 = p.ellipsoid.a, p.k0
    c = F.col
    return [
        (f"{tmp}s", F.sin(F.radians(c(lat)))),
        (ox, F.lit(a * k0) * (F.radians(c(lon)) - F.lit(math.radians(p.lon0))) / F.lit(p.unit_m)),
        (oy, F.lit(a / (2 * k0)) * p._q(c(f"{tmp}s")) / F.lit(p.unit_m)),
    ]


def _cea_inverse_steps(p: CylindricalEqualArea, x: str, y: str, olon: str, olat: str, tmp: str):
    a, k0 = p.ellipsoid.a, p.k0
    e2 = p.ellipsoid.e2
    qp = p._q(1.0)
    c = F.col
    b2 = e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040
    b4 = 23 * e2**2 / 360 + 251 * e2**3 / 3780
    b6 = 761 * e2**3 / 45360
    ratio = F.lit(2 * k0 / (a * qp)) * c(y) * F.lit(p.unit_m)
    return [
        (olon, F.degrees(c(x) * F.lit(p.unit_m) / F.lit(a * k0)) + F.lit(p.lon0)),
        (f"{tmp}beta", F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))),
        (
            olat,
            F.degrees(
                c(f"{tmp}beta")
                + F.lit(b2) * F.sin(2 * c(f"{tmp}beta"))
                + F.lit(b4) * F.sin(4 * c(f"{tmp}beta"))
                + F.lit(b6) * F.sin(6 * c(f"{tmp}beta"))
            ),
        ),
    ]


def _steps(system, forward: bool, a: str, b: str, oa: str, ob: str, tmp: str):
    if isinstance(system, LambertConformalConic):
        fn = _lcc_forward_steps if forward else _lcc_inverse_steps
    elif isinstance(system, CylindricalEqualArea):
        fn = _cea_forward_steps if forward else _cea_inverse_steps
    else:
        return [(oa, F.col(a)), (ob, F.col(b))]
    return fn(system, a, b, oa, ob, tmp)


def apply_steps(df, steps):
    """Add columns one projection step at a time."""
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df


def with_projected_xy(df, x: str, y: str, source: int, target: int, out_x: str, out_y: str, tmp: str = "_prj_"):
    """Add ``out_x``/``out_y``: columns ``x``/``y`` projected from ``source`` to ``target``.

    Intermediate columns (prefixed ``tmp``) are dropped again.
    """
    check_wkid(source)
    check_wkid(target)
    steps = []
    lon, lat = x, y
    if source != GEOGRAPHIC:
        lon, lat = f"{tmp}lon", f"{tmp}lat"
        steps += _steps(SYSTEMS[source], False, x, y, lon, lat, f"{tmp}i_")
    steps += _steps(SYSTEMS[target], True, lon, lat, out_x, out_y, f"{tmp}f_")
    before = set(df.columns)
    out = apply_steps(df, steps)
    drop = [n for n, _ in steps if n not in (out_x, out_y) and n not in before]
    return out.drop(*drop)
