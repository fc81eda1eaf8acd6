"""Events of two tables that happened close together, both on the globe and in time.

Places are cut into cubes of space around the globe rather than into degrees, so that the poles and
180 degrees need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.sphere import EARTH_RADIUS_KM, haversine_km
from geoweave.operators.tracks import seconds

CROWD = 20_000  # events of one cell that one task compares
CELL = ["_x", "_y", "_z", "_t"]


def _position(lon: str, lat: str) -> list[Column]:
    """Kilometres from the centre of the globe along three axes."""
    east, north = F.radians(lon), F.radians(lat)
    return [F.cos(north) * F.cos(east) * EARTH_RADIUS_KM, F.cos(north) * F.sin(east) * EARTH_RADIUS_KM, F.sin(north) * EARTH_RADIUS_KM]


def encounters(events: DataFrame, others: DataFrame, km: float, hours: float, lon: str = "longitude", lat: str = "latitude", time: str = "t") -> DataFrame:
    """All pairs of a row of ``events`` and one of ``others`` at most ``km`` and ``hours`` apart, with the distance as ``km``.

    Both tables have ``lon`` and ``lat``, valid degrees, and ``time``, a timestamp without zone, none of them
    null; their other columns must have different names and are kept. An event stands in one cell, a row of
    ``others`` in each cell that it can reach. A cell with many events is dealt to several tasks.
    """
    reach = [km * (1 + 1e-9) + 1e-6] * 3 + [hours * 3600]
    sides = [4 * r for r in reach]

    def axes() -> list[Column]:
        return [*_position(lon, lat), seconds(F.col(time))]

    placed = events.withColumns({name: F.floor(at / side) for name, at, side in zip(CELL, axes(), sides)})
    spread = others.select(*[F.col(c).alias(f"_other_{c}") if c in (lon, lat, time) else F.col(c) for c in others.columns], *[at.alias(f"{name}_at") for name, at in zip(CELL, axes())])
    for name, r, side in zip(CELL, reach, sides):
        spread = spread.withColumn(name, F.explode(F.sequence(F.floor((F.col(f"{name}_at") - r) / side), F.floor((F.col(f"{name}_at") + r) / side)))).drop(f"{name}_at")

    crowded = placed.groupBy(CELL).count().where(F.col("count") > CROWD).select(*CELL, F.ceil(F.col("count") / CROWD).alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = placed.withColumn("_row", F.xxhash64(*events.columns)).join(crowded, CELL, "left").withColumn("_part", F.pmod("_row", parts)).drop("_row", "_parts")
    copied = spread.join(crowded, CELL, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")

    apart = haversine_km(F.col(lon), F.col(lat), F.col(f"_other_{lon}"), F.col(f"_other_{lat}"))
    near = dealt.join(copied, [*CELL, "_part"]).where(F.abs(seconds(F.col(time)) - seconds(F.col(f"_other_{time}"))) <= hours * 3600).withColumn("km", apart)
    return near.where(F.col("km") <= km).drop(*CELL, "_part", *[f"_other_{c}" for c in (lon, lat, time)])
