"""Parsing of coordinates, dates and times that arrive as text.

Every parser returns null for text it does not accept instead of raising,
so one malformed document never fails a job. Times are built from their
parts with ``try_make_timestamp_ntz``: they are wall-clock values with no
zone and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.functions.geometry import point_if, valid_lonlat

# Plain decimal numbers: optional sign, digits with an optional point.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(text: Column) -> Column:
    """Trimmed text read as a decimal number; anything else is null.

    'NaN', 'Infinity', 'n/a', '' and comma decimals are all rejected.
    """
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def point_from_text(lon_text: Column, lat_text: Column) -> Column:
    """Point from two text coordinates; null unless both parse and lie in range."""
    lon = parse_decimal(lon_text)
    lat = parse_decimal(lat_text)
    return point_if(valid_lonlat(lon, lat), lon, lat)


def _ts(y, mo, d, h, mi, s) -> Column:
    return F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("double")
    )


def parse_observation_time(text: Column) -> Column:
    """Observation time from 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SSZ' or 'DD/MM/YYYY HHMM'.

    The trailing Z is dropped and the wall time kept. Other text gives null.
    """
    iso = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z?)$"
    dmy = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2})(\d{2})$"

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    # A space separator takes no Z and a T separator needs one.
    iso_ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") | text.rlike(
        r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
    )
    return (
        F.when(iso_ok, _ts(g(iso, 1), g(iso, 2), g(iso, 3), g(iso, 4), g(iso, 5), g(iso, 6)))
        .when(text.rlike(dmy), _ts(g(dmy, 3), g(dmy, 2), g(dmy, 1), g(dmy, 4), g(dmy, 5), F.lit(0)))
    )


def parse_sighting_date(text: Column) -> Column:
    """Date from trimmed 'YYYY-MM-DD' or 'M/D/YYYY' text; null for anything else or an unreal date."""
    t = F.trim(text)
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    us = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    zero = F.lit(0)
    ts = F.when(t.rlike(iso), _ts(g(iso, 1), g(iso, 2), g(iso, 3), zero, zero, zero)).when(
        t.rlike(us), _ts(g(us, 3), g(us, 1), g(us, 2), zero, zero, zero)
    )
    return ts.cast("date")


def parse_time_of_day_minutes(text: Column) -> Column:
    """Minutes after midnight from exactly four digits HHMM (hour 00-23, minute 00-59); else 0."""
    ok = text.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]$")
    return F.when(
        ok, F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 3, 2).cast("int")
    ).otherwise(F.lit(0))


def sighting_time(date_text: Column, time_text: Column) -> Column:
    """Wall-clock sighting time: the parsed date plus a valid HHMM time (else midnight)."""
    d = parse_sighting_date(date_text)
    minutes = parse_time_of_day_minutes(time_text)
    return _ts(
        F.year(d), F.month(d), F.dayofmonth(d), (minutes / 60).cast("int"), minutes % 60, F.lit(0)
    )
