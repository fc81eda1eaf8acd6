"""Length and area units for tool arguments.

Unit names are case-insensitive, so "miles" and "Miles" mean the same.
"""

from __future__ import annotations

# Metres per unit of length.
METRE = 1.0
US_SURVEY_FOOT = 1200.0 / 3937.0
INTERNATIONAL_FOOT = 0.3048
MILE = 1609.344
KILOMETRE = 1000.0

_LENGTH = {
    "meters": METRE,
    "metres": METRE,
    "meter": METRE,
    "kilometers": KILOMETRE,
    "kilometres": KILOMETRE,
    "kilometer": KILOMETRE,
    "miles": MILE,
    "mile": MILE,
    "feet": INTERNATIONAL_FOOT,
    "foot": INTERNATIONAL_FOOT,
    "usfeet": US_SURVEY_FOOT,
    "ussurveyfeet": US_SURVEY_FOOT,
}

_AREA = {
    "squaremeters": 1.0,
    "squaremetres": 1.0,
    "squarekilometers": KILOMETRE**2,
    "squarekilometres": KILOMETRE**2,
    "squaremiles": MILE**2,
    "squarefeet": INTERNATIONAL_FOOT**2,
    "squareusfeet": US_SURVEY_FOOT**2,
    "hectares": 1.0e4,
    "acres": 4046.8564224,
}


def _norm(name: str) -> str:
    return "".join(name.split()).replace("_", "").lower()


def length_in_metres(value: float, unit: str) -> float:
    """Convert a length given in ``unit`` to metres."""
    key = _norm(unit)
    if key not in _LENGTH:
        raise ValueError(f"unknown length unit {unit!r}")
    return float(value) * _LENGTH[key]


def square_metres_per(unit: str) -> float:
    """Square metres in one ``unit`` of area."""
    key = _norm(unit)
    if key not in _AREA:
        raise ValueError(f"unknown area unit {unit!r}")
    return _AREA[key]
