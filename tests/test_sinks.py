"""What layer sinks write, value by value, and that none overwrites what is there."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from geoweave.sources.layers import attach_point, export_json, write_file_share, write_layer, write_table


@pytest.fixture(scope="module")
def layer(spark):
    rows = [(1, "a", 2.5, -3.0), (2, None, None, 4.0), (None, "ü \"b\"", -74.123456789, 40.0)]
    return attach_point(spark.createDataFrame(rows, "id long, name string, x double, y double"), "x", "y")


def comparable(value):
    """The value itself; NaN, which equals nothing, as text."""
    return "NaN" if value != value else value


def test_json_export_has_every_value(layer, tmp_path):
    export_json(layer, f"{tmp_path}/out")
    lines = [json.loads(line) for part in Path(f"{tmp_path}/out").glob("part-*") for line in part.read_text().splitlines()]
    want = [{"id": 1, "name": "a", "longitude": 2.5, "latitude": -3.0}, {"id": 2, "name": None, "longitude": None, "latitude": None}]
    want.append({"id": None, "name": "ü \"b\"", "longitude": -74.123456789, "latitude": 40.0})
    assert sorted(lines, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("write", [write_layer, write_table, write_file_share, export_json])
def test_no_sink_writes_over_a_layer(layer, tmp_path, write):
    plain = layer.drop(layer.columns[-1]) if write is write_table else layer
    write(plain, f"{tmp_path}/layer")
    before = sorted(p.name for p in Path(f"{tmp_path}/layer").iterdir())
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write(plain, f"{tmp_path}/layer")
    assert sorted(p.name for p in Path(f"{tmp_path}/layer").iterdir()) == before
