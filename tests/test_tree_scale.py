"""Steps that keep the census jobs within bounds on large tables. All rows are made up for the tests."""

import glob

from geoweave.plans import tree_records


def test_each_column_is_profiled_by_its_own_values(spark):
    df = spark.createDataFrame([(1.5, "a"), (float("nan"), "A"), (float("nan"), None), (None, "a")], "x double, name string")
    x, name = (tree_records._column_profile(df, f) for f in df.schema.fields)
    assert [tuple(r) for r in x.collect()] == [("x", 4, 1, 2, 2)]
    assert [tuple(r) for r in name.collect()] == [("name", 4, 1, 0, 2)]
    assert "Expand" not in x._jdf.queryExecution().toString()  # distinct values of several columns at once would copy the rows
    assert [tuple(r) for r in tree_records._column_profile(df.limit(0), df.schema["x"]).collect()] == [("x", 0, 0, 0, 0)]
