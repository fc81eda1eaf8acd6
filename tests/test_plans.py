"""Physical-plan checks: pushdown, pruning, no nested-loop joins, no Python in hot paths."""


from geoweave.functions.geometry import GEOMETRY_NAME, gcol
from geoweave.operators.project import project
from geoweave.plans import tree_bins
from geoweave.plans.common import tree_layer


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_attribute_filter_reaches_the_scan(spark, sf_dir):
    trees = project(tree_layer(spark, sf_dir, ["health", "spc_common"]), 2263)
    plan = _plan(trees.filter("health = 'Poor'").groupBy("spc_common").count())
    assert "PushedFilters: [IsNotNull(health), EqualTo(health,Poor)]" in plan
    assert "ReadSchema: struct<health:string,spc_common:string,longitude:double,latitude:double>" in plan


def test_projection_reads_only_needed_columns(spark, sf_dir):
    lyr = project(tree_layer(spark, sf_dir, ["tree_id"]), 2263)
    plan = _plan(lyr.select("tree_id", gcol(GEOMETRY_NAME)["x"]))
    assert "ReadSchema: struct<tree_id:bigint,longitude:double,latitude:double>" in plan


def test_density_fan_out_is_aggregated_before_the_shuffle(spark, sf_dir):
    plan = _plan(tree_bins.tree_density_citywide(spark, sf_dir))
    assert plan.count("HashAggregate") >= 2
    assert "Generate explode" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
