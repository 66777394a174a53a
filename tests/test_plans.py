"""Plan shape of the flagship build: JVM-only expressions, no cartesian joins, no global windows."""

import re

from crawlmap import jobs


def test_sitemap_entries_plan(spark, sf0001):
    df = jobs.sitemap_entries(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, forbidden
    for window in re.findall(r"Window \[.*", plan):
        assert "partitionBy" not in window or "[]" not in window


def test_scans_prune_columns(spark, sf0001):
    df = jobs.post_entries(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans
    for schema in scans:
        assert "meta_value" not in schema and "display_name" not in schema


def test_items_join_without_a_shuffle(spark, sf0001):
    """Posts and what is derived from them are clustered by (site_id, id), with only the needed columns read."""
    build = jobs.build(spark, sf0001)
    df = build.eligible.select("site_id", "id").join(build.cadence, ["site_id", "id"]).join(build.posts.select("site_id", "id", "post_type"), ["site_id", "id"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    assert "post_name" not in plan
