"""Physical plans have the shape the operators are designed for."""

import os

import pytest
from pyspark.sql import functions as F

from sensorium.plans import alarms, dn_points, keys


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rules_are_broadcast_and_readings_not_shuffled(spark, base):
    plan = _plan(alarms.detect_alarms(spark, base))
    assert "BroadcastHashJoin" in plan
    plan = _plan(alarms.match_rule_ids(spark, base))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cube_is_one_shuffle(spark, base):
    plan = _plan(dn_points.point_counts_cube(spark, base))
    assert "Expand" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_store_keys_in_one_pass(spark, base):
    plan = _plan(keys.render_keys(spark, base))
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


def test_projection_reaches_the_scan(spark, base):
    plan = _plan(dn_points.points_by_tenant_day(spark, base))
    assert "ReadSchema: struct<value:string>" in plan


def test_broadcast_needs_both_bounds(spark):
    from sensorium.operators.joins import small_side
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "id INT, name STRING")
    big = spark.range(10).select(F.col("id").alias("k"))

    def broadcast_in(side):
        return "BroadcastHashJoin" in _plan(big.join(side, big.k == side.id))

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert broadcast_in(small_side(df))
        assert not broadcast_in(small_side(df, max_rows=10))
        assert not broadcast_in(small_side(df, max_bytes=1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
