"""Broadcast only under a proven bound, and a shared work folder for jobs that write."""

from __future__ import annotations

import re

from farebox.settings import broadcast_if_small, fresh_work_dir, shared_work_root, work_root_from
from tests.conftest import plan_text


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 5000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        joined = big.join(broadcast_if_small(small, max_rows=100), "k")
        assert re.search(r"^\(\d+\) BroadcastHashJoin", plan_text(joined), re.M)
        refused = big.join(broadcast_if_small(big.select("k"), max_rows=100), "k")
        plan = plan_text(refused)
        assert not re.search(r"^\(\d+\) BroadcastHashJoin", plan, re.M)
        assert "SortMergeJoin" in plan
        assert refused.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_work_folders_are_new_and_below_the_checkpoint_folder(spark):
    root = shared_work_root(spark)
    a, b = fresh_work_dir(spark, "x"), fresh_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/farebox/x/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_work_root_falls_back_to_the_warehouse():
    assert work_root_from("hdfs://nn/ckpt/", None, "hdfs://nn/wh") == "hdfs://nn/ckpt"
    assert work_root_from(None, "file:/tmp/c/123", "/wh") == "file:/tmp/c/123"
    assert work_root_from(None, None, "s3://bucket/wh/") == "s3://bucket/wh/_farebox_checkpoints"
