"""Physical plans: filters and columns reach the Parquet scan, and dimensions are broadcast."""

from __future__ import annotations

import re

from farebox.jobs import questions, reports
from tests.conftest import plan_text


def test_day_filter_is_pushed_to_the_scan(spark, root):
    plan = plan_text(questions.trips_on_day(spark, root))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_zone_joins_are_broadcast(spark, root):
    plan = plan_text(reports.trips_with_zone_names(spark, root))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan


def test_revenue_report_has_one_shuffle_and_partial_aggregation(spark, root):
    plan = plan_text(reports.monthly_revenue(spark, root))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_top_k_does_not_sort_everything(spark, root):
    plan = plan_text(questions.busiest_bases(spark, root))
    assert "TakeOrderedAndProject" in plan


def test_location_pairs_aggregate_before_the_join(spark, root):
    plan = plan_text(questions.location_pair_counts(spark, root))
    agg = plan.index("HashAggregate")
    join = plan.index("BroadcastHashJoin")
    assert join < agg


def test_single_file_report_keeps_the_aggregation_parallel(spark, root):
    import os
    import tempfile

    dest = tempfile.mkdtemp(prefix="report-", dir="/tmp") + "/r"
    reports.monthly_revenue_report(spark, root, dest)
    assert len([f for f in os.listdir(dest) if f.endswith(".parquet")]) == 1
    plan = plan_text(reports.monthly_revenue(spark, root).repartition(1))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2
    assert "hashpartitioning(" in plan and "SinglePartition" in plan
