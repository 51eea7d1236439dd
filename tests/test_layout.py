"""Table layouts: monthly backfills, day partitions, clustering, even files and reclustering."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.sinks import layout
from farebox.sources.tables import read_family
from tests.conftest import plan_text


def tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def data_files(folder):
    return sorted(glob.glob(os.path.join(local(folder), "**", "*.parquet"), recursive=True))


def test_backfill_uses_file_month_not_timestamps(spark):
    rows = [(dt.datetime(2020, 12, 31, 23, 0), "yellow_tripdata_2021-01.csv"),
            (dt.datetime(2009, 1, 1, 0, 0), "yellow_tripdata_2021-01.csv"),
            (dt.datetime(2021, 2, 1, 0, 0), "fhvhv_tripdata_2021_02.csv")]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, source_file string")
    dest = tmp("backfill-stray-") + "/lake"
    layout.backfill_months(df, dest, "2021-01", "2021-02")
    got = sorted((r["year"], r["month"]) for r in spark.read.parquet(dest).collect())
    assert got == [(2021, 1), (2021, 1), (2021, 2)]


def test_day_partitions_are_sorted_and_pruned(spark, root):
    fhv = read_family(spark, root, "fhv")
    path = tmp("clustered-") + "/t"
    table = layout.write_clustered(spark, fhv, "fhv_layout_test", "dropoff_datetime",
                                   "dispatching_base_num", path)
    assert table.count() == fhv.count()
    for f in data_files(path)[:50]:
        keys = pq.read_table(f, columns=["dispatching_base_num"]).column(0).to_pylist()
        present = [k for k in keys if k is not None]
        assert present == sorted(present)
    day_dirs = {os.path.basename(os.path.dirname(f)) for f in data_files(path)}
    assert len(day_dirs) == fhv.select(F.to_date("dropoff_datetime")).distinct().count()
    one_day = table.filter(F.col("day") == F.lit(dt.date(2019, 3, 1)))
    assert "PartitionFilters: [isnotnull(day" in plan_text(one_day)


def test_multi_cluster_files_hold_disjoint_ranges(spark, root):
    fhv = read_family(spark, root, "fhv")
    path = tmp("multi-") + "/t"
    layout.write_multi_clustered(spark, fhv, "fhv_multi_test", ["dispatching_base_num"], path,
                                 files=6)
    ranges = []
    for f in data_files(path):
        keys = [k for k in pq.read_table(f, columns=["dispatching_base_num"]).column(0).to_pylist()
                if k is not None]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_load_time_partitions_append(spark, root):
    fhvhv = read_family(spark, root, "fhvhv").limit(50)
    path = tmp("loads-") + "/t"
    spark.sql("DROP TABLE IF EXISTS loads_test")
    layout.write_by_load_time(spark, fhvhv, "loads_test", "2021-07-01T10:30:00", "day", path)
    first = sorted(os.listdir(local(path)))
    out = layout.write_by_load_time(spark, fhvhv, "loads_test", "2021-07-02T01:00:00", "month", path)
    assert out.schema["loaded_at"].dataType.simpleString() == "timestamp_ntz"
    got = sorted((r["loaded_at"], r["n"]) for r in
                 out.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n")).collect())
    assert got == [(dt.datetime(2021, 7, 1), 100)]
    assert set(first) <= set(os.listdir(local(path)))
    assert layout.load_instant("2021-07-02T01:45:10", "hour") == dt.datetime(2021, 7, 2, 1)
    assert layout.load_instant("2021-07-02T01:45:10", "year") == dt.datetime(2021, 1, 1)


def test_recluster_rewrites_only_named_days(spark, root):
    fhv = read_family(spark, root, "fhv")
    path = tmp("recluster-") + "/t"
    layout.write_clustered(spark, fhv, "recluster_test", "dropoff_datetime", "dispatching_base_num",
                           path)
    days = [dt.date(2019, 3, 1), dt.date(2019, 3, 2)]
    extra = layout.with_day(fhv, "dropoff_datetime").filter(F.col("day").isin(days))
    extra.write.mode("append").insertInto("recluster_test")
    spark.catalog.refreshTable("recluster_test")
    before = {f: os.path.getmtime(f) for f in data_files(path) if "day=2019-03-0" not in f}
    expected = sorted(map(tuple, spark.table("recluster_test").collect()), key=repr)
    out = layout.recluster(spark, "recluster_test", days, ["dispatching_base_num"],
                           tmp("recluster-staging-") + "/s")
    assert sorted(map(tuple, out.collect()), key=repr) == expected
    after = {f: os.path.getmtime(f) for f in data_files(path) if "day=2019-03-0" not in f}
    assert before == after
    for f in data_files(path):
        if "day=2019-03-01" in f or "day=2019-03-02" in f:
            keys = [k for k in pq.read_table(f, columns=["dispatching_base_num"]).column(0).to_pylist()
                    if k is not None]
            assert keys == sorted(keys)
