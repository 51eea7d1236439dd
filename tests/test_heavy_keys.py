"""Keys that hold much of a table are spread over tasks and files."""

from __future__ import annotations

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.operators.joins import join_spread
from farebox.sinks import layout


@pytest.fixture
def trips(spark):
    """A third of the rows have one key and are all alike, a tenth have none."""
    rows = [("hot", 1)] * 400 + [(None, 1)] * 120 + [(f"k{i % 90:02}", i) for i in range(680)]
    return spark.createDataFrame(rows, "base string, n int").repartition(5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_spread_join_equals_a_plain_one(spark, trips, how):
    names = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("k01", "z"), (None, "no"), ("absent", "a")],
                                  "base string, name string")
    found = join_spread(trips, names, ["base"], how, rows_per_task=50)
    expected = trips.join(names, ["base"], how)
    assert found.columns == expected.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    with pytest.raises(ValueError):
        join_spread(trips, names, ["base"], "full")


def test_a_heavy_key_is_joined_by_many_tasks(spark, trips):
    for key, value in {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}.items():
        spark.conf.set(key, value)
    try:
        names = spark.createDataFrame([("hot", "x")], "base string, name string")
        joined = join_spread(trips, names, ["base"], rows_per_task=20).withColumn("task", F.spark_partition_id())
        rows = [r["count"] for r in joined.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(rows) == 400 and len(rows) >= 10 and max(rows) <= 100


@pytest.mark.parametrize("most_rows, parts_of_hot", [(1000, 1), (100, 4)])
def test_files_hold_disjoint_ranges_and_heavy_keys_have_their_own(spark, trips, tmp_path, most_rows, parts_of_hot):
    path = str(tmp_path / "table")
    table = layout.write_multi_clustered(spark, trips, "heavy_test", ["base"], path, files=10, most_rows=most_rows)
    assert Counter(map(tuple, table.collect())) == Counter(map(tuple, trips.collect()))
    files = [pq.read_table(f)["base"].to_pylist() for f in glob.glob(f"{path}/*.parquet")]
    files = [f for f in files if f]
    assert max(map(len, files)) <= max(2 * 120, 400 // parts_of_hot + 5)
    assert sum("hot" in f for f in files) == parts_of_hot
    ranges = []
    for keys in files:
        order = [(k is not None, k or "") for k in keys]
        assert order == sorted(order)
        if set(keys) & {"hot"}:
            assert set(keys) == {"hot"}
        ranges.append((order[0], order[-1]))
    ranges = sorted(set(ranges))
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_an_empty_table_can_be_clustered(spark, trips, tmp_path):
    none = trips.limit(0)
    assert layout.write_multi_clustered(spark, none, "heavy_none", ["base", "n"], str(tmp_path / "t")).count() == 0
