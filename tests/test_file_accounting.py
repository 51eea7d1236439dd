"""No landed row, file or load goes missing: files of odd shapes, late files, repeated loads."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.plans import questions
from farebox.schemas import family
from farebox.sinks import convert, layout, routing
from farebox.streaming import revenue

YELLOW = family("yellow").names
HEADER = ",".join(YELLOW)


def trip(distance="1.5", flag="N"):
    """One made-up yellow trip as a CSV line."""
    values = {"VendorID": "1", "tpep_pickup_datetime": "2021-01-02 03:04:05",
              "tpep_dropoff_datetime": "2021-01-02 03:14:05", "passenger_count": "1",
              "trip_distance": distance, "store_and_fwd_flag": flag, "total_amount": "9.5"}
    return ",".join(values.get(c, "1") for c in YELLOW)


def land(folder, name, lines):
    path = folder / f"yellow_tripdata_{name}.csv"
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def test_a_lost_state_folder_stops_the_revenue_stream(spark, tmp_path):
    watched = tmp_path / "in"
    watched.mkdir()
    run = lambda state: revenue.stream_monthly_revenue(
        spark, str(watched), str(tmp_path / "report"), str(tmp_path / "checkpoint"), str(tmp_path / state))
    land(watched, "2021-01", [HEADER, trip()])
    run("state")
    land(watched, "2021-02", [HEADER, trip()])
    with pytest.raises(Exception, match="state version 0 is missing"):
        run("elsewhere")


def test_every_landed_file_is_routed_and_counted(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    land(src, "2021-01", [])
    land(src, "2021-02", [HEADER])
    land(src, "2021-03", ["", HEADER, trip()])
    out = routing.route_by_family(spark, str(src), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("yellow_tripdata_2021-01.csv", "yellow", 0), ("yellow_tripdata_2021-02.csv", "yellow", 0),
        ("yellow_tripdata_2021-03.csv", "yellow", 2)]
    assert sorted(os.listdir(tmp_path / "out" / "yellow")) == sorted(os.listdir(src))


def test_a_converted_line_is_parsed_once(spark, tmp_path, monkeypatch):
    src = tmp_path / "in"
    src.mkdir()
    land(src, "2021-01", [HEADER, trip(), trip("abc"), trip('"2.5"')])
    checked, parse = spark.sparkContext.accumulator(0), convert.parse_with_validity

    def seen(valid):
        checked.add(1)
        return valid

    monkeypatch.setattr(convert, "parse_with_validity",
                        lambda *a: parse(*a).withColumn("__valid", F.udf(seen, "boolean")("__valid")))
    bad = convert.convert_csv_to_parquet(spark, str(src), "yellow", str(tmp_path / "out"))
    assert checked.value == 3
    assert sorted(r.trip_distance for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1.5, 2.5]
    assert [(r.line_no, r.line) for r in spark.read.parquet(bad).collect()] == [(3, trip("abc"))]


def test_reclustered_days_are_sorted_in_every_file(spark, tmp_path):
    day = dt.datetime(2021, 1, 1)
    rows = spark.range(4000).selectExpr("id % 97 AS k", "id AS v").withColumn("ts", C.ntz_literal(day))
    table = "uneven_days"
    layout.write_clustered(spark, rows, table, "ts", "k", str(tmp_path / "t"))
    for part in (rows.limit(1500), rows.limit(10)):
        layout.with_day(part, "ts").write.mode("append").partitionBy("day").format("parquet").saveAsTable(table)
    layout.recluster(spark, table, [day.date()], ["k"], str(tmp_path / "staging"))
    found = 0
    for name in (tmp_path / "t" / "day=2021-01-01").glob("*.parquet"):
        keys = [r.k for r in spark.read.parquet(str(name)).select("k").collect()]
        found += len(keys)
        assert keys == sorted(keys)
    assert found == 5510


def test_top_origin_counts_named_zones(spark):
    """Zones 1 and 2 share a name; trips without a known zone have no origin."""
    zones = spark.createDataFrame([(1, "Old Town"), (2, "Old Town"), (3, "Pier")], "LocationID int, Zone string")
    trips = spark.createDataFrame([(1, 3), (2, 3), (3, 3), (None, 3), (9, 3), (3, 1)],
                                  "PULocationID int, DOLocationID int")
    out = questions.top_origin_for_zone(trips, zones, "Pier", 2).collect()
    assert [tuple(r)[:2] for r in out] == [("Old Town", 2), ("Pier", 1)]
