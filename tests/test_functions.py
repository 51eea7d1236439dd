"""Scalar column functions on small hand-written rows, including the odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import columns as C
from tests.conftest import plan_text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    (".20", 0.2), ("8", 8.0), ("0.5", 0.5), ("-3.25", -3.25), ("1e3", 1000.0),
    ("N/A", None), ("abc", None), ("12..5", None), ("-", None), ("NULL", None), ("", None),
])
def test_parse_double(spark, text, expected):
    assert one(spark, C.parse_double("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("8", 8), ("-2", -2), ("1.0", None), ("2147483648", None), ("abc", None), (" 8", None),
])
def test_parse_int(spark, text, expected):
    assert one(spark, C.parse_int("v"), text) == expected


def test_parse_int_as_bigint_keeps_large_values(spark):
    assert one(spark, C.parse_int("v", "bigint"), "2147483648") == 2147483648


@pytest.mark.parametrize("text,expected", [
    ("2021-01-15 08:30:00", dt.datetime(2021, 1, 15, 8, 30)),
    ("2021-01-15", None), ("2021-01-15T08:30:00", None), ("2021-02-30 00:00:00", None),
    ("abc", None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, C.parse_timestamp("v"), text) == expected


def test_timestamp_helpers(spark):
    rows = [(dt.datetime(2021, 1, 15, 0, 0, 0), dt.datetime(2021, 1, 14, 23, 59, 0)),
            (dt.datetime(2021, 3, 14, 2, 30, 0), dt.datetime(2021, 3, 14, 3, 0, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    out = df.select(C.is_midnight("a").alias("m"), C.month_start("a").alias("ms"),
                    C.trip_seconds("a", "b").alias("s"), C.date_of("a").alias("d")).collect()
    assert [r["m"] for r in out] == [True, False]
    assert [r["ms"] for r in out] == [dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 1)]
    assert [r["s"] for r in out] == [-60, 1801]
    assert [r["d"] for r in out] == [dt.date(2021, 1, 15), dt.date(2021, 3, 14)]
    assert df.select(C.month_start("a")).schema[0].dataType.simpleString() == "timestamp_ntz"


@pytest.mark.parametrize("code,expected", [
    (1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"), (5, "Unknown"),
    (6, "Voided trip"), (7, None), (None, None),
])
def test_payment_description(spark, code, expected):
    assert one(spark, C.payment_description("v"), code, "v int") == expected


@pytest.mark.parametrize("base,expected", [
    ("B02884", "s/b44"), ("B00008", "e/008"), ("B70000", "s/11170"), ("B09513", "s/2529"),
    ("B09512 ", "e/2528"), ("b09512", "e/2528"), (None, None), ("Bxyz", None), ("B", None),
])
def test_base_id(spark, base, expected):
    assert one(spark, C.base_id("v"), base) == expected


def test_surrogate_key_treats_null_as_empty_text(spark):
    ts = dt.datetime(2021, 1, 1, 0, 15, 0)
    df = spark.createDataFrame([("yellow", None, ts)], "s string, v int, t timestamp_ntz")
    got = df.select(C.surrogate_key("s", "v", "t", types=[None, None, df.schema["t"].dataType])
                    .alias("k")).first()["k"]
    import hashlib
    assert got == hashlib.md5(b"yellow--2021-01-01 00:15:00").hexdigest()


def test_route_label_and_source_period(spark):
    df = spark.createDataFrame([("A", None, "x/fhvhv_tripdata_2021_02.csv"),
                                (None, "B", "yellow_tripdata_2021-03.csv"),
                                ("NV", "NA", "no_period.csv")], "a string, b string, f string")
    out = df.select(C.route_label("a", "b").alias("r"), C.source_period("f").alias("p")).collect()
    assert [r["r"] for r in out] == ["A / Unknown", "Unknown / B", "NV / NA"]
    assert [r["p"] for r in out] == ["2021-02", "2021-03", None]


def test_exact_sum_is_order_independent(spark):
    # Values whose double sum depends on the order of addition.
    values = [(0.1,), (0.2,), (0.3,), (1e6,), (-1e6,)] * 50
    df = spark.createDataFrame(values, "x double")
    a = df.repartition(7).agg(C.exact_sum("x").alias("s")).first()["s"]
    b = df.coalesce(1).agg(C.exact_sum("x").alias("s")).first()["s"]
    assert a == b == pytest.approx(30.0)
    assert df.filter("x > 1e9").agg(C.exact_mean("x").alias("m")).first()["m"] is None


def test_year_range_pushes_to_parquet(spark, root):
    from farebox.sources.tables import read_family
    df = read_family(spark, root, "fhv").filter(C.year_range("dropoff_datetime", [2019]))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(dropoff_datetime,2019-01-01T00:00)" in plan
    assert "LessThan(dropoff_datetime,2020-01-01T00:00)" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, root):
    from farebox.jobs import models, questions
    import hashlib
    ts = dt.datetime(2021, 3, 14, 2, 30, 0)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            key = df.select(C.surrogate_key("t", types=[df.schema["t"].dataType])).first()[0]
            assert key == hashlib.md5(b"2021-03-14 02:30:00").hexdigest()
            assert df.select(C.year_month_text("t")).first()[0] == "2021-03"
            day = questions.trips_on_day(spark, root).first()[0]
            year = questions.fhv_trips_in_year(spark, root).first()[0]
            ids = models.stage_trips(spark, root).agg(F.count_distinct("tripid")).first()[0]
            results.append((day, year, ids))
        assert len(set(results)) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
