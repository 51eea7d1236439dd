"""Reports and facts on a few trips made up for the test, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.plans import comparisons, models, questions, reports
from farebox.schemas import ZONE_COLUMNS, family, struct_of
from tests.conftest import rows_of_spark

ZONES = [(1, "North", "Harbor", "Boro Zone"), (2, "North", "Harbor", "Boro Zone"),
         (3, "South", "Mill", "Yellow Zone"), (264, "Unknown", "NV", "N/A")]


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, struct_of(ZONE_COLUMNS))


def trips(spark, name, *rows):
    """Trips of a family; each row names the fields that matter, all others are NULL."""
    schema = family(name).schema()
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


@pytest.fixture(scope="module")
def yellow(spark):
    def trip(start, end, pickup, dropoff, total, **more):
        return {"tpep_pickup_datetime": at(start), "tpep_dropoff_datetime": at(end), "PULocationID": pickup,
                "DOLocationID": dropoff, "total_amount": total, "fare_amount": total, **more}

    twice = trip("2020-01-31 23:59:59", "2020-02-01 00:10:00", 1, 3, 10.1, passenger_count=2, trip_distance=1.125)
    return trips(spark, "yellow", twice, twice,
                 trip("2020-01-05 08:00:00", "2020-01-05 08:05:00", 2, 3, 0.2, payment_type=1, VendorID=1),
                 trip("2020-02-01 00:00:00", "2020-02-01 00:01:00", 3, 264, -4.0, payment_type=9),
                 trip("2020-02-01 00:30:00", "2020-02-01 00:20:00", 77, 3, 5.0))


@pytest.fixture(scope="module")
def green(spark):
    return trips(spark, "green", {
        "lpep_pickup_datetime": at("2020-01-31 23:00:00"), "lpep_dropoff_datetime": at("2020-02-01 01:00:00"),
        "PULocationID": 1, "DOLocationID": 2, "total_amount": 7.0, "fare_amount": 6.5, "trip_type": 2})


def test_monthly_revenue_counts_repeats_and_splits_months(green, yellow):
    report = reports.monthly_revenue(reports.unified_trips(green, yellow)).select(
        "revenue_zone", F.month("revenue_month"), "service_type", "revenue_monthly_total_amount",
        "avg_monthly_passenger_count", "avg_monthly_trip_distance")
    assert sorted(rows_of_spark(report), key=repr) == [
        (1, 1, "green", 7.0, None, None), (1, 1, "yellow", 20.2, 2.0, 1.125), (2, 1, "yellow", 0.2, None, None),
        (3, 2, "yellow", -4.0, None, None), (77, 2, "yellow", 5.0, None, None)]


def test_facts_keep_trips_between_known_zones(spark, green, yellow, zones):
    fact = models.fact_trips(green, yellow, zones).select(
        "service_type", "pickup_locationid", "pickup_zone", "dropoff_borough", "trip_type")
    assert sorted(rows_of_spark(fact), key=repr) == [
        ("green", 1, "Harbor", "North", 2), ("yellow", 1, "Harbor", "South", None),
        ("yellow", 1, "Harbor", "South", None), ("yellow", 2, "Harbor", "South", None)]
    fhv = trips(spark, "fhv", *({"dispatching_base_num": "B1 ", "pickup_datetime": at("2019-05-02 10:00:00"),
                                 "PULocationID": a, "DOLocationID": b} for a, b in ((1, 3), (None, 3), (1, 264))))
    assert rows_of_spark(models.fact_fhv_trips(fhv, zones).select("dispatching_base_num", "dropoff_zone")) == [
        ("B1 ", "Mill")]
    coverage = comparisons.fhv_fact_coverage(models.stage_fhv(fhv), zones)
    assert [r[1:5] for r in rows_of_spark(coverage)] == [(3, 1, 1, 1)]


def test_zones_that_share_a_name_merge_in_routes_and_origins(yellow, zones):
    means = rows_of_spark(questions.avg_total_by_route(yellow, zones))
    assert means == [("Harbor", "Mill", 6.8), ("Mill", "NV", -4.0)]
    assert rows_of_spark(questions.top_origin_for_zone(yellow, zones, "Mill")) == [("Harbor", 3)]


def test_hourly_revenue_puts_services_side_by_side(green, yellow, zones):
    hours = comparisons.compare_hourly_revenue(reports.unified_trips(green, yellow), zones)
    assert sorted(rows_of_spark(hours), key=lambda row: row[:2]) == [
        (at("2020-01-05 08:00:00"), 2, "North", "Harbor", 0, None, 1, 0.2),
        (at("2020-01-31 23:00:00"), 1, "North", "Harbor", 1, 7.0, 2, 20.2),
        (at("2020-02-01 00:00:00"), 3, "South", "Mill", 0, None, 1, -4.0),
        (at("2020-02-01 00:00:00"), 77, None, None, 0, None, 1, 5.0)]


def test_model_checks_count_every_failing_row(green, yellow, zones):
    staged = models.stage_trips(green, "green").unionByName(models.stage_trips(yellow, "yellow"))
    checks = rows_of_spark(comparisons.check_trip_models(staged, models.dim_zones(zones)))
    assert {(s, c): n for s, c, n, _ in checks if n} == {
        ("yellow", "tripid"): 2, ("yellow", "pickup_locationid"): 1, ("yellow", "payment_type"): 1}
    assert len(checks) == 8 and all(passed == (n == 0) for *_, n, passed in checks)


def test_travel_times_are_lengths_that_occur(spark):
    lengths = [(1, 2, s) for s in (60, 60, 90, 100, 5000)] + [(2, 1, 7), (2, 1, 0), (2, 1, -5), (None, 1, 9)]
    times = comparisons.route_travel_times(
        spark.createDataFrame(lengths, "PULocationID int, DOLocationID int, seconds long"))
    assert sorted(rows_of_spark(times)) == [(1, 2, 5, 90, 5000), (2, 1, 1, 7, 7)]
