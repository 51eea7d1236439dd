"""Trips under way, shared rides and the demand forecast on small made-up trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farebox.jobs import fleet as jobs
from farebox.plans import fleet

TRIPS = "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
at = dt.datetime.fromisoformat


def test_peaks_count_trips_of_earlier_days_until_their_dropoff(spark):
    trips = [("a", at("2021-01-01 23:00:00"), at("2021-01-03 00:00:00")), ("a", at("2021-01-02 08:00:00"), at("2021-01-02 09:00:00")),
             ("a", at("2021-01-02 09:00:00"), at("2021-01-02 09:30:00")), ("a", at("2021-01-03 10:00:00"), at("2021-01-03 10:00:01")),
             ("a", at("2021-01-03 10:00:00"), at("2021-01-03 09:00:00")), ("b", at("2021-01-05 00:00:00"), None)]
    found = fleet.peak_trips_under_way(spark.createDataFrame(trips, TRIPS)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", dt.date(2021, 1, 1), 1, 1, at("2021-01-01 23:00:00")), ("a", dt.date(2021, 1, 2), 2, 2, at("2021-01-02 08:00:00")),
        ("a", dt.date(2021, 1, 3), 1, 1, at("2021-01-03 10:00:00"))]


def most_pairs(times, limit):
    """The largest matching by trying, for the first trip, every partner and none."""
    if len(times) < 2:
        return 0
    first, *rest = times
    return max([most_pairs(rest, limit)]
               + [1 + most_pairs(rest[:i] + rest[i + 1:], limit) for i, t in enumerate(rest) if t - first <= limit])


@pytest.mark.parametrize("minutes", [0, 5, 400])
def test_as_many_rides_are_shared_as_can_be(spark, minutes):
    draw = random.Random(minutes)
    routes = {n: sorted(at("2021-01-01 23:40:00") + dt.timedelta(minutes=draw.choice([0, 4, 5, 19, 20, 24, 25, 400, 1440, 1444]))
                        for _ in range(n)) for n in range(1, 8)}
    rows = [("a", 1, n, t) for n, times in routes.items() for t in times]
    trips = spark.createDataFrame(rows, "service_type string, PULocationID int, DOLocationID int, pickup_datetime timestamp_ntz")
    found = {r.DOLocationID: (r.trips, r.saved_trips) for r in fleet.shared_ride_savings(trips, minutes).collect()}
    assert found == {n: (n, most_pairs(times, dt.timedelta(minutes=minutes))) for n, times in routes.items()}


def test_the_forecast_beats_last_week_and_sees_nothing_of_the_month(spark, root):
    out = jobs.forecast_zone_demand(spark, root)
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual_trips")) ** 2))
    rows, forecast, naive, least, total = out.agg(
        F.count("*"), error("predicted_trips"), error("last_week_trips"), F.min("predicted_trips"), F.sum("actual_trips")).first()
    assert rows == 265 * 30 * 24 and forecast < naive and least >= 0
    trips, zones = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("fhvhv_trips", "taxi_zones"))
    june = F.date_format("pickup_datetime", "yyyy-MM") == "2021-06"
    assert total == trips.filter(june).count()
    without = fleet.forecast_zone_demand(trips.filter(~june), zones, dt.date(2021, 6, 1))
    columns = ["PULocationID", "pickup_hour", F.round("predicted_trips", 9), "last_week_trips"]
    assert out.select(*columns).exceptAll(without.select(*columns)).count() == 0
    week_before = trips.filter("pickup_datetime >= '2021-05-25' AND pickup_datetime < '2021-06-01'").count()
    assert out.filter("pickup_hour < '2021-06-08'").agg(F.sum("last_week_trips")).first()[0] == week_before
