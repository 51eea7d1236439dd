"""Zone demand from a stream: late trips, restarts and batch sizes do not change the counts."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.schemas import family
from farebox.streaming import demand

ZONES = [(4, "Borough A", "Zone A"), (7, "Borough B", "Zone B")]


def trip(when, zone):
    return ("HV0101", "B01", when and dt.datetime.fromisoformat(when), dt.datetime(2021, 1, 1), zone, 1, None)


# Made-up arrivals; the second one has a clock fault, and all later ones are years behind it.
ARRIVALS = [[trip("2021-01-01 08:59:59", 4), trip("2021-01-01 09:00:00", 4)], [trip("2035-05-05 00:00:00", 7)],
            [trip("2021-01-01 08:00:00", 4), trip("2021-01-01 08:00:00", 4), trip("2021-01-01 08:30:00", 99)],
            [trip("2002-02-02 23:59:59", 7), trip(None, 7), trip("2021-01-01 09:59:00", None)]]
EXPECTED = {("2021-01-01 08", 4, "Zone A", 3), ("2021-01-01 09", 4, "Zone A", 1), ("2035-05-05 00", 7, "Zone B", 1),
            ("2021-01-01 08", 99, None, 1), ("2002-02-02 23", 7, "Zone B", 1), ("2021-01-01 09", None, None, 1)}


@pytest.mark.parametrize("order, files", [([0, 1, 2, 3], 1), ([3, 1, 2, 0], 2)])
def test_counts_do_not_depend_on_order_batches_or_restarts(spark, tmp_path, order, files):
    watched, dest, checkpoint = (str(tmp_path / d) for d in ("in", "counts", "checkpoint"))
    zones = spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string")
    assert demand.read_zone_demand(spark, dest, zones).count() == 0
    seen = []
    for i in order:
        spark.createDataFrame(ARRIVALS[i], family("fhvhv").schema()).coalesce(1).write.mode("append").parquet(watched)
        if i % 2:
            demand.stream_zone_demand(spark, watched, dest, checkpoint, max_files_per_trigger=files)
            seen.append(demand.read_zone_demand(spark, dest, zones).count())
    demand.stream_zone_demand(spark, watched, dest, checkpoint)
    demand.stream_zone_demand(spark, watched, dest, checkpoint)
    found = demand.read_zone_demand(spark, dest, zones).collect()
    assert len(found) == len(EXPECTED)
    assert {(f"{r.window_start:%Y-%m-%d %H}", r.PULocationID, r.zone, r.trips) for r in found} == EXPECTED
    assert 0 < seen[0] < len(EXPECTED)


def test_other_windows(spark):
    trips = spark.createDataFrame(ARRIVALS[0] + ARRIVALS[2], family("fhvhv").schema())
    found = {(r.window_start.hour, r.PULocationID, r.trips)
             for r in demand.window_counts(trips, "pickup_datetime", "1 day").collect()}
    assert found == {(0, 4, 4), (0, 99, 1)}
    with pytest.raises(ValueError):
        demand.window_counts(trips, "pickup_datetime", "soon")
