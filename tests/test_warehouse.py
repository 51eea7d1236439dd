"""The trip warehouse is refreshed as a whole or not at all."""

from __future__ import annotations

import pytest

from farebox.plans import models, warehouse
from farebox.schemas import family

# Made-up landed lines for the test.
YELLOW = "1,2021-01-15 08:00:00,2021-01-15 08:20:00,1,1.20,1,N,4,7,1,10,0.5,0.5,2,0,0.3,13.3,2.5"
GREEN = "2,2021-01-20 10:00:00,2021-01-20 10:30:00,N,1,4,4,1,3.1,12,0,0.5,1,0,,0.3,13.8,1,1,0"
UNKNOWN_ZONE = YELLOW.replace(",4,7,", ",4,9,")
FHV = '"B1",2019-04-01 00:00:00,2019-04-01 00:10:00,4,7,,"B2"'
FHV_HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


def land(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([*lines, ""]), encoding="utf-8")


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    land(folder / "a" / "yellow_tripdata_2021-01.csv", family("yellow").header(), YELLOW, YELLOW, UNKNOWN_ZONE, "cut,short")
    land(folder / "b" / "yellow_tripdata_2021-01.csv", family("yellow").header(), YELLOW)
    land(folder / "a" / "green_tripdata_2021-01.csv", family("green").header(), GREEN)
    land(folder / "a" / "fhv_tripdata_2019-04.csv", FHV_HEADER, FHV, FHV.replace(",4,", ",abc,"), FHV + ",more")
    return folder


def counts(spark):
    return {t: spark.table(f"wh_{t}").count() for t in warehouse.TABLES}


def test_all_tables_change_together_or_not_at_all(spark, landing, tmp_path, monkeypatch):
    zones = spark.createDataFrame([(4, "A", "Four", "Yellow Zone"), (7, "B", "NA", "N/A"), (9, "Unknown", "NV", "N/A")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    location = str(tmp_path / "warehouse")
    refresh = lambda: warehouse.refresh_trip_warehouse(spark, str(landing), zones, location, "wh_")
    refresh()
    first = {"dim_zones": 3, "fact_trips": 4, "fact_fhv_trips": 1, "quarantined_lines": 3}
    assert counts(spark) == first
    assert ({tuple(r) for r in spark.table("wh_quarantined_lines").collect()}
            == {("a/yellow_tripdata_2021-01.csv", 5, "cut,short"), ("a/fhv_tripdata_2019-04.csv", 4, FHV + ",more"),
                ("a/fhv_tripdata_2019-04.csv", 3, FHV.replace(",4,", ",abc,"))})
    before = sorted(map(str, spark.table("wh_fact_trips").collect()))
    refresh()
    assert sorted(map(str, spark.table("wh_fact_trips").collect())) == before

    land(landing / "c" / "yellow_tripdata_2021-02.csv", family("yellow").header(), YELLOW)
    with monkeypatch.context() as m:
        # This run breaks off after it has written the new trip fact.
        m.setattr(models, "fact_fhv_trips", lambda fhv, zones: fhv.selectExpr("raise_error('stopped') AS x"))
        with pytest.raises(Exception, match="stopped"):
            refresh()
    assert counts(spark) == first
    refresh()
    assert counts(spark) == first | {"fact_trips": 5}


def test_a_file_that_is_no_csv_stops_the_run(spark, landing):
    land(landing / "a" / "green_tripdata_2021-02.xlsx", "x")
    with pytest.raises(ValueError, match="not a CSV"):
        warehouse.convert_landed(spark, str(landing))


def test_readers_of_a_version_skip_the_others(spark, tmp_path):
    for n in (1, 2):
        warehouse.publish(spark, {"numbers": spark.range(n)}, str(tmp_path))
    warehouse.open_warehouse(spark, str(tmp_path), "one_", ("numbers",))
    table = spark.table("one_numbers")
    assert table.count() == 2
    assert "PartitionFilters: [isnotnull(version" in table._jdf.queryExecution().toString()
