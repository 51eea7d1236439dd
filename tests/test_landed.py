"""Landed CSV reading on hand-written files: headers, marks, carriage returns, ragged lines, splits."""

from __future__ import annotations

import os
import tempfile

import pytest

from farebox.schemas import family
from farebox.sinks import convert

YELLOW_HEADER = family("yellow").header()

# Made-up trip lines for the test, including deliberately broken ones.
GOOD = "1,2021-01-15 08:00:00,2021-01-15 08:20:00,1,.20,1,N,132,7,1,10,0.5,0.5,2,0,0.3,13.3,0"
SHORT = "2,2021-01-15 09:00:00"
BAD_NUMBER = "1,2021-01-15 08:00:00,2021-01-15 08:20:00,1,12..5,1,N,132,7,1,10,0.5,0.5,2,0,0.3,13.3,0"
EXTRA = GOOD + ",99,extra"
QUOTED = '"2","2021-01-16 10:00:00","2021-01-16 10:05:00",,1.5,,"Y",4,5,2,7,0,0.5,0,0,0.3,7.8,'


def write(folder, name, lines, ending="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(ending.join(lines) + ending)
    return path


@pytest.fixture()
def landing():
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    write(folder, "up1/yellow_tripdata_2021-01.csv",
          ["\ufeff" + YELLOW_HEADER, GOOD, "", SHORT, YELLOW_HEADER, BAD_NUMBER, EXTRA], "\r\n")
    write(folder, "up2/yellow_tripdata_2021-02.csv", [YELLOW_HEADER, QUOTED, GOOD, GOOD])
    write(folder, "up2/green_tripdata_2021-02.csv", [family("green").header(), "2,2021-02-01"])
    return folder


def test_convert_quarantines_bad_lines_and_refuses_non_csv(spark, landing):
    dest = tempfile.mkdtemp(prefix="converted-", dir="/tmp") + "/out"
    quarantine = convert.convert_csv_to_parquet(spark, landing, "yellow", dest)
    converted = spark.read.parquet(dest)
    assert converted.columns == family("yellow").names + ["source_file"]
    assert converted.count() == 4
    bad = sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(quarantine).collect())
    assert bad == [("up1/yellow_tripdata_2021-01.csv", n) for n in (4, 6, 7)]
    with pytest.raises(Exception):
        convert.convert_csv_to_parquet(spark, landing, "yellow", dest)
    convert.convert_csv_to_parquet(spark, landing, "yellow", dest, mode="overwrite")
    assert spark.read.parquet(dest).count() == 4
    write(landing, "up3/yellow_tripdata_2021-03.parquet", ["not csv"])
    with pytest.raises(ValueError, match="not a CSV input"):
        convert.convert_csv_to_parquet(spark, landing, "yellow", dest + "2")
