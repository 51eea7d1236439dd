"""Streaming loads: each landed file once, across restarts, and a report kept current."""

from __future__ import annotations

import os
import shutil
import tempfile
from farebox.schemas import family
from farebox.streaming import revenue

# Made-up trip lines for the test.
Y1 = "1,2021-01-15 08:00:00,2021-01-15 08:20:00,1,1.20,1,N,132,7,1,10,0.5,0.5,2,0,0.3,13.3,2.5"
Y2 = "2,2021-02-03 09:00:00,2021-02-03 09:10:00,2,.5,1,N,4,7,2,5,0,0.5,0,0,0.3,6.3,"
G1 = "2,2021-01-20 10:00:00,2021-01-20 10:30:00,N,1,74,75,1,3.1,12,0,0.5,1,0,,0.3,13.8,1,1,0"


def land(folder, name, header, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    staged = path + ".tmp"
    with open(staged, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header] + lines) + "\n")
    shutil.move(staged, path)


def jobs_of(spark, query) -> int:
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))


def test_both_services_are_reported_in_one_pass(spark):
    base = tempfile.mkdtemp(prefix="jobs-", dir="/tmp")
    land(f"{base}/in", "yellow_tripdata_2021-01.csv", family("yellow").header(), [Y1])
    land(f"{base}/in", "green_tripdata_2021-01.csv", family("green").header(), [G1])
    query = revenue.stream_monthly_revenue(spark, f"{base}/in", f"{base}/report", f"{base}/ckpt")
    assert 0 < jobs_of(spark, query) <= 8
    assert {r["service_type"]: r["revenue_monthly_total_amount"] for r in spark.read.parquet(f"{base}/report").collect()} \
        == {"yellow": 13.3, "green": 13.8}
