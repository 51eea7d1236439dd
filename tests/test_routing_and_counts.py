"""Routing landed files by family, and approximate distinct counts."""

from __future__ import annotations

import datetime as dt
import filecmp
import os
import tempfile

from farebox.plans import questions
from farebox.sinks import routing
from tests.conftest import duck_views


def test_files_are_copied_unchanged_and_sources_kept(spark):
    src = tempfile.mkdtemp(prefix="mixed-", dir="/tmp")
    names = ["x/yellow_tripdata_2021-01.csv", "x/fhvhv_tripdata_2021_02.csv",
             "y/fhv_tripdata_2019-01.csv", "y/notes.txt"]
    for i, n in enumerate(names):
        os.makedirs(os.path.dirname(os.path.join(src, n)), exist_ok=True)
        with open(os.path.join(src, n), "wb") as fh:
            fh.write(("\ufeffh1,h2\r\n" + "1,2\r\n" * (i + 1) + "\r\n").encode("utf-8"))
    dest = tempfile.mkdtemp(prefix="routed-", dir="/tmp")
    out = {r["file_name"]: r for r in routing.route_by_family(spark, src, dest).collect()}
    assert out["x/yellow_tripdata_2021-01.csv"]["family"] == "yellow"
    assert out["x/fhvhv_tripdata_2021_02.csv"]["family"] == "fhvhv"
    assert out["y/notes.txt"]["family"] is None
    assert out["y/fhv_tripdata_2019-01.csv"]["data_lines"] == 3
    for n, fam in [("x/yellow_tripdata_2021-01.csv", "yellow"),
                   ("x/fhvhv_tripdata_2021_02.csv", "fhvhv"), ("y/fhv_tripdata_2019-01.csv", "fhv")]:
        assert filecmp.cmp(os.path.join(src, n), os.path.join(dest, fam, n), shallow=False)
        assert os.path.exists(os.path.join(src, n))
    assert not os.path.exists(os.path.join(dest, "notes.txt"))


def test_approximate_bases_are_close_and_exact_when_small(spark, root):
    from farebox.jobs.questions import EXACT_DISTINCT_BASES_BY_MONTH_SQL
    from farebox.sources.tables import read_family
    approx = {r[0]: r[1] for r in
              questions.approx_distinct_bases_by_month(read_family(spark, root, "fhv")).collect()}
    exact = dict(duck_views(root).sql(EXACT_DISTINCT_BASES_BY_MONTH_SQL).fetchall())
    assert set(approx) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_approximate_bases_on_many_values(spark):
    rows = [(dt.datetime(2020, 1 + i % 2, 5), f"B{i:05d}") for i in range(30000)]
    rows += [(dt.datetime(2020, 3, 1), f"B{i:05d}") for i in range(99)]
    df = spark.createDataFrame(rows, "dropoff_datetime timestamp_ntz, dispatching_base_num string")
    out = {r[0].month: r[1] for r in questions.approx_distinct_bases_by_month(df).collect()}
    assert out[3] == 99
    assert abs(out[1] - 15000) <= 750 and abs(out[2] - 15000) <= 750
