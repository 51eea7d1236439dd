"""Months that are delivered again replace the old ones, and the differences are listed."""

from __future__ import annotations

from collections import Counter

import pytest

from farebox.plans import reissues
from farebox.schemas import family

# Made-up trip lines for the test.
TRIP = "1,2021-01-15 08:00:00,2021-01-15 08:20:00,1,8,1,N,132,7,1,10,0.5,0.5,2,0,0.3,{},2.5"
A, B, C, D = (TRIP.format(total) for total in ("13.3", "20", "", "7"))
HEADER = family("yellow").header()


def land(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines, ""]), encoding="utf-8")


def totals(rows):
    return Counter((r.month_file[-6:-4], r.total_amount) for r in rows.collect())


def test_a_later_delivery_replaces_its_months(spark, tmp_path):
    first, later, dest = tmp_path / "first", tmp_path / "later", str(tmp_path / "trips")
    land(first / "a" / "yellow_tripdata_2021-01.csv", A, A, B, C, "cut,short")
    land(first / "b" / "yellow_tripdata_2021-01.csv", D)
    land(first / "a" / "yellow_tripdata_2021-02.csv", A)
    land(first / "a" / "yellow_tripdata_2021-03.csv", B)
    assert reissues.apply_delivery(spark, str(first), "yellow", dest).count() == 4 + 1 + 1

    # January has one A less, B written otherwise, C as before and D corrected; March has no good line left.
    land(later / "yellow_tripdata_2021-01.csv", C, B.replace(",8,", ",8.00,").replace(",20,", ",20.0,"), A,
         TRIP.format("7.5"), "junk")
    land(later / "yellow_tripdata_2021-03.csv")
    changes = reissues.apply_delivery(spark, str(later), "yellow", dest)
    assert changes.columns == ["month_file", *family("yellow").names, "copies_before", "copies_after"]
    assert ({(r.month_file[-6:-4], r.total_amount, r.copies_before, r.copies_after) for r in changes.collect()}
            == {("01", 13.3, 2, 1), ("01", 7.0, 1, 0), ("01", 7.5, 0, 1), ("03", 20.0, 1, 0)})
    expected = Counter({("01", 13.3): 1, ("01", 20.0): 1, ("01", None): 1, ("01", 7.5): 1, ("02", 13.3): 1})
    assert totals(reissues.read_months(spark, dest, "yellow")) == expected
    assert reissues.apply_delivery(spark, str(later), "yellow", dest).count() == 0
    assert totals(reissues.read_months(spark, dest, "yellow")) == expected
    bad = spark.read.parquet(f"{dest}/quarantined_lines").collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in bad) == [
        ("a/yellow_tripdata_2021-01.csv", 6, "cut,short"), *[("yellow_tripdata_2021-01.csv", 6, "junk")] * 2]


def test_a_delivery_that_fails_changes_nothing(spark, tmp_path, monkeypatch):
    land(tmp_path / "in" / "yellow_tripdata_2021-01.csv", A)
    dest = str(tmp_path / "trips")
    assert reissues.read_months(spark, dest, "yellow").count() == 0
    reissues.apply_delivery(spark, str(tmp_path / "in"), "yellow", dest)
    land(tmp_path / "in" / "yellow_tripdata_2021-01.csv", B, B)
    version = spark.range(0).select("id")
    with monkeypatch.context() as m:
        # Stops after the new rows are written and before they are published.
        m.setattr(type(version), "coalesce", lambda *_: pytest.fail("stopped"))
        with pytest.raises(BaseException, match="stopped"):
            reissues.apply_delivery(spark, str(tmp_path / "in"), "yellow", dest)
    assert totals(reissues.read_months(spark, dest, "yellow")) == {("01", 13.3): 1}
