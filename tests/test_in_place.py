"""Landed files queried where they lie, and types inferred over files of different widths."""

from __future__ import annotations

import pytest
from farebox.sources import in_place

# Made-up trip lines for the test.
TRIP = "1,2021-01-15 08:00:00,2021-01-15 08:20:00,1,1.20,1,N,132,7,1,10,0.5,0.5,2,0,0.3,13.3,2.5"
BAD = 'x,2021-01-15,"2021-01-15 08:20:00",,.20'


def land(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join([*lines, ""]).encode())


def test_a_name_that_is_no_table_name_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        in_place.register_landed_table(spark, "a b", str(tmp_path), "yellow")
