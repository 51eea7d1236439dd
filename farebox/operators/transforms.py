"""Projections, renames, casts and row filters.

All of these are narrow transformations: they add no shuffle, and Catalyst pushes their filters and
column lists into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import columns as C

# Timestamp column prefixes of the taxi families.
TIMESTAMP_PREFIXES = ("tpep_", "lpep_")


def project(df: DataFrame, cols) -> DataFrame:
    """Select columns; a mapping selects and renames (``{new: old}``)."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(old).alias(new) for new, old in cols.items()])
    return df.select(*cols)


def rename_timestamps(df: DataFrame) -> DataFrame:
    """Strip the ``tpep_`` and ``lpep_`` prefixes from the pickup and dropoff columns."""
    renames = {}
    for c in df.columns:
        for p in TIMESTAMP_PREFIXES:
            if c.startswith(p) and c.endswith("_datetime"):
                renames[c] = c[len(p):]
    return df.withColumnsRenamed(renames) if renames else df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def tag_service(df: DataFrame, name: str, column: str = "service_type") -> DataFrame:
    """Add a constant service tag."""
    return df.withColumn(column, F.lit(name))


def common_columns(first: DataFrame, *rest: DataFrame) -> list[str]:
    """Columns present in every frame, matched by exact name, in the first frame's order."""
    shared = [c for c in first.columns]
    for other in rest:
        names = set(other.columns)
        shared = [c for c in shared if c in names]
    return shared


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; the column need not be kept afterwards."""
    return df.filter(F.col(col) == F.lit(value))


def filter_on_date(df: DataFrame, ts: str, day) -> DataFrame:
    """Rows whose timestamp falls on the calendar day ``day``.

    Written as a half-open range on the timestamp so the Parquet reader can skip row groups.
    """
    day = _as_date(day)
    start = dt.datetime.combine(day, dt.time())
    return df.filter((F.col(ts) >= C.ntz_literal(start))
                     & (F.col(ts) < C.ntz_literal(start + dt.timedelta(days=1))))


def touches_date(pickup: str, dropoff: str, day) -> Column:
    """Pickup or dropoff on ``day``, and neither timestamp exactly at midnight."""
    day = _as_date(day)
    on_day = (C.date_of(pickup) == F.lit(day)) | (C.date_of(dropoff) == F.lit(day))
    return on_day & ~C.is_midnight(pickup) & ~C.is_midnight(dropoff)


def filter_touching_date(df: DataFrame, day, pickup: str = "tpep_pickup_datetime",
                         dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Trips that start or end on ``day`` with neither timestamp at exactly midnight."""
    return df.filter(touches_date(pickup, dropoff, day))


def filter_years(df: DataFrame, ts: str, years) -> DataFrame:
    """Rows whose timestamp's year is one of ``years`` (an int or a list)."""
    years = [years] if isinstance(years, int) else list(years)
    return df.filter(C.year_range(ts, years))


def filter_range_in(df: DataFrame, ts: str, lo, hi, col: str, values) -> DataFrame:
    """Timestamp within ``[lo 00:00:00, hi 00:00:00]`` inclusive, and ``col`` one of ``values``.

    As in SQL ``BETWEEN`` with date literals, the upper bound is the first instant of ``hi``, so later
    times on that day are out.
    """
    lo = dt.datetime.combine(_as_date(lo), dt.time())
    hi = dt.datetime.combine(_as_date(hi), dt.time())
    return df.filter(F.col(ts).between(C.ntz_literal(lo), C.ntz_literal(hi))
                     & F.col(col).isin(list(values)))


def _as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))
