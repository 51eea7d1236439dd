"""Scalar column functions.

Each returns a ``Column`` built from ``pyspark.sql.functions``, so it runs inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payment type codes of the trip files and their descriptions.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_INTEGER_TEXT = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``, ``date`` or ISO text.

    Built from text, so no session or machine time zone can shift it.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value).replace("T", " ")
    return F.lit(text).cast("timestamp_ntz")


def parse_timestamp(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to a zone-less timestamp; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_int(c, type_name: str = "int") -> Column:
    """Base-10 integer text to an integer; anything else, including overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(type_name))


def parse_double(c) -> Column:
    """Decimal text (``8``, ``0.5``, ``.20``, ``-3.1``, ``1e3``) to a double; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), c.try_cast("double"))


def date_of(c) -> Column:
    """The calendar date of a timestamp."""
    return _col(c).cast("date")


def is_midnight(c) -> Column:
    """True when the time of day is exactly 00:00:00."""
    c = _col(c)
    return c == F.to_date(c).cast("timestamp_ntz")


def month_start(c) -> Column:
    """The first instant of the timestamp's calendar month, as a zone-less timestamp."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def hour_start(c) -> Column:
    """The timestamp cut to the full hour, zone-less."""
    c = _col(c)
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c))


def trip_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when the end comes first."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def year_range(c, years) -> Column:
    """``year(c)`` is one of ``years``, written as half-open timestamp ranges.

    Ranges reach the Parquet reader as pushed filters and prune row groups, which ``year(c) = y``
    does not.
    """
    c = _col(c)
    cond = None
    for y in sorted({int(y) for y in years}):
        part = (c >= ntz_literal(dt.datetime(y, 1, 1))) & (c < ntz_literal(dt.datetime(y + 1, 1, 1)))
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def payment_description(c) -> Column:
    """Description of a payment type code; any other code, or NULL, gives NULL."""
    c = _col(c)
    expr = None
    for code, text in PAYMENT_DESCRIPTIONS.items():
        expr = F.when(c == code, text) if expr is None else expr.when(c == code, text)
    return expr


def timestamp_text(c) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text, without any time-zone conversion."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def year_month_text(c) -> Column:
    """``YYYY-MM`` of a zone-less timestamp, without any time-zone conversion."""
    c = _col(c)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def _text(c: Column, data_type: T.DataType | None) -> Column:
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    return c.cast("string")


def surrogate_key(*cols, types=None) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``-``; NULL counts as empty text.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss``. Pass ``types`` (one Spark type per column) when a
    column is a timestamp, so it is formatted that way.
    """
    types = types or [None] * len(cols)
    parts = [F.coalesce(_text(_col(c), t), F.lit("")) for c, t in zip(cols, types)]
    return F.md5(F.concat_ws("-", *parts))


def route_label(pickup_name, dropoff_name, missing: str = "Unknown") -> Column:
    """``Pickup / Dropoff``, with ``missing`` standing in for an absent name."""
    return F.concat_ws(" / ", F.coalesce(_col(pickup_name), F.lit(missing)),
                       F.coalesce(_col(dropoff_name), F.lit(missing)))


def base_id(c) -> Column:
    """Encoded base id of a dispatching base number.

    Drops the first character, reads the rest as a base-10 integer ``n``, and gives ``s/`` when ``n``
    divides by 7, else ``e/``, followed by ``n`` in lower-case hex of at least three digits. Surrounding
    white space is ignored. A NULL base or an unreadable rest gives NULL.
    """
    rest = F.trim(F.substring(F.trim(_col(c)), 2, 1 << 30))
    n = parse_int(rest, "bigint")
    prefix = F.when(n % 7 == 0, F.lit("s/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def source_period(file_name) -> Column:
    """``YYYY-MM`` from a monthly file name that holds ``YYYY-MM`` or ``YYYY_MM``; NULL otherwise."""
    base = F.regexp_extract(_col(file_name), r"([^/]*)$", 1)
    year = F.regexp_extract(base, r"(\d{4})[-_](\d{2})", 1)
    month = F.regexp_extract(base, r"(\d{4})[-_](\d{2})", 2)
    return F.when(year != "", F.concat(year, F.lit("-"), month))


def exact_units(c, scale: int = 2) -> Column:
    """A decimal amount as a whole number of ``10**-scale`` units (cents by default), as bigint."""
    c = _col(c)
    if scale == 0:
        return F.round(c).cast("bigint")
    return F.round(c * F.lit(10 ** scale)).cast("bigint")


def exact_sum(c, scale: int = 2) -> Column:
    """Sum that counts each value as exact cents (``scale`` decimals) and returns a double.

    Summing doubles depends on row order; summing whole cents as 64-bit integers does not, so the
    result is the same on any cluster layout. The total is divided once at the end, which rounds
    it to the nearest double.
    """
    total = F.sum(exact_units(c, scale))
    return total.cast("double") / F.lit(10.0 ** scale) if scale else total.cast("double")


def exact_mean(c, scale: int = 2) -> Column:
    """Exact sum (see ``exact_sum``) over the count of non-NULL values; NULL when there is none."""
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, exact_sum(c, scale) / n)
