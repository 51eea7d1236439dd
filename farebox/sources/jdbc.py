"""Reading trip tables from a relational database over JDBC, in parallel slices.

The database URL, table and driver come from the caller; nothing here names a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _options(properties: dict | None, prefer_ntz: bool, push_down: bool) -> dict:
    opts = {"preferTimestampNTZ": str(prefer_ntz).lower(),
            "pushDownPredicate": str(push_down).lower()}
    opts.update(properties or {})
    return opts


def split_bounds(spark: SparkSession, url: str, table: str, column: str,
                 properties: dict | None = None) -> tuple:
    """The minimum and maximum of ``column``, computed by the database in one small query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.options(**(properties or {})).jdbc(url, q).first()
    return row[0], row[1]


def read_jdbc(spark: SparkSession, url: str, table: str, split_on: str | None = None,
              lower=None, upper=None, slices: int = 8, properties: dict | None = None,
              prefer_ntz: bool = True, push_down: bool = True) -> DataFrame:
    """A database table as a DataFrame, read in ``slices`` parallel range queries on ``split_on``.

    The bounds only decide where the slices split: the first slice also takes values below ``lower``
    and NULLs, the last takes values above ``upper``, so every row is read exactly once whatever the
    bounds. Without bounds they are asked of the database. Timestamps without a zone read as
    ``timestamp_ntz``. Set ``push_down=False`` for databases that reject some pushed filters.
    """
    opts = _options(properties, prefer_ntz, push_down)
    if split_on is None:
        return spark.read.options(**opts).jdbc(url, table)
    if lower is None or upper is None:
        lo, hi = split_bounds(spark, url, table, split_on, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return spark.read.options(**opts).jdbc(url, table)
    if upper <= lower:
        upper = lower + 1
    return spark.read.options(**opts).jdbc(url, table, column=split_on, lowerBound=lower,
                                           upperBound=upper, numPartitions=int(slices))
