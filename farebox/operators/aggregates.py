"""Counts and grouped aggregates.

Every aggregate here is decomposable, so Spark computes a partial result in each task before the
shuffle and only one row per group and task crosses the network; a hot key costs no more than a cold
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_trips(df: DataFrame, name: str = "n_trips") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row holding the exact number of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def count_by(df: DataFrame, *keys, name: str = "trips") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_share(counts: DataFrame, measure: str = "trips", name: str = "share_pct") -> DataFrame:
    """Add each row's percentage of the measure's total.

    Meant for small results such as one row per service: the total is a window over the whole
    result, which runs in one task.
    """
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return counts.withColumn(name, F.col(measure) * F.lit(100.0) / total)
