"""Querying DataFrames with SQL: name them as views, then run a statement over them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``sql`` over them.

    The statement is planned by Catalyst like the DataFrame API, so filters still reach the scans
    of the frames. Views live for the session; a later call replaces a view of the same name.
    """
    for name, df in frames.items():
        if not _NAME.match(name):
            raise ValueError(f"invalid view name {name!r}")
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
