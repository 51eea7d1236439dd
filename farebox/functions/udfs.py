"""User-defined functions: Arrow-batched Python UDFs and SQL functions defined in SQL."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def apply_scalar_udf(df: DataFrame, fn: Callable, col: str, return_type: T.DataType,
                     output: str) -> DataFrame:
    """Add ``output`` computed by the Python function ``fn`` of ``col``.

    The UDF is Arrow-batched, which moves whole column batches between the JVM and Python. Prefer a
    built-in expression where one exists; this is for logic Spark cannot express.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, udf(F.col(col)))


def register_sql_function(spark: SparkSession, name: str, args: str, returns: str, body: str) -> None:
    """Define a reusable temporary SQL function, such as a code-to-text mapping.

    ``args`` is the parameter list (``"code INT"``), ``returns`` the result type and ``body`` a SQL
    expression over the parameters. The function expands inline, so it stays inside code generation.
    """
    if not _NAME.match(name):
        raise ValueError(f"invalid function name {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
