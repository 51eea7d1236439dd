"""Lake tables stored as ``<root>/<name>.parquet``, and the Parquet readers built on them."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import family
from farebox.sources.stores import arrow_file


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the lake at ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_family(spark: SparkSession, root: str, family_name: str) -> DataFrame:
    """The delivered trip table of a family (``yellow_trips``, ``fhv_trips``, ...)."""
    return read_table(spark, root, family(family_name).table)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup seed."""
    return read_table(spark, root, "taxi_zones")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder with the schema its footers carry."""
    return spark.read.parquet(path)


def read_parquet_glob(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Every folder below ``root`` that matches ``pattern`` (such as ``year=*/month=*``) as one table.

    Partition folders named ``key=value`` become columns.
    """
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/{pattern}")


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of each Parquet file and their types, from its footer."""
    for batch in batches:
        kinds = []
        for path in batch.column("path").to_pylist():
            store, name = arrow_file(path)
            with store.open_input_file(name) as file:
                kinds.append(json.dumps([(f.name, str(f.type)) for f in pq.read_schema(file)]))
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(kinds, pa.string())], names=["path", "columns"])


def files_by_schema(spark: SparkSession, folder: str) -> list[list[str]]:
    """The Parquet files anywhere below ``folder``, grouped by their columns and types.

    Files are listed without being read, and their footers are read by many tasks. Only file names, which a
    scan of the files needs as well, reach the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(folder).select("path"))
    groups = (files.repartition(spark.sparkContext.defaultParallelism, "path")
              .mapInArrow(_footers, "path string, columns string")
              .groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths")))
    return sorted(r["paths"] for r in groups.collect())


def read_parquet_mixed(spark: SparkSession, folder: str, schema: T.StructType, drop: tuple = ()) -> DataFrame:
    """Read Parquet files whose column types disagree as one table with the columns of ``schema``.

    A column may be an integer in some files and a double in others, as when each file's types were
    inferred from its own values. Files with the same types are read together, and each column is cast to
    its type in ``schema``. A column that a file lacks is NULL there; columns in ``drop`` are left out. A value that
    does not fit its type fails the query, so none is lost. No file gives an empty table.
    """
    fields = [f for f in schema if f.name not in drop]
    out = spark.createDataFrame([], T.StructType(fields))
    for paths in files_by_schema(spark, folder):
        part = spark.read.parquet(*paths)
        out = out.unionByName(part.select(*[
            _whole(part, f) if f.name in part.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]))
    return out


def _whole(part: DataFrame, field: T.StructField) -> Column:
    """A column of ``part`` with the field's type; a fraction in an integer column is an error."""
    value = part[field.name]
    out = value.cast(field.dataType)
    if isinstance(field.dataType, T.IntegralType) and isinstance(part.schema[field.name].dataType, T.FractionalType):
        wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no whole number: "), value.cast("string")))
        out = F.when(out == value, out).when(value.isNotNull(), wrong.cast(field.dataType))
    return out.alias(field.name)
