"""Sorting a mixed landing folder into one folder per trip family, decided by the file name."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources import landed
from farebox.sources.stores import arrow_file

#: Landed file name prefixes, before ``_tripdata``, of the trip families.
FAMILY_PREFIXES = ("yellow", "green", "fhv", "fhvhv")

_FAMILY_RE = r"^(" + "|".join(sorted(FAMILY_PREFIXES, key=len, reverse=True)) + r")_tripdata"


def _copy_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Streams files to their targets."""
    for pdf in batches:
        for src, dst in zip(pdf["path"], pdf["target"]):
            dst_fs, dst_path = arrow_file(dst)
            dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
            src_fs, src_path = arrow_file(src)
            pafs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs,
                            chunk_size=8 << 20)
        yield pdf[["target"]]


def route_by_family(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Copy each family's landed files, unchanged, to ``<dest>/<family>/<landed name>``.

    The family is the file name's prefix before ``_tripdata``; other files are left where they are,
    and no source file is removed. Files are listed without reading them, spread over tasks, and each
    task streams its files to the destination, so no file passes through the driver or sits whole in
    memory. Returns one row per landed file: ``file_name``, ``family`` (NULL when none) and
    ``data_lines``, its non-empty lines after line 1.
    """
    text = landed.read_text_files(spark, src)
    # The scan's file list also names empty files, which no scan returns a row for.
    listing = (spark.createDataFrame([(p,) for p in text.inputFiles()], "uri string")
               .select(landed.decoded_path(F.col("uri")).alias("path")))
    rel = landed._relative(F.col("path"), src, decode=False)
    base = F.regexp_extract("path", r"([^/]*)$", 1)
    fam = F.regexp_extract(base, _FAMILY_RE, 1)
    files = listing.select("path", rel.alias("file_name"), F.when(fam != "", fam).alias("family"))
    routed = files.filter(F.col("family").isNotNull()).select(
        "path", F.concat(F.lit(dest.rstrip("/") + "/"), F.col("family"), F.lit("/"),
                         F.col("file_name")).alias("target"))
    parallelism = spark.sparkContext.defaultParallelism
    copied = routed.repartition(parallelism, "path").mapInPandas(_copy_files, "target string")
    copied.write.format("noop").mode("overwrite").save()

    filled = F.regexp_replace("value", "\r$", "") != ""
    lines = text.select(landed._relative(F.col("file_path"), src).alias("file_name"),
                        filled.cast("bigint").alias("filled"),
                        F.struct("block_start", F.monotonically_increasing_id()).alias("place"))
    counts = (lines.groupBy("file_name")
              .agg((F.sum("filled") - F.min_by("filled", "place")).alias("data_lines")))
    return (files.select("file_name", "family").join(counts, "file_name", "left")
            .withColumn("data_lines", F.coalesce("data_lines", F.lit(0).cast("bigint"))))
