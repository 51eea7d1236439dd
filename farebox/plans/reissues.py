"""Monthly trip files that are delivered again: replacing the month and listing what changed.

The dataset below ``<dest>/trips`` keeps each delivery's rows under its version and month. ``<dest>/published`` says which
version of each month is current and is written last, so all months of a delivery change at once and a run
that fails changes nothing. Months that a delivery lacks stay as they are.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import family as family_of
from farebox.settings import broadcast_if_small, fresh_work_dir
from farebox.sinks import convert
from farebox.sources import landed

MONTH = "month_file"
_PUBLISHED = f"{MONTH} string, version string"


def _month_of(file_name: Column | str) -> Column:
    """The file's name without its folders, which is the same in every delivery of a month."""
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def _current(spark: SparkSession, dest: str) -> DataFrame:
    """The current version of every month."""
    try:
        published = spark.read.schema(_PUBLISHED).parquet(f"{dest}/published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        published = spark.createDataFrame([], _PUBLISHED)
    return published.groupBy(MONTH).agg(F.max("version").alias("version"))


def read_months(spark: SparkSession, dest: str, family: str) -> DataFrame:
    """The current trips of all months: ``month_file`` and the family's columns.

    The versions are joined on the folders' names, so files of replaced deliveries are not read.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in family_of(family).columns)
    try:
        trips = spark.read.schema(f"{schema}, version string, {MONTH} string").parquet(f"{dest}/trips")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        trips = spark.createDataFrame([], f"{schema}, version string, {MONTH} string")
    return (trips.join(broadcast_if_small(_current(spark, dest)), [MONTH, "version"])
            .select(MONTH, *family_of(family).names))


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """The trips whose number of copies differs, with ``copies_before`` and ``copies_after``.

    Trips are the same when all columns are equal, NULL and NULL included. Copies are counted where they are
    read, so a trip that makes up much of a month moves as one row per task.
    """
    counted = lambda rows, b, a: rows.select("*", F.lit(b).alias("b"), F.lit(a).alias("a"))
    return (counted(before, 1, 0).unionByName(counted(after, 0, 1)).groupBy(*before.columns)
            .agg(F.sum("b").alias("copies_before"), F.sum("a").alias("copies_after"))
            .filter("copies_before <> copies_after"))


def apply_delivery(spark: SparkSession, landing: str, family: str, dest: str) -> DataFrame:
    """Load a delivery of monthly files below ``landing`` into the dataset at ``dest``; returns what changed.

    Every month that the delivery has replaces the current one in full, whatever folders its files are in. Lines
    that do not convert go to ``<dest>/quarantined_lines`` with file name, line number and text. The result
    has a row per month and trip that was added, dropped, corrected (with its old and its new values) or
    repeated; it is also kept below ``<dest>/changes``. Loading a delivery again changes nothing.
    """
    dest, fam = dest.rstrip("/"), family_of(family)
    text = landed.read_text_files(spark, landing, landed.family_glob(family))
    files = text.inputFiles()
    convert.check_csv_inputs(files)
    parsed = convert.parse_with_validity(landed.number_lines(text, landing), fam.columns)
    saved = fresh_work_dir(spark, f"delivery_{family}")
    parsed.withColumn("line", F.when(~F.col("__valid"), F.col("line"))).write.parquet(saved)
    lines = spark.read.schema(parsed.schema).parquet(saved)
    new = lines.filter("__valid").select(_month_of("file_name").alias(MONTH), *fam.names)

    # A month whose files have no good line is replaced as well, by nothing.
    months = (spark.createDataFrame([(f,) for f in files], "file string")
              .select(_month_of(landed.decoded_path(F.col("file"))).alias(MONTH)).distinct())
    old = read_months(spark, dest, family).join(F.broadcast(months), MONTH, "left_semi")

    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    compare_months(old, new).write.parquet(f"{dest}/changes/version={version}")
    (lines.filter("NOT __valid").select("file_name", "line_no", "line")
     .write.parquet(f"{dest}/quarantined_lines/version={version}"))
    (new.withColumn("version", F.lit(version)).hint("rebalance", MONTH)
     .write.mode("append").partitionBy("version", MONTH).parquet(f"{dest}/trips"))
    (months.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{dest}/published"))
    return spark.read.parquet(f"{dest}/changes/version={version}")
