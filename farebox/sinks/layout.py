"""Warehouse table layouts: day partitions, clustering, load-time partitions and reclustering.

A table partitioned by day and sorted by a key lets a filter on the day skip whole folders and a
filter on the key skip row groups through Parquet min/max statistics.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators.joins import ROWS_PER_TASK, join_spread
from farebox.settings import BROADCAST_MAX_ROWS, broadcast_if_small, fresh_work_dir
from farebox.sinks.files import rebalanced_by, with_file_period

GRAINS = ("hour", "day", "month", "year")


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _row_hash(df: DataFrame):
    return F.xxhash64(*[F.col(c) for c in df.columns])


def with_day(df: DataFrame, ts: str, name: str = "day") -> DataFrame:
    """Add the calendar date of ``ts`` (NULL for a NULL timestamp)."""
    return df.withColumn(name, C.date_of(ts))


def clustered_by_day(df: DataFrame, ts: str, cluster_by: str, day: str = "day") -> DataFrame:
    """Rows range-partitioned on (day, key) and sorted by key within each day.

    Range partitioning over the day and the cluster key gives each task a contiguous slice, so one
    day's rows may span several tasks with disjoint key ranges; a row hash ends each range key so even a
    single hot (day, key) is split across tasks instead of landing in one.
    """
    out = with_day(df, ts, day)
    return (out.repartitionByRange(F.col(day), F.col(cluster_by), _row_hash(df))
               .sortWithinPartitions(day, cluster_by))


def write_clustered(spark: SparkSession, df: DataFrame, table: str, ts: str, cluster_by: str,
                    path: str | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` partitioned by the day of ``ts`` and clustered by ``cluster_by``.

    Returns the table as read back from the catalog.
    """
    writer = (clustered_by_day(df, ts, cluster_by).write.mode("overwrite").format("parquet")
              .partitionBy("day"))
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def file_ranges(df: DataFrame, keys: list[str], files: int, most_rows: int) -> DataFrame:
    """Which file each distinct value of ``keys`` goes to, from how often it occurs.

    Returns ``key`` (a struct of ``keys``), ``first`` (the file's number) and ``files``. Ascending keys fill ascending files with about
    equal numbers of rows. A key that fills a file alone has one of its own, or several if it has more than
    ``most_rows`` rows. Keys are sorted in parallel: only one row per sorted part is ever in one task.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, "key_counts")
    (df.groupBy(F.struct(*keys).alias("key")).agg(F.count(F.lit(1)).alias("n")).repartitionByRange("key")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows_per_file = max(1, min(most_rows, -(-total // files)))

    within = Window.partitionBy("part").orderBy("key")
    fills = F.struct((F.col("n") >= rows_per_file).alias("alone"),
                     F.floor((F.sum("n").over(within) - F.col("n")) / rows_per_file).alias("slot"))
    placed = counts.withColumn("fills", fills).withColumn("previous", F.lag("fills").over(within))
    begins = (F.when(F.col("fills.alone"), F.ceil(F.col("n") / most_rows))
              .when(F.col("previous").isNull() | F.col("previous.alone")
                    | (F.col("previous.slot") != F.col("fills.slot")), 1).otherwise(0).cast("long"))
    placed = placed.withColumn("begun", begins).withColumn("upto", F.sum("begun").over(within))
    parts = placed.groupBy("part").agg(F.sum("begun").alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    own = F.greatest("begun", F.lit(1).cast("long"))
    return (placed.join(broadcast_if_small(before), "part")
            .select("key", (F.col("before") + F.col("upto") - own).alias("first"), own.alias("files")))


def write_multi_clustered(spark: SparkSession, df: DataFrame, table: str, keys, path: str | None = None,
                          files: int | None = None, most_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Replace ``table`` with files that hold disjoint, sorted ranges of the ``keys`` tuple.

    No partition column: the key ranges alone let readers skip files by their min/max statistics. Boundaries are
    chosen from how often each key occurs, so the roughly ``files`` files (by default one per shuffle
    partition) are of similar size. A key with more than ``most_rows`` rows is spread over several files that
    hold nothing else, so no task sorts or writes all of it.
    """
    keys = list(keys)
    ranges = file_ranges(df, keys, files or int(spark.conf.get("spark.sql.shuffle.partitions")), most_rows)
    path_of_ranges = fresh_work_dir(spark, "file_ranges")
    ranges.select(*[F.col(c).alias(f"__{c}") for c in ranges.columns]).write.parquet(path_of_ranges)
    ranges = spark.read.parquet(path_of_ranges)
    count = ranges.agg(F.max(F.col("__first") + F.col("__files"))).first()[0] or 1
    # Structs are equal where the same fields are NULL, so rows with a NULL key find their file too.
    keyed = df.withColumn("__key", F.struct(*keys))
    small = ranges.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    placed = (keyed.join(F.broadcast(ranges), "__key") if small
              else join_spread(keyed, ranges, ["__key"], rows_per_task=most_rows))
    file = (F.col("__first") + F.pmod(F.monotonically_increasing_id(), F.col("__files"))).cast("int")
    out = placed.repartitionById(count, file).select(*df.columns).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def load_instant(loaded_at, grain: str) -> dt.datetime:
    """The load instant truncated to ``grain`` (hour, day, month or year)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    t = loaded_at if isinstance(loaded_at, dt.datetime) else dt.datetime.fromisoformat(str(loaded_at))
    t = t.replace(minute=0, second=0, microsecond=0)
    if grain in ("day", "month", "year"):
        t = t.replace(hour=0)
    if grain in ("month", "year"):
        t = t.replace(day=1)
    if grain == "year":
        t = t.replace(month=1)
    return t


def write_by_load_time(spark: SparkSession, df: DataFrame, table: str, loaded_at, grain: str = "day",
                       path: str | None = None) -> DataFrame:
    """Append a batch under a ``loaded_at`` partition: the load instant truncated to ``grain``.

    Earlier partitions are never touched; the table is created on the first load, at ``path`` if given.
    """
    stamp = C.ntz_literal(load_instant(loaded_at, grain))
    writer = (df.withColumn("loaded_at", stamp).write.mode("append").format("parquet")
              .partitionBy("loaded_at"))
    if path is not None and not spark.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def recluster(spark: SparkSession, table: str, days, keys, staging: str,
              day: str = "day") -> DataFrame:
    """Restore the sort order of the named day partitions of ``table`` after appends.

    The chosen days are read through partition pruning, copied to ``staging`` and written back sorted,
    with dynamic partition overwrite, so only those days' folders are replaced and every other partition
    keeps its files unchanged. Rows are sorted as they leave the staging folder: reading it back may put
    files of different key ranges into one task.
    """
    keys = list(keys)
    wanted = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
    rows = spark.table(table).filter(F.col(day).isin(wanted))
    cols = [c for c in rows.columns if c != day]
    rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging).select(*cols, day)
    sorted_rows = (staged.repartitionByRange(F.col(day), *[F.col(k) for k in keys],
                                             _row_hash(staged.select(*cols)))
                   .sortWithinPartitions(day, *keys))
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        sorted_rows.write.mode("overwrite").insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def backfill_months(df: DataFrame, dest: str, first: str, last: str,
                    source_col: str = "source_file") -> None:
    """Write the rows of monthly files ``first``..``last`` (``YYYY-MM``) under ``year=/month=``.

    Year and month come from the file name, so late or stray timestamps never move a row to another
    month. Dynamic partition overwrite replaces exactly the months loaded: a rerun or an overlapping
    range leaves one copy of each month and never touches months outside the range.
    """
    period = C.source_period(source_col)
    rows = df.filter((period >= F.lit(first)) & (period <= F.lit(last)))
    out = with_file_period(rows, source_col)
    (rebalanced_by(out, ["year", "month"])
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month").parquet(dest))
