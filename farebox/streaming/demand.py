"""Pickups per zone and hour, kept current while trips arrive in any order.

Spark's streaming state holds one count per window and zone. There is no watermark: a trip that arrives
months late, or after one with a clock-fault date years ahead, still counts in its own window. The state
grows with the windows and zones that occur, not with the trips.

Every micro-batch writes the counts that it has changed to a folder of its own, which a repeated batch
replaces. Counts only ever grow, so the current count of a window is the largest one written. Readers need no lock
and can ask at any time.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.schemas import family as family_of
from farebox.settings import broadcast_if_small
from farebox.streaming.ingest import DEFAULT_MAX_FILES_PER_TRIGGER, OLDEST_FILE

KEYS = ["window_start", "PULocationID"]
_COUNTS = "window_start timestamp_ntz, PULocationID int, trips bigint"
_DURATION = re.compile(r"^\d+ (second|minute|hour|day|week)s?$")


def window_counts(trips: DataFrame, pickup: str, window: str = "1 hour") -> DataFrame:
    """Trips per ``window`` of the pickup time and pickup location; windows begin at full hours."""
    if not _DURATION.match(window):
        raise ValueError(f"invalid window {window!r}; expected for example '1 hour'")
    return (trips.groupBy(F.window(pickup, window).alias("window"), "PULocationID").agg(F.count("*").alias("trips"))
            .select(F.col("window.start").alias("window_start"), "PULocationID", "trips"))


def stream_zone_demand(spark: SparkSession, watched: str, dest: str, checkpoint: str, family: str = "fhvhv",
                       window: str = "1 hour", available_now: bool = True,
                       max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Count the trips of Parquet files that arrive below ``watched`` by window and pickup location.

    Counts go to ``dest``, progress and state to ``checkpoint``; started again with both, the stream goes on
    where it stopped. With ``available_now`` it ends once all present files are counted, else it keeps
    running. Trips without a pickup time are in no window.
    """
    fam = family_of(family)
    trips = (spark.readStream.schema(fam.schema()).option("recursiveFileLookup", True).option("maxFileAge", OLDEST_FILE)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(watched))

    def write_changed(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{dest.rstrip('/')}/batch={batch_id}")

    writer = (window_counts(trips, fam.pickup, window).writeStream.outputMode("update")
              .foreachBatch(write_changed).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_zone_demand(spark: SparkSession, dest: str, zones: DataFrame) -> DataFrame:
    """The counts of all trips that have arrived: ``window_start``, ``PULocationID``, ``borough``, ``zone``, ``trips``.

    ``zones`` is the zone lookup; a location that it lacks has a NULL borough and zone. Before the first batch
    there are no rows.
    """
    try:
        written = spark.read.schema(_COUNTS).parquet(dest)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        written = spark.createDataFrame([], _COUNTS)
    names = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"),
                         F.col("Zone").alias("zone"))
    return (written.groupBy(*KEYS).agg(F.max("trips").alias("trips"))
            .join(broadcast_if_small(names), "PULocationID", "left")
            .select("window_start", F.col("PULocationID").cast("int"), "borough", "zone", "trips"))
