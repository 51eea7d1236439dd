"""Keeping the monthly revenue report current as yellow and green files land.

Each micro-batch of new files is parsed and reduced to partial sums per (zone, month, service):
sums of whole cents and non-NULL counts, which merge exactly by addition. The merged partials are written as a
new version of a small state table, ``<state>/v<batch id>``, computed from the previous version and
the batch, so a re-run batch recomputes the same version from the same inputs. The report is then
rewritten from the state as one file. The state holds one row per group, never the trips.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farebox.functions import columns as C
from farebox.plans.reports import REVENUE_MONEY
from farebox.schemas import family as family_of
from farebox.sources import landed
from farebox.streaming.ingest import DEFAULT_MAX_FILES_PER_TRIGGER, landed_file_stream

KEYS = ["revenue_zone", "revenue_month", "service_type"]
SERVICES = ("yellow", "green")

#: The columns that the report is made of, under the names that both services share.
REPORTED = [("PULocationID", "int"), ("pickup_datetime", "timestamp_ntz"), ("passenger_count", "int"),
            ("trip_distance", "double"), *[(src, "double") for _, src in REVENUE_MONEY]]
_PICKUP = re.compile("^[tl]pep_pickup_datetime$")


def _sums() -> list[Column]:
    aggs = [F.sum(C.exact_units(src)).alias(f"s_{name}") for name, src in REVENUE_MONEY]
    aggs += [
        F.sum(F.col("passenger_count").cast("bigint")).alias("s_passengers"),
        F.count("passenger_count").alias("n_passengers"),
        F.sum(C.exact_units("trip_distance", scale=6)).alias("s_distance"),
        F.count("trip_distance").alias("n_distance"),
    ]
    return aggs


def _merge(partials: DataFrame) -> DataFrame:
    sums = [c for c in partials.columns if c not in KEYS]
    return partials.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in sums])


def finalize(state: DataFrame) -> DataFrame:
    """The report from merged partials: sums as doubles, means as sum over count."""
    money = [(F.col(f"s_{name}").cast("double") / F.lit(100.0)).alias(f"revenue_monthly_{name}")
             for name, _ in REVENUE_MONEY]
    return state.select(
        *KEYS, *money,
        F.when(F.col("n_passengers") > 0,
               F.col("s_passengers").cast("double") / F.col("n_passengers"))
        .alias("avg_monthly_passenger_count"),
        F.when(F.col("n_distance") > 0,
               F.col("s_distance").cast("double") / F.lit(1e6) / F.col("n_distance"))
        .alias("avg_monthly_trip_distance"))


def partials_of_lines() -> Callable[[DataFrame], DataFrame]:
    """A function from lines of yellow and green files to partial revenue sums.

    The services have the same columns at different places in a line, so one pass over the lines reads both.
    """
    name = F.substring_index("file_name", "/", -1)
    of_service = {s: name.startswith(f"{s}_tripdata_") for s in SERVICES}
    places = {s: {_PICKUP.sub("pickup_datetime", n): i + 1 for i, n in enumerate(family_of(s).names)} for s in SERVICES}

    def by_service(values: dict) -> Column:
        return F.coalesce(*[F.when(of_service[s], F.lit(values[s])) for s in SERVICES])

    parse = landed.typed_parser(REPORTED, [by_service({s: places[s][n] for s in SERVICES}) for n, _ in REPORTED])
    service, aggs = by_service({s: s for s in SERVICES}), _sums()
    keys = [F.col("PULocationID").alias("revenue_zone"), C.month_start("pickup_datetime").alias("revenue_month"), "service_type"]
    return lambda lines: (parse(lines).withColumn("service_type", service).filter("service_type IS NOT NULL")
                          .groupBy(*keys).agg(*aggs))


def _read_version(spark: SparkSession, state: str, version: int, schema: StructType) -> DataFrame | None:
    if version < 0:
        return None
    try:
        return spark.read.schema(schema).parquet(f"{state}/v{version}")
    except AnalysisException:
        return None


def stream_monthly_revenue(spark: SparkSession, watched: str, report: str, checkpoint: str,
                           state: str | None = None,
                           max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the monthly revenue report at ``report`` current as files land below ``watched``."""
    state = (state or checkpoint.rstrip("/") + "_state").rstrip("/")

    partials = partials_of_lines()

    def update(batch: DataFrame, batch_id: int) -> None:
        parts = partials(landed.unnumbered_lines(batch, watched, max_files_per_trigger))
        previous = _read_version(spark, state, batch_id - 1, parts.schema)
        if previous is None and batch_id > 0:
            raise RuntimeError(f"state version {batch_id - 1} is missing below {state}")
        merged = _merge(parts if previous is None else previous.unionByName(parts))
        merged.repartition(1).write.mode("overwrite").parquet(f"{state}/v{batch_id}")
        current = _read_version(spark, state, batch_id, parts.schema)
        finalize(current).coalesce(1).write.mode("overwrite").parquet(report)

    glob = "{" + ",".join(f"{s}_tripdata_*" for s in SERVICES) + "}"
    writer = (landed_file_stream(spark, watched, glob, max_files_per_trigger)
              .writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
