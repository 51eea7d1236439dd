"""Comparisons of services, routes and models: who earns where, how long trips take, what a model lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators.joins import ROWS_PER_TASK, join_spread, known_zones
from farebox.settings import broadcast_if_small


def compare_hourly_revenue(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow trips and revenue side by side per pickup hour and location.

    A service without a trip in that hour and location counts 0 and has no amount.
    """
    figures = []
    for service in ("green", "yellow"):
        own = F.col("service_type") == service
        figures += [F.count(F.when(own, 1)).alias(f"{service}_trips"),
                    C.exact_sum(F.when(own, F.col("total_amount"))).alias(f"{service}_amount")]
    hours = unified.groupBy(C.hour_start("pickup_datetime").alias("pickup_hour"), "PULocationID").agg(*figures)
    names = broadcast_if_small(zones.select("LocationID", F.col("Borough").alias("borough"),
                                            F.col("Zone").alias("zone")))
    return (hours.join(names, F.col("PULocationID") == F.col("LocationID"), "left")
            .select("pickup_hour", "PULocationID", "borough", "zone", "green_trips", "green_amount",
                    "yellow_trips", "yellow_amount"))


def check_trip_models(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows of the staged trips that fail a test, per service and tested column; 0 where all pass.

    Trip ids must be unique, locations must exist in the zone dimension, and payment types must have a
    description. NULL values pass. Values are counted before they are looked up.
    """
    rows = F.count(F.lit(1)).alias("rows")
    repeated = (staged.groupBy("service_type", "tripid").agg(rows).filter("rows > 1")
                .select("service_type", F.lit("tripid").alias("column_name"), "rows"))
    tested = ("pickup_locationid", "dropoff_locationid", "payment_type")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value"))
                                 for c in tested]))
    used = (staged.select("service_type", values.alias("v")).filter("v.value IS NOT NULL")
            .groupBy("service_type", "v.column_name", "v.value").agg(rows))
    fails = F.when(F.col("column_name") == "payment_type", ~F.col("value").between(1, 6)).otherwise(
        F.col("locationid").isNull())
    unknown = (used.join(broadcast_if_small(dim.select("locationid")), F.col("value") == F.col("locationid"), "left")
               .filter(fails).select("service_type", "column_name", "rows"))
    failing = repeated.unionByName(unknown).groupBy("service_type", "column_name").agg(F.sum("rows").alias("rows"))
    services, names = F.array(F.lit("green"), F.lit("yellow")), F.array(*map(F.lit, ("tripid", *tested)))
    tests = (staged.sparkSession.range(1).select(F.explode(services).alias("service_type"))
             .select("service_type", F.explode(names).alias("column_name")))
    count = F.coalesce("rows", F.lit(0)).cast("bigint")
    return (tests.join(failing, ["service_type", "column_name"], "left")
            .select("service_type", "column_name", count.alias("failing_rows"), (count == 0).alias("passed")))


def fhv_fact_coverage(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup month: staged for-hire trips, those with an unknown location, and those the fact keeps."""
    known = broadcast_if_small(known_zones(zones).select("LocationID"))
    marked = staged
    for end in ("pickup", "dropoff"):
        ids = known.select(F.col("LocationID").alias(f"{end}_known"))
        marked = marked.join(ids, F.col(f"{end}_locationid") == F.col(f"{end}_known"), "left")
    pickup, dropoff = F.col("pickup_known").isNotNull(), F.col("dropoff_known").isNotNull()
    return (marked.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("staged"),
                 F.count_if(~pickup).alias("pickup_unknown"),
                 F.count_if(~dropoff).alias("dropoff_unknown"),
                 F.count_if(pickup & dropoff).alias("kept"))
            .withColumn("kept_pct", F.lit(100.0) * F.col("kept") / F.col("staged")))


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the trip length per pickup and dropoff location.

    ``trips`` holds ``PULocationID``, ``DOLocationID`` and ``seconds``. Trips without a location or with a
    length of 0 or less are left out. Equal lengths are counted first, so the busiest route is ranked by
    its distinct lengths, not by its trips.
    """
    route = ["PULocationID", "DOLocationID"]
    lengths = (trips.filter("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND seconds > 0")
               .groupBy(*route, "seconds").agg(F.count(F.lit(1)).alias("n")))
    of_route = Window.partitionBy(*route)
    ranked = lengths.select(*route, "seconds", "n", F.sum("n").over(of_route.orderBy("seconds")).alias("so_far"),
                            F.sum("n").over(of_route).alias("all"))
    return ranked.groupBy(*route).agg(
        F.sum("n").alias("trips"),
        F.min(F.when(F.col("so_far") * 2 >= F.col("all"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("so_far") * 10 >= F.col("all") * 9, F.col("seconds"))).alias("p90_seconds"))


#: Least high-volume pickups in a zone and hour for each level of demand.
DEMAND_LEVELS = (0, 1, 10, 100)


def fares_by_demand(yellow: DataFrame, fhvhv: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Yellow trips, their mean fare and mean tip by how busy the pickup zone was in that hour.

    ``hv_pickups_from`` is the largest of ``DEMAND_LEVELS`` that the high-volume pickups of the same zone and hour
    reach. Both tables grow with the trips, and a few zones hold many of them, so the join is spread.
    """
    key = lambda trips, pickup: trips.withColumn("hour", C.hour_start(pickup))
    pickups = (key(fhvhv, "pickup_datetime").groupBy("PULocationID", "hour").agg(F.count(F.lit(1)).alias("pickups")))
    trips = key(yellow, "tpep_pickup_datetime").select("PULocationID", "hour", "fare_amount", "tip_amount")
    seen = F.coalesce("pickups", F.lit(0))
    level = F.greatest(*[F.when(seen >= least, least) for least in DEMAND_LEVELS]).cast("int")
    mean = lambda c: (C.exact_sum(c) / F.count(c))
    return (join_spread(trips, pickups, ["PULocationID", "hour"], "left", rows_per_task)
            .groupBy(level.alias("hv_pickups_from"))
            .agg(F.count(F.lit(1)).alias("trips"), mean("fare_amount").alias("mean_fare"), mean("tip_amount").alias("mean_tip")))
