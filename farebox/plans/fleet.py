"""How many vehicles the trips need: trips under way at once, rides that could be shared, demand to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.settings import broadcast_if_small

ROUTE = ["service_type", "PULocationID", "DOLocationID"]


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips of each service under way at one instant, per day with a pickup.

    ``trips`` has ``service_type``, ``pickup_datetime`` and ``dropoff_datetime``; those that end no later than they begin
    are left out. A trip counts from its pickup until just before its dropoff, also on later days.
    ``peak_at`` is the first instant of the day with ``peak_trips`` trips.

    Changes are first summed per instant. Each hour then starts from the sum of all hours before it, so no task
    holds more than the instants of one hour.
    """
    ridden = trips.filter("dropoff_datetime > pickup_datetime")
    midnight = F.to_date("pickup_datetime").cast("timestamp_ntz")
    change = lambda at, by, picked_up: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(picked_up).alias("trips"))
    changes = F.array(change(F.col("pickup_datetime"), 1, 1), change(F.col("dropoff_datetime"), -1, 0), change(midnight, 0, 0))
    instants = (ridden.select("service_type", F.inline(changes)).groupBy("service_type", "at")
                .agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
                .withColumn("hour", C.hour_start("at")))
    hours = instants.groupBy("service_type", "hour").agg(F.sum("change").alias("in_hour"))
    earlier = Window.partitionBy("service_type").orderBy("hour")
    begun = hours.select("service_type", "hour", (F.sum("in_hour").over(earlier) - F.col("in_hour")).alias("before"))
    within = Window.partitionBy("service_type", "hour").orderBy("at")
    under_way = F.col("before") + F.sum("change").over(within)
    peak = F.min(F.struct((-F.col("under_way")).alias("less"), "at"))
    return (instants.join(begun, ["service_type", "hour"]).withColumn("under_way", under_way)
            .groupBy("service_type", F.to_date("at").alias("day")).agg(F.sum("trips").alias("trips"), peak.alias("peak"))
            .filter("trips > 0")
            .select("service_type", "day", "trips", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def _runs(trips: DataFrame, keys: list[str], minutes: float) -> DataFrame:
    """Trips (``first``, ``last``, ``trips``) of the same ``keys`` joined to runs without a longer gap than ``minutes``."""
    order = Window.partitionBy(*keys).orderBy("first")
    gap = F.col("first") - F.lag("last").over(order)
    fresh = F.coalesce(gap > F.expr(f"INTERVAL '{minutes * 60:.6f}' SECOND"), F.lit(True)).cast("int")
    return (trips.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order)).groupBy(*keys, "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")))


def shared_ride_savings(trips: DataFrame, minutes: float = 5) -> DataFrame:
    """How many vehicle trips each route saves if two riders who start within ``minutes`` share a vehicle.

    ``trips`` has the columns of ``ROUTE`` and ``pickup_datetime``. In a run of pickups with no longer gap than that,
    neighbours can always be paired, and nobody can be paired across a longer gap. So the most pairs are half of
    each run, rounded down. Runs are built per day; only those at either end of a day can go on in another
    and are joined with their neighbours, so a route with a third of all trips is spread over its days.
    """
    starts = (trips.groupBy(*ROUTE, F.col("pickup_datetime").alias("first")).agg(F.count(F.lit(1)).alias("trips"))
              .withColumn("last", F.col("first")).withColumn("day", F.to_date("first")))
    daily = _runs(starts, [*ROUTE, "day"], minutes)
    of_day = Window.partitionBy(*ROUTE, "day")
    marked = daily.withColumn("at_edge", (F.col("run") == F.min("run").over(of_day)) | (F.col("run") == F.max("run").over(of_day)))
    joined = _runs(marked.filter("at_edge").select(*ROUTE, "first", "last", "trips"), ROUTE, minutes)
    pairs = F.sum(F.floor(F.col("trips") / 2)).alias("saved_trips")
    return (marked.filter("NOT at_edge").select(*ROUTE, "trips").unionByName(joined.select(*ROUTE, "trips"))
            .groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), pairs))


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, month: dt.date, weeks: int = 8,
                         prior_weeks: float = 8) -> DataFrame:
    """Pickups expected in every zone and hour of ``month``, beside the actual ones and those of the week before.

    The expectation is the mean of the same hour of the week over the last ``weeks`` weeks, drawn towards what the zone's
    total and the hour's share of all zones' trips suggest, as if that had been seen for ``prior_weeks`` weeks. So
    zones with few trips do not repeat their chance events, and busy ones keep their own pattern. Only trips
    picked up before ``month`` are used.

    Returns ``PULocationID``, ``pickup_hour``, ``predicted_trips``, ``actual_trips`` and ``last_week_trips``.
    """
    begin = dt.datetime(month.year, month.month, 1)
    end = (begin + dt.timedelta(days=32)).replace(day=1)
    start, stop = C.ntz_literal(begin), C.ntz_literal(end)
    hour = C.hour_start("pickup_datetime")
    near = trips.filter((F.col("pickup_datetime") >= C.ntz_literal(begin - dt.timedelta(weeks=weeks)))
                        & (F.col("pickup_datetime") < stop))
    counts = near.groupBy("PULocationID", hour.alias("pickup_hour")).agg(F.count(F.lit(1)).alias("n"))
    # Hours from the start of the month, and from there the hour of a week that begins like the month.
    since = F.floor(F.timestamp_diff("HOUR", start, F.col("pickup_hour")))
    counts = counts.withColumn("since", since).withColumn("slot", F.pmod("since", F.lit(168)))
    past = counts.filter("since < 0")
    slots = past.groupBy("PULocationID", "slot").agg(
        F.sum("n").alias("seen"), F.sum(F.when(F.col("since") >= -168, F.col("n"))).alias("last_week"))
    of_zone = slots.groupBy("PULocationID").agg(F.sum("seen").alias("of_zone"))
    of_slot = slots.groupBy("slot").agg(F.sum("seen").alias("of_slot"))
    share = of_slot.withColumn("share", F.col("of_slot") / F.sum("of_slot").over(Window.partitionBy())).drop("of_slot")

    hours = int((end - begin).total_seconds()) // 3600
    grid = (zones.select(F.col("LocationID").cast("int").alias("PULocationID"),
                         F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("since"))
            .withColumn("slot", F.pmod("since", F.lit(168)))
            .withColumn("pickup_hour", F.timestamp_add("HOUR", F.col("since"), start)))
    actual = counts.filter("since >= 0").select("PULocationID", "pickup_hour", F.col("n").alias("actual"))
    known = lambda c: F.coalesce(c, F.lit(0))
    expected = known("of_zone") * known("share") / weeks
    return (grid.join(broadcast_if_small(slots), ["PULocationID", "slot"], "left")
            .join(broadcast_if_small(of_zone), "PULocationID", "left").join(F.broadcast(share), "slot", "left")
            .join(actual, ["PULocationID", "pickup_hour"], "left")
            .select("PULocationID", "pickup_hour",
                    ((known("seen") + expected * prior_weeks) / (weeks + prior_weeks)).alias("predicted_trips"),
                    known("actual").cast("bigint").alias("actual_trips"), known("last_week").cast("bigint").alias("last_week_trips")))
