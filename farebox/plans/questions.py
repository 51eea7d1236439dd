"""Analytical questions over trip tables: counts on days and years, tips, routes, bases.

Each function takes trip and zone DataFrames plus the question's parameters and returns a small
result. Filters are written as timestamp ranges where possible so the Parquet reader skips row groups.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import transforms as TR
from farebox.operators.aggregates import count_by, count_distinct, count_trips
from farebox.operators.joins import join_zones_inner, join_zones_left
from farebox.operators.ordering import sort_desc, top_k
from farebox.settings import broadcast_if_small, shared_work_root


def trips_on_day(trips: DataFrame, day, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Number of trips whose pickup falls on ``day``."""
    return count_trips(TR.filter_on_date(trips, ts, day))


def trips_touching_day(trips: DataFrame, day, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Trips starting or ending on ``day`` with neither timestamp at exactly midnight."""
    return count_trips(TR.filter_touching_date(trips, day, pickup, dropoff))


def max_tip_by_day(trips: DataFrame, ts: str = "tpep_pickup_datetime",
                   tip: str = "tip_amount") -> DataFrame:
    """Largest tip per pickup date, largest first; the top row is the day of the largest tip."""
    per_day = trips.groupBy(C.date_of(ts).alias("pickup_date")).agg(F.max(tip).alias("max_tip"))
    return sort_desc(per_day, "max_tip", "pickup_date")


def top_origin_for_zone(trips: DataFrame, zones: DataFrame, zone_name: str, k: int = 1) -> DataFrame:
    """The ``k`` most frequent pickup zone names of trips ending in the zone named ``zone_name``.

    Names come from a left join, so a pickup without a zone forms a NULL group, which counts 0 because
    only non-NULL names are counted. Zones sharing a name merge.
    """
    named = join_zones_left(trips.select("PULocationID", "DOLocationID"), zones)
    arrivals = named.filter(F.col("dropoff_zone") == F.lit(zone_name))
    counts = arrivals.groupBy("pickup_zone").agg(F.count("pickup_zone").alias("trips"))
    return top_k(counts, "trips", k, "pickup_zone")


def avg_total_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean total per pickup and dropoff zone name pair, highest first; ids sharing a name merge."""
    named = join_zones_inner(trips.select("PULocationID", "DOLocationID", "total_amount"), zones)
    means = named.groupBy("pickup_zone", "dropoff_zone").agg(
        C.exact_mean("total_amount").alias("avg_total"))
    return sort_desc(means, "avg_total", "pickup_zone", "dropoff_zone")


def trips_in_year(trips: DataFrame, year: int, ts: str) -> DataFrame:
    """Number of trips whose ``ts`` falls in ``year``; NULL timestamps are not counted."""
    return count_trips(TR.filter_years(trips, ts, [year]))


def trips_in_years(trips: DataFrame, years, ts: str) -> DataFrame:
    """Number of trips whose ``ts`` falls in one of ``years``."""
    return count_trips(TR.filter_years(trips, ts, years))


def distinct_bases_in_year(fhv: DataFrame, year: int, ts: str = "dropoff_datetime",
                           base: str = "dispatching_base_num") -> DataFrame:
    """Exact number of distinct non-NULL base texts among trips whose ``ts`` falls in ``year``."""
    return count_distinct(TR.filter_years(fhv.select(ts, base), ts, [year]), base, "n_bases")


def base_trips_in_range(fhv: DataFrame, bases, lo, hi, ts: str = "dropoff_datetime",
                        base: str = "dispatching_base_num") -> DataFrame:
    """Trips of the listed bases whose ``ts`` lies in ``[lo 00:00:00, hi 00:00:00]``."""
    return count_trips(TR.filter_range_in(fhv, ts, lo, hi, base, bases))


def licence_trips(fhvhv: DataFrame, licence: str) -> DataFrame:
    """Times and locations of the trips of one high-volume licence."""
    return (TR.filter_equals(fhvhv, "hvfhs_license_num", licence)
            .select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"))


def trip_dates_and_base_id(trips: DataFrame) -> DataFrame:
    """Per trip: pickup and dropoff dates, locations and the encoded base id."""
    return trips.select(
        C.date_of("pickup_datetime").alias("pickup_date"),
        C.date_of("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID",
        C.base_id("dispatching_base_num").alias("base_id"),
    )


def longest_trip_date(trips: DataFrame, pickup: str = "pickup_datetime",
                      dropoff: str = "dropoff_datetime") -> DataFrame:
    """Pickup date and length of the single longest trip; the earliest date wins a tie."""
    lengths = trips.select(C.date_of(pickup).alias("pickup_date"),
                           C.trip_seconds(pickup, dropoff).alias("trip_seconds"))
    return top_k(lengths, "trip_seconds", 1, "pickup_date").select("pickup_date", "trip_seconds")


def busiest_bases(trips: DataFrame, k: int = 5, base: str = "dispatching_base_num") -> DataFrame:
    """The ``k`` bases with most trips, ties by base text."""
    return top_k(count_by(trips, base), "trips", k, base)


def location_pair_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup and dropoff id pair with both zone names, most frequent first.

    Aggregates first and joins names after, so the join sees one row per pair instead of one per
    trip. Pairs whose ids do not both match a zone are dropped; pairs sharing names stay separate.
    """
    pairs = count_by(trips, "PULocationID", "DOLocationID")
    named = join_zones_inner(pairs, zones)
    return sort_desc(named, "trips", "PULocationID", "DOLocationID")


def most_common_route_label(trips: DataFrame, zones: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most common ``Pickup / Dropoff`` labels, ``Unknown`` standing for a missing zone.

    Counts id pairs first (partial aggregation keeps the hot pair cheap), then labels the pairs and
    merges the pairs that share a label.
    """
    pairs = count_by(trips, "PULocationID", "DOLocationID", name="n")
    named = join_zones_left(pairs, zones)
    routes = (named.groupBy(C.route_label("pickup_zone", "dropoff_zone").alias("route"))
              .agg(F.sum("n").cast("bigint").alias("trips")))
    return top_k(routes, "trips", k, "route")


def approx_distinct_bases_by_month(fhv: DataFrame, ts: str = "dropoff_datetime",
                                   base: str = "dispatching_base_num", rsd: float = 0.01,
                                   exact_below: int = 200) -> DataFrame:
    """Approximate distinct base texts per month of ``ts`` (first day of the month).

    A HyperLogLog++ sketch per month gives the estimate (relative error ``rsd``); the few estimates
    (one row per month) are checkpointed so the sketches are built once. Months whose estimate is
    under ``exact_below`` are recounted exactly, over only those months' distinct (month, base) pairs,
    so small counts are exact while large ones never materialise their sets.
    """
    rows = fhv.filter(F.col(ts).isNotNull()).select(
        F.trunc(F.to_date(ts), "month").alias("dropoff_month"), F.col(base).alias("__base"))
    approx = rows.groupBy("dropoff_month").agg(
        F.approx_count_distinct("__base", rsd).alias("__approx"))
    shared_work_root(fhv.sparkSession)
    approx = approx.checkpoint(eager=True)
    small = approx.filter(F.col("__approx") < exact_below).select("dropoff_month")
    exact = (rows.join(broadcast_if_small(small), "dropoff_month", "left_semi")
             .groupBy("dropoff_month").agg(F.count_distinct("__base").alias("__exact")))
    return (approx.join(exact, "dropoff_month", "left")
            .select("dropoff_month",
                    F.coalesce("__exact", "__approx").cast("bigint").alias("n_bases_approx")))
