"""Jobs that size the fleet: trips under way, shared rides and the demand of the coming month."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import fleet
from farebox.schemas import FAMILIES
from farebox.sources.tables import read_family, read_zones


def _all_services(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    """Times and locations of the trips of all families; ``distinct`` takes repeated rows once."""
    parts = []
    for name, family in FAMILIES.items():
        trips = read_family(spark, root, name)
        parts.append((trips.distinct() if distinct else trips).select(
            F.lit(name).alias("service_type"), F.col(family.pickup).alias("pickup_datetime"),
            F.col(family.dropoff).alias("dropoff_datetime"), F.col("PULocationID").cast("int"), F.col("DOLocationID").cast("int")))
    return reduce(DataFrame.unionByName, parts)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """The fleet that each service needs: the most trips under way at once, per day."""
    return fleet.peak_trips_under_way(_all_services(spark, root))


def shared_ride_savings(spark: SparkSession, root: str, minutes: float = 5) -> DataFrame:
    """Vehicle trips that each route would save if riders who start at about the same time shared."""
    known = _all_services(spark, root, distinct=True).filter("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    return fleet.shared_ride_savings(known, minutes)


def forecast_zone_demand(spark: SparkSession, root: str, month: dt.date = dt.date(2021, 6, 1)) -> DataFrame:
    """High-volume pickups expected per zone and hour of a month, from the weeks before it."""
    return fleet.forecast_zone_demand(read_family(spark, root, "fhvhv"), read_zones(spark, root), month)


def _union_sql(distinct: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS service_type, {f.pickup} AS p, {f.dropoff} AS d, PULocationID, DOLocationID "
        f"FROM (SELECT {distinct} * FROM {f.table})" for name, f in FAMILIES.items())


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT * FROM ({_union_sql("")}) WHERE d > p),
days AS (SELECT service_type, CAST(p AS DATE) AS day, count(*) AS trips FROM trips GROUP BY ALL),
changes AS (
  SELECT service_type, p AS instant, 1 AS change FROM trips
  UNION ALL SELECT service_type, d, -1 FROM trips
  UNION ALL SELECT service_type, CAST(day AS TIMESTAMP), 0 FROM days),
running AS (
  SELECT DISTINCT service_type, instant, sum(change) OVER (PARTITION BY service_type ORDER BY instant) AS n FROM changes)
SELECT service_type, day, any_value(trips) AS trips, max(n)::BIGINT AS peak_trips, arg_max(instant, (n, -epoch_us(instant))) AS peak_at
FROM days JOIN running USING (service_type) WHERE CAST(instant AS DATE) = day GROUP BY service_type, day
"""

SHARED_RIDE_SAVINGS_SQL = f"""
WITH trips AS (
  SELECT * FROM ({_union_sql("DISTINCT")}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
gaps AS (
  SELECT *, CASE WHEN p - lag(p) OVER route <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM trips WINDOW route AS (PARTITION BY service_type, PULocationID, DOLocationID ORDER BY p)),
runs AS (
  SELECT *, sum(fresh) OVER (PARTITION BY service_type, PULocationID, DOLocationID ORDER BY p ROWS UNBOUNDED PRECEDING) AS run
  FROM gaps),
sizes AS (SELECT service_type, PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT service_type, PULocationID, DOLocationID, sum(n)::BIGINT AS trips, sum(n // 2)::BIGINT AS saved_trips
FROM sizes GROUP BY ALL
"""
