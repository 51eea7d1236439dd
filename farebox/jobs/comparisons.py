"""Jobs that compare services, routes and models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.functions.udfs import register_sql_function
from farebox.jobs.models import STAGE_FHV_TRIPS_SQL, STAGE_GREEN_TRIPS_SQL, STAGE_YELLOW_TRIPS_SQL
from farebox.jobs.reports import UNIFIED_TRIPS_SQL, unified_trips
from farebox.operators.sql import sql_over_views
from farebox.plans import comparisons, models
from farebox.schemas import family
from farebox.sources.tables import read_family, read_zones


def compare_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow revenue side by side per pickup hour and zone."""
    return comparisons.compare_hourly_revenue(unified_trips(spark, root), read_zones(spark, root))


def check_trip_models(spark: SparkSession, root: str) -> DataFrame:
    """Tests of the staged taxi trips before they are published."""
    staged = models.stage_trips(read_family(spark, root, "green"), "green").unionByName(
        models.stage_trips(read_family(spark, root, "yellow"), "yellow"))
    return comparisons.check_trip_models(staged, models.dim_zones(read_zones(spark, root)))


def fhv_fact_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many for-hire trips the fact leaves out for unknown locations."""
    return comparisons.fhv_fact_coverage(models.stage_fhv(read_family(spark, root, "fhv")),
                                         read_zones(spark, root))


def route_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel time between every two locations, over all four trip families."""
    def lengths(name: str) -> DataFrame:
        return read_family(spark, root, name).select(
            F.col("PULocationID").cast("int"), F.col("DOLocationID").cast("int"),
            C.trip_seconds(family(name).pickup, family(name).dropoff).alias("seconds"))

    return comparisons.route_travel_times(
        reduce(DataFrame.unionByName, map(lengths, ("yellow", "green", "fhv", "fhvhv"))))


def yellow_fares_by_demand(spark: SparkSession, root: str) -> DataFrame:
    """Whether yellow fares and tips differ where and when high-volume services are busy."""
    return comparisons.fares_by_demand(read_family(spark, root, "yellow"), read_family(spark, root, "fhvhv"))


YELLOW_FARES_BY_DEMAND_SQL = """
WITH demand AS (
  SELECT PULocationID, date_trunc('hour', pickup_datetime) AS hour, count(*) AS pickups FROM fhvhv_trips GROUP BY ALL),
trips AS (
  SELECT fare_amount, tip_amount, coalesce(pickups, 0) AS pickups
  FROM yellow_trips y LEFT JOIN demand d
    ON y.PULocationID = d.PULocationID AND date_trunc('hour', tpep_pickup_datetime) = d.hour)
SELECT CASE WHEN pickups >= 100 THEN 100 WHEN pickups >= 10 THEN 10 WHEN pickups >= 1 THEN 1 ELSE 0 END AS hv_pickups_from,
       count(*) AS trips, CAST(sum(CAST(fare_amount AS DECIMAL(18, 2))) AS DOUBLE) / count(fare_amount) AS mean_fare,
       CAST(sum(CAST(tip_amount AS DECIMAL(18, 2))) AS DOUBLE) / count(tip_amount) AS mean_tip
FROM trips GROUP BY ALL
"""

#: How well riders tip by card in each pickup zone, over the views ``taxi_rides`` and ``zone_names``.
CARD_TIP_RATE = """
WITH cents AS (
  SELECT PULocationID, count(*) AS trips, sum(CAST(round(tip_amount * 100) AS BIGINT)) AS tips,
         sum(CAST(round(fare_amount * 100) AS BIGINT)) AS fares
  FROM taxi_rides
  WHERE describe_payment(payment_type) = 'Credit card'
  GROUP BY PULocationID
)
SELECT PULocationID, Borough AS borough, Zone AS zone, trips, tips / 100D AS tip_amount,
       fares / 100D AS fare_amount, try_divide(100D * tips, CAST(fares AS DOUBLE)) AS tip_pct
FROM cents LEFT JOIN zone_names ON LocationID = PULocationID
"""


def card_tip_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Card tips against fares per pickup zone, asked in SQL.

    Leaves the views ``taxi_rides`` and ``zone_names`` and the function ``describe_payment`` in the
    session, for any other statement to use.
    """
    cases = " ".join(f"WHEN {code} THEN '{text}'" for code, text in C.PAYMENT_DESCRIPTIONS.items())
    register_sql_function(spark, "describe_payment", "code INT", "STRING", f"CASE code {cases} END")
    return sql_over_views(spark, CARD_TIP_RATE, taxi_rides=unified_trips(spark, root),
                          zone_names=read_zones(spark, root))


# SQL stating what the jobs above return, over the delivered tables registered as views under their
# own names. Tests run it in DuckDB and compare.

COMPARE_HOURLY_REVENUE_SQL = f"""
WITH unified AS ({UNIFIED_TRIPS_SQL})
SELECT CAST(date_trunc('hour', pickup_datetime) AS TIMESTAMP) AS pickup_hour, PULocationID,
       any_value(Borough) AS borough, any_value(Zone) AS zone,
       count(*) FILTER (service_type = 'green') AS green_trips,
       (sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (service_type = 'green'))::DOUBLE AS green_amount,
       count(*) FILTER (service_type = 'yellow') AS yellow_trips,
       (sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (service_type = 'yellow'))::DOUBLE AS yellow_amount
FROM unified LEFT JOIN taxi_zones ON LocationID = PULocationID
GROUP BY 1, 2
"""

CHECK_TRIP_MODELS_SQL = f"""
WITH staged AS (SELECT * FROM ({STAGE_GREEN_TRIPS_SQL}) UNION ALL BY NAME SELECT * FROM ({STAGE_YELLOW_TRIPS_SQL})),
tested AS (
  SELECT service_type, count(*) OVER (PARTITION BY service_type, tripid) > 1 AS tripid,
         pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones) AS pickup_locationid,
         dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones) AS dropoff_locationid,
         payment_type NOT BETWEEN 1 AND 6 AS payment_type
  FROM staged)
SELECT service_type, column_name, CAST(count(*) FILTER (fails) AS BIGINT) AS failing_rows,
       count(*) FILTER (fails) = 0 AS passed
FROM (SELECT service_type, unnest(['tripid', 'pickup_locationid', 'dropoff_locationid', 'payment_type'])
             AS column_name,
             unnest([tripid, pickup_locationid, dropoff_locationid, payment_type]) AS fails FROM tested)
GROUP BY ALL
"""

FHV_FACT_COVERAGE_BY_MONTH_SQL = f"""
WITH known AS (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown'),
marked AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         coalesce(pickup_locationid IN (FROM known), false) AS pickup,
         coalesce(dropoff_locationid IN (FROM known), false) AS dropoff
  FROM ({STAGE_FHV_TRIPS_SQL}))
SELECT pickup_month, count(*) AS staged, count(*) FILTER (NOT pickup) AS pickup_unknown,
       count(*) FILTER (NOT dropoff) AS dropoff_unknown, count(*) FILTER (pickup AND dropoff) AS kept,
       100.0::DOUBLE * count(*) FILTER (pickup AND dropoff) / count(*) AS kept_pct
FROM marked GROUP BY pickup_month
"""

ROUTE_TRAVEL_TIMES_SQL = """
WITH trips AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM fhv_trips
  UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM fhvhv_trips),
lengths AS (SELECT PULocationID, DOLocationID, datesub('second', a, b) AS seconds FROM trips)
SELECT PULocationID, DOLocationID, count(*) AS trips, quantile_disc(seconds, 0.5) AS median_seconds,
       quantile_disc(seconds, 0.9) AS p90_seconds
FROM lengths
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND seconds > 0
GROUP BY ALL
"""

CARD_TIP_RATE_BY_ZONE_SQL = f"""
WITH unified AS ({UNIFIED_TRIPS_SQL}),
sums AS (
  SELECT PULocationID, count(*) AS trips, sum(CAST(tip_amount AS DECIMAL(18,2)))::DOUBLE AS tip_amount,
         sum(CAST(fare_amount AS DECIMAL(18,2)))::DOUBLE AS fare_amount
  FROM unified WHERE payment_type = 1 GROUP BY PULocationID)
SELECT PULocationID, Borough AS borough, Zone AS zone, trips, tip_amount, fare_amount,
       CASE WHEN fare_amount <> 0 THEN 100 * tip_amount / fare_amount END AS tip_pct
FROM sums LEFT JOIN taxi_zones ON LocationID = PULocationID
"""
