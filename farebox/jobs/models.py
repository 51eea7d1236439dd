"""Jobs building the staged models, the zone dimension and the trip facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import models
from farebox.settings import table_location
from farebox.sources.tables import read_family, read_zones


def dim_zones(spark: SparkSession, root: str, table: str = "dim_zones") -> DataFrame:
    """Refresh the zone dimension table from the seed; returns the table."""
    dim = models.dim_zones(read_zones(spark, root))
    return models.materialize(spark, dim, table, "table", table_location(spark, table))


def stage_trips(spark: SparkSession, root: str, family: str = "yellow") -> DataFrame:
    """Staged yellow or green trips."""
    return models.stage_trips(read_family(spark, root, family), family)


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips."""
    return models.stage_fhv(read_family(spark, root, "fhv"))


def model_test_run(spark: SparkSession, root: str, is_test_run: bool = False) -> DataFrame:
    """Staged yellow trips; with ``is_test_run`` only 100 of them, for a quick trial."""
    return models.stage_model_test_run(read_family(spark, root, "yellow"), is_test_run)


def fact_trips(spark: SparkSession, root: str, table: str = "fact_trips") -> DataFrame:
    """Publish the taxi trip fact as a table; returns the table."""
    fact = models.fact_trips(read_family(spark, root, "green"), read_family(spark, root, "yellow"),
                             read_zones(spark, root))
    return models.materialize(spark, fact, table, "table", table_location(spark, table))


def fact_fhv_trips(spark: SparkSession, root: str, table: str = "fact_fhv_trips") -> DataFrame:
    """Publish the for-hire trip fact as a table; returns the table."""
    fact = models.fact_fhv_trips(read_family(spark, root, "fhv"), read_zones(spark, root))
    return models.materialize(spark, fact, table, "table", table_location(spark, table))


# SQL stating what the jobs above return, over the delivered tables registered as views under their
# own names. Tests run it in DuckDB and compare.

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""


def _staged_sql(service: str, prefix: str, table: str, trip_type: str) -> str:
    return f"""
SELECT md5(concat_ws('-', '{service}', coalesce(CAST(VendorID AS VARCHAR), ''),
           coalesce(strftime({prefix}_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
           coalesce(strftime({prefix}_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
           coalesce(CAST(PULocationID AS VARCHAR), ''),
           coalesce(CAST(DOLocationID AS VARCHAR), ''))) AS tripid,
       '{service}' AS service_type, VendorID AS vendorid, RatecodeID AS ratecodeid,
       PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, {trip_type} AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
         AS payment_type_description,
       congestion_surcharge
FROM {table}"""


STAGE_YELLOW_TRIPS_SQL = _staged_sql("yellow", "tpep", "yellow_trips", "CAST(NULL AS INTEGER)")
STAGE_GREEN_TRIPS_SQL = _staged_sql("green", "lpep", "green_trips", "trip_type")

STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
       PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid, SR_Flag AS sr_flag
FROM fhv_trips
"""

FACT_TRIPS_SQL = f"""
WITH staged AS ({STAGE_GREEN_TRIPS_SQL} UNION ALL {STAGE_YELLOW_TRIPS_SQL})
SELECT s.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM staged s
JOIN taxi_zones pz ON s.pickup_locationid = pz.LocationID AND pz.Borough <> 'Unknown'
JOIN taxi_zones dz ON s.dropoff_locationid = dz.LocationID AND dz.Borough <> 'Unknown'
"""

FACT_FHV_TRIPS_SQL = f"""
WITH staged AS ({STAGE_FHV_TRIPS_SQL})
SELECT s.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM staged s
JOIN taxi_zones pz ON s.pickup_locationid = pz.LocationID AND pz.Borough <> 'Unknown'
JOIN taxi_zones dz ON s.dropoff_locationid = dz.LocationID AND dz.Borough <> 'Unknown'
"""
