"""Jobs producing the revenue and demand reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.joins import join_zones_inner, join_zones_left
from farebox.plans import models, reports
from farebox.schemas import family
from farebox.schemas import family as family_of_name
from farebox.settings import fresh_work_dir
from farebox.sinks.files import write_report
from farebox.sources.tables import read_family, read_zones


def _file_columns(spark, root, name):
    return read_family(spark, root, name).select(*family(name).names)


def unified_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trips stacked on their shared columns with a service tag."""
    return reports.unified_trips(_file_columns(spark, root, "green"),
                                 _file_columns(spark, root, "yellow"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue report as a lazy DataFrame (not written)."""
    return reports.monthly_revenue(unified_trips(spark, root))


def monthly_revenue_report(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the monthly revenue report as a single file, replacing an earlier one; returns it."""
    dest = dest or fresh_work_dir(spark, "monthly_revenue_report")
    write_report(monthly_revenue(spark, root), dest)
    return spark.read.parquet(dest)


def monthly_revenue_by_zone_name(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue report with pickup borough and zone names."""
    return reports.monthly_revenue_by_zone_name(monthly_revenue(spark, root), read_zones(spark, root))


def trips_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Unified trips per service."""
    return reports.trips_per_service(unified_trips(spark, root))


def _fact(spark, root):
    return models.fact_trips(read_family(spark, root, "green"), read_family(spark, root, "yellow"),
                             read_zones(spark, root))


def fact_trips_by_service(spark: SparkSession, root: str, years=(2019, 2020)) -> DataFrame:
    """Trips and share per service in the trip fact for the chosen pickup years."""
    return reports.service_share(_fact(spark, root), years)


def trips_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact rows per pickup date and service."""
    return reports.trips_by_day(_fact(spark, root))


def payment_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, tips and totals per service and payment description of staged taxi trips."""
    staged = models.stage_trips(read_family(spark, root, "yellow"), "yellow").unionByName(
        models.stage_trips(read_family(spark, root, "green"), "green"))
    return reports.payment_type_summary(staged)


def trips_with_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with pickup and dropoff zone names, keeping trips without a zone."""
    return join_zones_left(read_family(spark, root, "yellow"), read_zones(spark, root))


def trips_in_named_zones(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips whose two ids both match a zone, with both names."""
    return join_zones_inner(read_family(spark, root, "yellow"), read_zones(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` yellow trips."""
    return read_family(spark, root, "yellow").limit(int(n))


# SQL stating what the jobs above return, over the delivered tables registered as views under their
# own names. Tests run it in DuckDB and compare.

_GREEN_FILE_COLUMNS = """VendorID, lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
    DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge"""

_YELLOW_FILE_COLUMNS = """VendorID, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
    DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge"""

UNIFIED_TRIPS_SQL = f"""
SELECT {_GREEN_FILE_COLUMNS}, 'green' AS service_type FROM green_trips
UNION ALL
SELECT {_YELLOW_FILE_COLUMNS}, 'yellow' AS service_type FROM yellow_trips
"""

MONTHLY_REVENUE_SQL = f"""
WITH unified AS ({UNIFIED_TRIPS_SQL})
SELECT PULocationID AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       SUM(CAST(fare_amount AS DECIMAL(18,2)))::DOUBLE AS revenue_monthly_fare,
       SUM(CAST(extra AS DECIMAL(18,2)))::DOUBLE AS revenue_monthly_extra,
       SUM(CAST(mta_tax AS DECIMAL(18,2)))::DOUBLE AS revenue_monthly_mta_tax,
       SUM(CAST(tip_amount AS DECIMAL(18,2)))::DOUBLE AS revenue_monthly_tip_amount,
       SUM(CAST(tolls_amount AS DECIMAL(18,2)))::DOUBLE AS revenue_monthly_tolls_amount,
       SUM(CAST(improvement_surcharge AS DECIMAL(18,2)))::DOUBLE
         AS revenue_monthly_improvement_surcharge,
       SUM(CAST(total_amount AS DECIMAL(18,2)))::DOUBLE AS revenue_monthly_total_amount,
       SUM(CAST(congestion_surcharge AS DECIMAL(18,2)))::DOUBLE
         AS revenue_monthly_congestion_surcharge,
       CASE WHEN COUNT(passenger_count) > 0
            THEN SUM(passenger_count)::DOUBLE / COUNT(passenger_count) END
         AS avg_monthly_passenger_count,
       CASE WHEN COUNT(trip_distance) > 0
            THEN SUM(CAST(trip_distance AS DECIMAL(18,2)))::DOUBLE / COUNT(trip_distance) END
         AS avg_monthly_trip_distance
FROM unified GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_BY_ZONE_NAME_SQL = f"""
WITH report AS ({MONTHLY_REVENUE_SQL})
SELECT r.*, z.Borough AS revenue_borough, z.Zone AS revenue_zone_name
FROM report r LEFT JOIN taxi_zones z ON r.revenue_zone = z.LocationID
"""

TRIPS_PER_SERVICE_SQL = f"""
WITH unified AS ({UNIFIED_TRIPS_SQL})
SELECT service_type, COUNT(*)::BIGINT AS trips FROM unified GROUP BY 1
"""

_FACT_PICKUPS_SQL = """
WITH trips AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup, PULocationID, DOLocationID
  FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID, DOLocationID FROM yellow_trips)
SELECT t.service_type, t.pickup FROM trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID AND pz.Borough <> 'Unknown'
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID AND dz.Borough <> 'Unknown'
"""

FACT_TRIPS_BY_SERVICE_SQL = f"""
WITH fact AS ({_FACT_PICKUPS_SQL}),
counts AS (
  SELECT service_type, COUNT(*)::BIGINT AS trips FROM fact
  WHERE year(pickup) IN (2019, 2020) GROUP BY 1)
SELECT service_type, trips, (trips * 100.0 / SUM(trips) OVER ())::DOUBLE AS share_pct FROM counts
"""

TRIPS_BY_DAY_SQL = f"""
WITH fact AS ({_FACT_PICKUPS_SQL})
SELECT CAST(pickup AS DATE) AS pickup_date, service_type, COUNT(*)::BIGINT AS trips
FROM fact GROUP BY 1, 2
"""

_PAYMENT_DESCRIPTION_SQL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' END"""

PAYMENT_TYPE_SUMMARY_SQL = f"""
WITH staged AS (
  SELECT 'yellow' AS service_type, payment_type, tip_amount, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', payment_type, tip_amount, total_amount FROM green_trips)
SELECT service_type, {_PAYMENT_DESCRIPTION_SQL} AS payment_type_description,
       COUNT(*)::BIGINT AS trips,
       SUM(CAST(tip_amount AS DECIMAL(18,2)))::DOUBLE AS tip_amount,
       SUM(CAST(total_amount AS DECIMAL(18,2)))::DOUBLE AS total_amount
FROM staged GROUP BY 1, 2
"""

TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.*, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

TRIPS_IN_NAMED_ZONES_SQL = """
SELECT t.*, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone FROM yellow_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""


def trip_quality_by_file(spark: SparkSession, root: str, family: str = "yellow") -> DataFrame:
    """Per monthly source file of a family: rows and counts of repeated and faulty rows."""
    f = family_of_name(family)
    df = read_family(spark, root, family)
    return reports.trip_quality_by_file(
        df, f.pickup, f.dropoff, "trip_distance" if "trip_distance" in df.columns else None,
        "VendorID" if "VendorID" in df.columns else None)


def monthly_trips_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup month for each of the four families."""
    from farebox.schemas import FAMILIES
    return reports.monthly_trips_by_family(
        {name: (read_family(spark, root, name), fam.pickup) for name, fam in FAMILIES.items()})


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact rows per service and pickup hour, with each hour's share of the service."""
    return reports.hourly_demand(_fact(spark, root))


TRIP_QUALITY_BY_FILE_SQL = """
SELECT source_file, COUNT(*)::BIGINT AS rows,
       (COUNT(*) - COUNT(DISTINCT t))::BIGINT AS repeated_rows,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime)::BIGINT
         AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)::BIGINT AS missing_dropoff,
       COUNT(*) FILTER (WHERE trip_distance = 0)::BIGINT AS zero_distance,
       COUNT(*) FILTER (WHERE trip_distance > 20000)::BIGINT AS odometer_faults,
       COUNT(*) FILTER (WHERE VendorID IS NULL)::BIGINT AS missing_vendor
FROM yellow_trips t GROUP BY source_file
"""

MONTHLY_TRIPS_BY_FAMILY_SQL = """
WITH t AS (
  SELECT 'yellow' AS family, tpep_pickup_datetime AS p FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips
  UNION ALL SELECT 'fhvhv', pickup_datetime FROM fhvhv_trips)
SELECT family, CAST(date_trunc('month', p) AS DATE) AS pickup_month, COUNT(*)::BIGINT AS trips
FROM t GROUP BY 1, 2
"""

HOURLY_DEMAND_SQL = f"""
WITH fact AS ({_FACT_PICKUPS_SQL}),
counts AS (SELECT service_type, hour(pickup)::INTEGER AS pickup_hour, COUNT(*)::BIGINT AS trips
           FROM fact GROUP BY 1, 2)
SELECT service_type, pickup_hour, trips,
       (trips * 100.0 / SUM(trips) OVER (PARTITION BY service_type))::DOUBLE AS share_pct
FROM counts
"""
