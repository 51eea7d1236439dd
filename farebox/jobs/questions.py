"""Jobs answering the analytical questions about yellow, for-hire and high-volume trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import models, questions as Q, reports
from farebox.schemas import FAMILIES
from farebox.sources.tables import read_family, read_zones


def _yellow(spark, root):
    return read_family(spark, root, "yellow")


def trips_on_day(spark: SparkSession, root: str, day: str = "2021-01-15") -> DataFrame:
    """Yellow trips that started on ``day``."""
    return Q.trips_on_day(_yellow(spark, root), day)


def trips_touching_day(spark: SparkSession, root: str, day: str = "2021-01-15") -> DataFrame:
    """Yellow trips starting or ending on ``day``, neither timestamp at exactly midnight."""
    return Q.trips_touching_day(_yellow(spark, root), day)


def max_tip_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Largest yellow tip per pickup date, largest first."""
    return Q.max_tip_by_day(_yellow(spark, root))


def top_origin_for_zone(spark: SparkSession, root: str, zone: str = "Marlow International Airport",
                        k: int = 1) -> DataFrame:
    """Most frequent pickup zone of yellow trips ending in ``zone``."""
    return Q.top_origin_for_zone(_yellow(spark, root), read_zones(spark, root), zone, k)


def avg_total_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Mean yellow total per pair of zone names, highest first."""
    return Q.avg_total_by_route(_yellow(spark, root), read_zones(spark, root))


def fhv_trips_in_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """For-hire trips whose dropoff falls in ``year``."""
    return Q.trips_in_year(read_family(spark, root, "fhv"), year, "dropoff_datetime")


def distinct_bases_in_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Distinct dispatching bases of for-hire trips whose dropoff falls in ``year``."""
    return Q.distinct_bases_in_year(read_family(spark, root, "fhv"), year)


def base_trips_in_range(spark: SparkSession, root: str,
                        bases=("B09881", "B09982", "B09971"),
                        start: str = "2019-01-01", end: str = "2019-03-31") -> DataFrame:
    """For-hire trips of ``bases`` whose dropoff lies between the two dates' first instants."""
    return Q.base_trips_in_range(read_family(spark, root, "fhv"), bases, start, end)


def licence_trips(spark: SparkSession, root: str, licence: str = "HV0102") -> DataFrame:
    """High-volume trips of one licence with times and locations."""
    return Q.licence_trips(read_family(spark, root, "fhvhv"), licence)


def trip_dates_and_base_id(spark: SparkSession, root: str, family: str = "fhvhv") -> DataFrame:
    """Pickup and dropoff dates, locations and encoded base id of every trip."""
    return Q.trip_dates_and_base_id(read_family(spark, root, family))


def longest_trip_date(spark: SparkSession, root: str) -> DataFrame:
    """Pickup date of the longest high-volume trip."""
    return Q.longest_trip_date(read_family(spark, root, "fhvhv"))


def busiest_bases(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` bases dispatching the most high-volume trips."""
    return Q.busiest_bases(read_family(spark, root, "fhvhv"), k)


def location_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips per location id pair with zone names, most frequent first."""
    return Q.location_pair_counts(read_family(spark, root, "fhvhv"), read_zones(spark, root))


def most_common_route_label(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The most common high-volume route as a ``Pickup / Dropoff`` label."""
    return Q.most_common_route_label(read_family(spark, root, "fhvhv"), read_zones(spark, root), k)


def hv_trips_on_day(spark: SparkSession, root: str, day: str = "2021-02-15") -> DataFrame:
    """High-volume trips that started on ``day``."""
    return Q.trips_on_day(read_family(spark, root, "fhvhv"), day, "pickup_datetime")


def approx_distinct_bases_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct bases per dropoff month of for-hire trips."""
    return Q.approx_distinct_bases_by_month(read_family(spark, root, "fhv"))


def rows_outside_file_month(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly source file of all four families: rows, and rows picked up outside its month."""
    frames = []
    for name, fam in FAMILIES.items():
        frames.append(read_family(spark, root, name).withColumnRenamed(fam.pickup, "pickup_datetime"))
    return reports.rows_outside_file_month(frames)


def staged_fhv_in_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Staged for-hire trips picked up in ``year``."""
    staged = models.stage_fhv(read_family(spark, root, "fhv"))
    return Q.trips_in_year(staged, year, "pickup_datetime")


def fact_fhv_in_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """For-hire fact rows (both zones known) picked up in ``year``."""
    fact = models.fact_fhv_trips(read_family(spark, root, "fhv"), read_zones(spark, root))
    return Q.trips_in_year(fact, year, "pickup_datetime")


def fact_trips_in_years(spark: SparkSession, root: str, years=(2019, 2020)) -> DataFrame:
    """Trip fact rows picked up in one of ``years``."""
    fact = models.fact_trips(read_family(spark, root, "green"), read_family(spark, root, "yellow"),
                             read_zones(spark, root))
    return Q.trips_in_years(fact, years, "pickup_datetime")


def fhv_trips_by_month(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """For-hire fact trips per pickup month of ``year``, busiest first."""
    fact = models.fact_fhv_trips(read_family(spark, root, "fhv"), read_zones(spark, root))
    return reports.trips_by_month(fact, year)


# SQL stating what each job above returns with its default parameters, over the delivered tables
# registered as views under their own names. Tests run it in DuckDB and compare.

TRIPS_ON_DAY_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2021-01-15'
"""

TRIPS_TOUCHING_DAY_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM yellow_trips
WHERE (CAST(tpep_pickup_datetime AS DATE) = DATE '2021-01-15'
       OR CAST(tpep_dropoff_datetime AS DATE) = DATE '2021-01-15')
  AND CAST(tpep_pickup_datetime AS TIME) <> TIME '00:00:00'
  AND CAST(tpep_dropoff_datetime AS TIME) <> TIME '00:00:00'
"""

MAX_TIP_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, MAX(tip_amount) AS max_tip
FROM yellow_trips GROUP BY 1 ORDER BY max_tip DESC NULLS LAST, pickup_date
"""

AVG_TOTAL_BY_ROUTE_SQL = """
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       SUM(CAST(t.total_amount AS DECIMAL(18,2)))::DOUBLE / COUNT(t.total_amount) AS avg_total
FROM yellow_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2 ORDER BY avg_total DESC NULLS LAST, pickup_zone, dropoff_zone
"""

FHV_TRIPS_IN_YEAR_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM fhv_trips WHERE year(dropoff_datetime) = 2019
"""

DISTINCT_BASES_IN_YEAR_SQL = """
SELECT COUNT(DISTINCT dispatching_base_num)::BIGINT AS n_bases FROM fhv_trips
WHERE year(dropoff_datetime) = 2019
"""

BASE_TRIPS_IN_RANGE_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM fhv_trips
WHERE dropoff_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
  AND dispatching_base_num IN ('B09881', 'B09982', 'B09971')
"""

LICENCE_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM fhvhv_trips
WHERE hvfhs_license_num = 'HV0102'
"""

TRIP_DATES_AND_BASE_ID_SQL = """
WITH parsed AS (
  SELECT *, trim(substr(trim(dispatching_base_num), 2)) AS rest FROM fhvhv_trips),
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS n
  FROM parsed)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID,
       CASE WHEN n IS NOT NULL THEN (CASE WHEN n % 7 = 0 THEN 's/' ELSE 'e/' END)
            || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id
FROM numbered
"""

LONGEST_TRIP_DATE_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       date_diff('second', pickup_datetime, dropoff_datetime)::BIGINT AS trip_seconds
FROM fhvhv_trips ORDER BY trip_seconds DESC NULLS LAST, pickup_date LIMIT 1
"""

BUSIEST_BASES_SQL = """
SELECT dispatching_base_num, COUNT(*)::BIGINT AS trips FROM fhvhv_trips
GROUP BY 1 ORDER BY trips DESC, dispatching_base_num ASC NULLS LAST LIMIT 5
"""

LOCATION_PAIR_COUNTS_SQL = """
SELECT t.PULocationID, t.DOLocationID, COUNT(*)::BIGINT AS trips,
       pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone
FROM fhvhv_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY t.PULocationID, t.DOLocationID, pz.Zone, dz.Zone
ORDER BY trips DESC, t.PULocationID, t.DOLocationID
"""

MOST_COMMON_ROUTE_LABEL_SQL = """
SELECT coalesce(pz.Zone, 'Unknown') || ' / ' || coalesce(dz.Zone, 'Unknown') AS route,
       COUNT(*)::BIGINT AS trips
FROM fhvhv_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1 ORDER BY trips DESC, route LIMIT 1
"""

HV_TRIPS_ON_DAY_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM fhvhv_trips
WHERE CAST(pickup_datetime AS DATE) = DATE '2021-02-15'
"""

ROWS_OUTSIDE_FILE_MONTH_SQL = """
WITH rows AS (
  SELECT source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT source_file, pickup_datetime FROM fhv_trips
  UNION ALL SELECT source_file, pickup_datetime FROM fhvhv_trips),
tagged AS (
  SELECT source_file, pickup,
         regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]{4})[-_]([0-9]{2})', 1)
           || '-' ||
         regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]{4})[-_]([0-9]{2})', 2)
           AS period
  FROM rows)
SELECT source_file, period, COUNT(*)::BIGINT AS rows,
       SUM(CASE WHEN strftime(pickup, '%Y-%m') = period THEN 0 ELSE 1 END)::BIGINT AS outside
FROM tagged GROUP BY source_file, period
"""

STAGED_FHV_IN_YEAR_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM fhv_trips WHERE year(pickup_datetime) = 2019
"""

FACT_FHV_IN_YEAR_SQL = """
SELECT COUNT(*)::BIGINT AS n_trips FROM fhv_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID AND pz.Borough <> 'Unknown'
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID AND dz.Borough <> 'Unknown'
WHERE year(t.pickup_datetime) = 2019
"""

FACT_TRIPS_IN_YEARS_SQL = """
WITH trips AS (
  SELECT lpep_pickup_datetime AS pickup, PULocationID, DOLocationID FROM green_trips
  UNION ALL SELECT tpep_pickup_datetime, PULocationID, DOLocationID FROM yellow_trips)
SELECT COUNT(*)::BIGINT AS n_trips FROM trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID AND pz.Borough <> 'Unknown'
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID AND dz.Borough <> 'Unknown'
WHERE year(t.pickup) IN (2019, 2020)
"""

FHV_TRIPS_BY_MONTH_SQL = """
SELECT month(t.pickup_datetime)::INTEGER AS month, COUNT(*)::BIGINT AS trips FROM fhv_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID AND pz.Borough <> 'Unknown'
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID AND dz.Borough <> 'Unknown'
WHERE year(t.pickup_datetime) = 2019
GROUP BY 1 ORDER BY trips DESC, month
"""

# Exact distinct bases per dropoff month; the approximate job must stay within 5% of it.
EXACT_DISTINCT_BASES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', dropoff_datetime) AS DATE) AS dropoff_month,
       COUNT(DISTINCT dispatching_base_num)::BIGINT AS n_bases_approx
FROM fhv_trips WHERE dropoff_datetime IS NOT NULL GROUP BY 1
"""
