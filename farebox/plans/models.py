"""The dimensional model: staging, the zone dimension and the trip facts.

Staging gives the taxi families one shared, typed shape with a trip id and a payment description.
Facts keep only trips whose two locations are known zones and carry the zone names, so reports need
no further join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import columns as C
from farebox.operators.joins import join_known_zones
from farebox.operators.ordering import limit_test_run
from farebox.schemas import family

# Staged taxi trip columns, in output order.
STAGED_TRIP_COLUMNS = [
    "tripid", "service_type", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
]

# Zone attributes a fact row carries for its pickup and its dropoff.
FACT_ZONE_FIELDS = {"borough": "Borough", "zone": "Zone"}


def dim_zones(seed: DataFrame) -> DataFrame:
    """The zone dimension: typed, lower-cased columns, text exactly as given."""
    return seed.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def stage_trips(raw: DataFrame, family_name: str) -> DataFrame:
    """Stage yellow or green trips: shared names, a trip id and a payment description.

    One row per input row; repeated rows are kept and share their trip id, which hashes the service,
    vendor, both timestamps and both locations. ``ehail_fee`` is not carried; ``trip_type`` is NULL
    for yellow.
    """
    fam = family(family_name)
    if fam.name not in ("yellow", "green"):
        raise ValueError("stage_trips takes the yellow or green family")
    pu, do = F.col(fam.pickup), F.col(fam.dropoff)
    trip_type = F.col("trip_type") if "trip_type" in raw.columns else F.lit(None).cast("int")
    tripid = C.surrogate_key(F.lit(fam.name), F.col("VendorID"), pu, do, F.col("PULocationID"),
                             F.col("DOLocationID"),
                             types=[None, None, T.TimestampNTZType(), T.TimestampNTZType(), None, None])
    return raw.select(
        tripid.alias("tripid"),
        F.lit(fam.name).alias("service_type"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        pu.alias("pickup_datetime"),
        do.alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        *[F.col(c).cast("double").alias(c) for c in
          ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "total_amount")],
        F.col("payment_type").cast("int").alias("payment_type"),
        C.payment_description("payment_type").alias("payment_type_description"),
        F.col("congestion_surcharge").cast("double").alias("congestion_surcharge"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips with lower-case shared names; values as given."""
    return raw.select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col("SR_Flag").alias("sr_flag"),
    )


def stage_model_test_run(raw: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Staged yellow trips, capped at 100 rows when built in test mode."""
    return limit_test_run(stage_trips(raw, "yellow"), is_test_run)


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips whose two locations are known zones, with zone names."""
    staged = stage_trips(green, "green").unionByName(stage_trips(yellow, "yellow"))
    return join_known_zones(staged, zones, pickup="pickup_locationid",
                            dropoff="dropoff_locationid", fields=FACT_ZONE_FIELDS)


def fact_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips whose two locations are known zones, with zone names."""
    return join_known_zones(stage_fhv(fhv), zones, pickup="pickup_locationid",
                            dropoff="dropoff_locationid", fields=FACT_ZONE_FIELDS)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "table",
                path: str | None = None) -> DataFrame:
    """Publish a model under ``name`` and return it as published.

    ``kind='view'`` registers a temporary view (nothing is written). ``kind='table'`` writes the rows
    as a Parquet table, replacing an earlier table of that name; with ``path`` the table's files live
    there (an external table), otherwise in the warehouse.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError("kind must be 'view' or 'table'")
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)
