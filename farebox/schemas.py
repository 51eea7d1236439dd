"""The trip families: their file schemas and the settings that differ between them.

One table of settings replaces a copied pipeline per family. Column lists are in file order, which
matters because a typed CSV read binds fields by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}

# Yellow taxi file columns, in file order.
YELLOW_COLUMNS = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"),
    ("trip_distance", "double"), ("RatecodeID", "int"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "int"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Green taxi file columns, in file order.
GREEN_COLUMNS = [
    ("VendorID", "int"), ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("RatecodeID", "int"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "int"), ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]

# For-hire vehicle file columns, in file order.
FHV_COLUMNS = [
    ("dispatching_base_num", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("SR_Flag", "string"),
]

# High-volume for-hire file columns, in file order.
FHVHV_COLUMNS = [
    ("hvfhs_license_num", "string"), ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("SR_Flag", "string"),
]

# Zone lookup seed columns, in file order.
ZONE_COLUMNS = [
    ("LocationID", "bigint"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string"),
]


@dataclass(frozen=True)
class Family:
    """Settings of one trip family."""

    name: str
    columns: tuple
    pickup: str
    dropoff: str
    #: Timestamp column whose date partitions the warehouse table.
    partition_ts: str
    #: Column the warehouse table is clustered by within each day.
    cluster_key: str
    #: Name of the table the family's trips are delivered in.
    table: str

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        return struct_of(self.columns)

    def header(self) -> str:
        return ",".join(self.names)


def struct_of(columns) -> T.StructType:
    """A nullable ``StructType`` from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


FAMILIES = {
    "yellow": Family("yellow", tuple(YELLOW_COLUMNS), "tpep_pickup_datetime",
                     "tpep_dropoff_datetime", "tpep_pickup_datetime", "VendorID", "yellow_trips"),
    "green": Family("green", tuple(GREEN_COLUMNS), "lpep_pickup_datetime",
                    "lpep_dropoff_datetime", "lpep_pickup_datetime", "VendorID", "green_trips"),
    "fhv": Family("fhv", tuple(FHV_COLUMNS), "pickup_datetime", "dropoff_datetime",
                  "dropoff_datetime", "dispatching_base_num", "fhv_trips"),
    "fhvhv": Family("fhvhv", tuple(FHVHV_COLUMNS), "pickup_datetime", "dropoff_datetime",
                    "pickup_datetime", "dispatching_base_num", "fhvhv_trips"),
}


def family(name: str) -> Family:
    try:
        return FAMILIES[name]
    except KeyError:
        raise ValueError(f"unknown trip family {name!r}; expected one of {sorted(FAMILIES)}") from None
