"""Revenue and demand reports over the unified and fact trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.functions import columns as C
from farebox.operators.aggregates import count_by, with_share
from farebox.operators.setops import union_services
from farebox.settings import broadcast_if_small

# Money columns of the monthly revenue report: output suffix and source column.
REVENUE_MONEY = [
    ("fare", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]


def unified_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow trips on their shared columns, in green's order, with ``service_type``."""
    return union_services({"green": green, "yellow": yellow})


def monthly_revenue(unified: DataFrame) -> DataFrame:
    """Revenue per pickup zone, calendar month of the pickup, and service.

    Money is summed as exact cents; the means are exact sums over non-NULL counts. One aggregation:
    each task combines its rows per group before the single shuffle.
    """
    aggs = [C.exact_sum(src).alias(f"revenue_monthly_{name}") for name, src in REVENUE_MONEY]
    aggs += [
        C.exact_mean("passenger_count", 0).alias("avg_monthly_passenger_count"),
        C.exact_mean("trip_distance", scale=6).alias("avg_monthly_trip_distance"),
    ]
    return (unified
            .groupBy(F.col("PULocationID").alias("revenue_zone"),
                     C.month_start("pickup_datetime").alias("revenue_month"),
                     F.col("service_type"))
            .agg(*aggs))


def monthly_revenue_by_zone_name(report: DataFrame, zones: DataFrame) -> DataFrame:
    """The monthly revenue report with the pickup zone's borough and name (NULL without a match)."""
    dim = broadcast_if_small(zones.select(F.col("LocationID").alias("__zone_id"),
                                          F.col("Borough").alias("revenue_borough"),
                                          F.col("Zone").alias("revenue_zone_name")))
    return (report.join(dim, F.col("revenue_zone") == F.col("__zone_id"), "left")
            .drop("__zone_id"))


def trips_per_service(unified: DataFrame) -> DataFrame:
    """Trips per service."""
    return count_by(unified, "service_type")


def service_share(fact: DataFrame, years=None, ts: str = "pickup_datetime") -> DataFrame:
    """Trips and percentage share per service, optionally for chosen pickup years."""
    if years is not None:
        fact = fact.filter(C.year_range(ts, [years] if isinstance(years, int) else years))
    return with_share(count_by(fact, "service_type"))


def trips_by_day(fact: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per pickup date and service: the data behind a trips-per-day chart."""
    return count_by(fact, C.date_of(ts).alias("pickup_date"), "service_type")


def trips_by_month(fact: DataFrame, year: int, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per pickup month number within one year, busiest first (ties by month)."""
    counts = count_by(fact.filter(C.year_range(ts, [year])), F.month(ts).alias("month"))
    return counts.orderBy(F.desc("trips"), F.asc("month"))


def payment_type_summary(staged: DataFrame) -> DataFrame:
    """Trips, tips and totals per service and payment description (NULL description is a group)."""
    return (staged.groupBy("service_type", "payment_type_description")
            .agg(F.count(F.lit(1)).alias("trips"),
                 C.exact_sum("tip_amount").alias("tip_amount"),
                 C.exact_sum("total_amount").alias("total_amount")))


def rows_outside_file_month(frames: list[DataFrame], ts: str = "pickup_datetime") -> DataFrame:
    """Per monthly source file: its period, its rows, and rows whose pickup is outside that month.

    Each frame needs ``source_file`` and a pickup timestamp named ``ts``. Late and stray rows show up
    here before they can land in the wrong monthly partition.
    """
    stacked = None
    for df in frames:
        part = df.select("source_file", F.col(ts).alias("__pickup"))
        stacked = part if stacked is None else stacked.unionByName(part)
    period = C.source_period("source_file")
    inside = C.year_month_text("__pickup") == period
    return (stacked.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("outside"))
            .select("source_file", C.source_period("source_file").alias("period"), "rows", "outside"))


def trip_quality_by_file(trips: DataFrame, pickup: str, dropoff: str,
                         distance: str | None = "trip_distance", vendor: str | None = "VendorID",
                         odometer_fault_miles: float = 20_000.0) -> DataFrame:
    """Per monthly source file: rows, and how many are repeated, reversed, empty or faulty.

    ``repeated_rows`` counts rows beyond the first copy of an exactly repeated row. Repeats are found
    by grouping on the whole row: partial aggregation makes a hot file or row cost one row per task,
    and no row is ever compared with another by pairs. Distance and vendor checks apply when the
    family has those columns.
    """
    cols = trips.columns
    copies = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    zero = F.lit(0)
    checks = [
        F.sum("__copies").alias("rows"),
        F.sum(F.col("__copies") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col(dropoff) < F.col(pickup), F.col("__copies")).otherwise(zero))
        .alias("dropoff_before_pickup"),
        F.sum(F.when(F.col(dropoff).isNull(), F.col("__copies")).otherwise(zero))
        .alias("missing_dropoff"),
    ]
    if distance:
        checks += [
            F.sum(F.when(F.col(distance) == 0, F.col("__copies")).otherwise(zero))
            .alias("zero_distance"),
            F.sum(F.when(F.col(distance) > odometer_fault_miles, F.col("__copies")).otherwise(zero))
            .alias("odometer_faults"),
        ]
    else:
        checks += [F.lit(None).cast("bigint").alias("zero_distance"),
                   F.lit(None).cast("bigint").alias("odometer_faults")]
    if vendor:
        checks.append(F.sum(F.when(F.col(vendor).isNull(), F.col("__copies")).otherwise(zero))
                      .alias("missing_vendor"))
    else:
        checks.append(F.lit(None).cast("bigint").alias("missing_vendor"))
    out = copies.groupBy("source_file").agg(*checks)
    return out.select("source_file", *[F.col(c).cast("bigint").alias(c) for c in out.columns[1:]])


def monthly_trips_by_family(frames: dict[str, DataFrame]) -> DataFrame:
    """Trips per family and pickup month (first day), the demand trend of every service."""
    stacked = None
    for name, (df, ts) in frames.items():
        part = df.select(F.lit(name).alias("family"),
                         F.trunc(F.to_date(ts), "month").alias("pickup_month"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return count_by(stacked, "family", "pickup_month")


def hourly_demand(fact: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per service and pickup hour of day (0-23) in the trip fact, with each hour's share."""
    counts = count_by(fact, "service_type", F.hour(ts).alias("pickup_hour"))
    total = F.sum("trips").over(Window.partitionBy("service_type"))
    return counts.withColumn("share_pct", F.col("trips") * F.lit(100.0) / total)
