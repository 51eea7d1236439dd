"""Joins of trips to the zone dimension, and joins of two large tables.

The zone dimension is small and fixed in size, so it is broadcast once its size is checked: each trip
partition then looks up names locally, with no shuffle of the trip table and no exposure to the hot
pickup zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.settings import broadcast_if_small, fresh_work_dir

#: Rows of one key that a single task may join.
ROWS_PER_TASK = 2_000_000


def known_zones(zones: DataFrame, borough: str = "Borough") -> DataFrame:
    """Zones whose borough is not ``Unknown`` (exact text)."""
    return zones.filter(F.col(borough) != F.lit("Unknown"))


def _lookup(zones: DataFrame, fields: dict[str, str], key: str, alias: str) -> DataFrame:
    return zones.select(F.col(key).alias(alias), *[F.col(src).alias(dst) for dst, src in fields.items()])


def join_zones(trips: DataFrame, zones: DataFrame, how: str = "left",
               pickup: str = "PULocationID", dropoff: str = "DOLocationID",
               fields: dict[str, str] | None = None, key: str = "LocationID") -> DataFrame:
    """Add pickup and dropoff attributes of the zones matching the trip's two location ids.

    ``fields`` maps an output suffix to a zone column (default ``{"zone": "Zone"}``, giving
    ``pickup_zone`` and ``dropoff_zone``). ``how='left'`` keeps trips without a match (NULL
    attributes); ``how='inner'`` drops them.
    """
    fields = fields or {"zone": "Zone"}
    dim = broadcast_if_small(zones)
    pu = _lookup(dim, {f"pickup_{k}": v for k, v in fields.items()}, key, "__pu_key")
    do = _lookup(dim, {f"dropoff_{k}": v for k, v in fields.items()}, key, "__do_key")
    out = trips.join(pu, F.col(pickup) == F.col("__pu_key"), how)
    out = out.join(do, F.col(dropoff) == F.col("__do_key"), how)
    return out.drop("__pu_key", "__do_key")


def join_zones_left(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Pickup and dropoff zone names; trips whose ids match no zone get NULL."""
    return join_zones(trips, zones, "left", **kw)


def join_zones_inner(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Pickup and dropoff zone names; trips whose ids do not both match are dropped."""
    return join_zones(trips, zones, "inner", **kw)


def join_known_zones(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Trips whose two locations are both known zones (borough not ``Unknown``), with their names."""
    return join_zones(trips, known_zones(zones), "inner", **kw)


def heavy_keys(df: DataFrame, on: list[str], rows_per_task: int) -> DataFrame:
    """``on`` and ``__parts`` of the keys with more than ``rows_per_task`` rows: the tasks that they need.

    Rows are counted per key before the shuffle, and no more keys than the table has full tasks come out.
    """
    return (df.groupBy(*on).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > rows_per_task)
            .select(*on, F.ceil(F.col("n") / rows_per_task).cast("long").alias("__parts")))


def join_spread(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join two large tables on columns ``on`` although a few keys hold much of ``left``.

    Both sides are shuffled by key. The rows of a key with more than ``rows_per_task`` rows in ``left`` are dealt to as
    many parts as it needs, and the rows of that key in ``right`` go to each of them. So the heaviest key takes
    many tasks, and all other rows are moved once. ``right`` may have few rows per heavy key, as lookups and
    aggregates do. ``how`` is inner, left, left_semi or left_anti. A NULL key matches nothing.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot spread a join of type {how!r}")
    spark = left.sparkSession
    path = fresh_work_dir(spark, "heavy_keys")
    counted = heavy_keys(left, on, rows_per_task)
    counted.write.parquet(path)
    heavy = broadcast_if_small(spark.read.schema(counted.schema).parquet(path))
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in on])
    # Rows without a key match nothing and may go anywhere.
    parts = F.when(missing, F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))).otherwise(
        F.coalesce("__parts", F.lit(1)))
    dealt = (left.join(heavy, on, "left")
             .withColumn("__part", F.pmod(F.monotonically_increasing_id(), parts)).drop("__parts"))
    copied = (right.join(heavy, on, "left")
              .withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__parts", F.lit(1)) - 1)))
              .drop("__parts"))
    return dealt.join(copied.hint("merge"), [*on, "__part"], how).drop("__part")
