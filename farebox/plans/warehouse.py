"""The trip warehouse: all tables rebuilt from the landed files in one run and published in one step.

Every run writes its tables beside those of earlier runs, each under ``<location>/<table>/version=<version>``. Only
when all are complete does it add its version to ``<location>/published``. The tables are views that show the last
published version, which each statement looks up anew. So all tables change at the same moment, readers
never see a half-finished refresh, and a run that fails leaves the tables as they were.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import models
from farebox.schemas import family as family_of
from farebox.settings import fresh_work_dir
from farebox.sinks import convert
from farebox.sources import landed

#: Families whose landed files the warehouse is built from; for-hire files differ in their headers.
FAMILIES = {"yellow": convert.parse_with_validity, "green": convert.parse_with_validity,
            "fhv": convert.parse_by_header_with_validity}
TABLES = ("dim_zones", "fact_trips", "fact_fhv_trips", "quarantined_lines")

_PREFIX = re.compile(r"^([A-Za-z_][A-Za-z0-9_]*)?$")


def convert_landed(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    """The data lines of each family's landed files below ``landing``, parsed once and saved.

    Each has the family's columns, ``file_name``, ``line_no`` and ``rejected``: the text of a line that does not
    convert, else NULL. A file that is not named ``.csv`` or ``.csv.gz`` fails the run.
    """
    text = landed.read_text_files(spark, landing, "{" + ",".join(map(landed.family_glob, FAMILIES)) + "}")
    convert.check_csv_inputs(text.inputFiles())
    lines = landed.number_lines(text, landing)
    name = F.regexp_extract("file_name", r"([^/]*)$", 1)
    out = {}
    for family, parse in FAMILIES.items():
        columns = family_of(family).columns
        rows = (parse(lines.filter(name.startswith(f"{family}_tripdata_")), columns)
                .select("file_name", "line_no", *[n for n, _ in columns], F.when(~F.col("__valid"), F.col("line")).alias("rejected")))
        path = fresh_work_dir(spark, f"converted_{family}")
        rows.write.parquet(path)
        out[family] = spark.read.schema(rows.schema).parquet(path)
    return out


def build_tables(converted: dict[str, DataFrame], zones: DataFrame) -> dict[str, DataFrame]:
    """The warehouse tables from converted lines and the zone lookup."""
    rejected = [rows.filter("rejected IS NOT NULL").select("file_name", "line_no", F.col("rejected").alias("line"))
                for rows in converted.values()]
    good = {family: rows.filter("rejected IS NULL") for family, rows in converted.items()}
    quarantined = rejected[0]
    for rows in rejected[1:]:
        quarantined = quarantined.unionByName(rows)
    return dict(zip(TABLES, (models.dim_zones(zones), models.fact_trips(good["green"], good["yellow"], zones),
                             models.fact_fhv_trips(good["fhv"], zones), quarantined), strict=True))


def publish(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> str:
    """Write all ``tables`` below ``location`` and then make them current together; returns their version.

    Earlier versions stay on storage, so queries that are still reading them finish.
    """
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, rows in tables.items():
        rows.write.parquet(f"{location}/{name}/version={version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{location}/published")
    return version


def open_warehouse(spark: SparkSession, location: str, prefix: str = "", tables=TABLES) -> None:
    """Register the published tables below ``location`` as ``<prefix><table>``.

    Registered once, they follow every later refresh.
    """
    if not _PREFIX.match(prefix):
        raise ValueError(f"invalid table name prefix {prefix!r}")
    path = location.rstrip("/").replace("`", "``")
    for name in tables:
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(f"{location}/{name}").drop("version").columns)
        spark.sql(f"""
CREATE OR REPLACE VIEW {prefix}{name} AS
SELECT {columns} FROM parquet.`{path}/{name}`
WHERE version = (SELECT max(version) FROM parquet.`{path}/published`)""")


def refresh_trip_warehouse(spark: SparkSession, landing: str, zones: DataFrame, location: str,
                           prefix: str = "") -> str:
    """Rebuild the zone dimension, both trip facts and the list of rejected lines from all landed files.

    A month that arrived in several upload folders is taken from each of them. Running it again over the same
    files publishes the same rows. Returns the published version.
    """
    version = publish(spark, build_tables(convert_landed(spark, landing), zones), location.rstrip("/"))
    open_warehouse(spark, location.rstrip("/"), prefix)
    return version
