"""Converting landed CSV files to typed Parquet, with bad lines put aside and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import family as family_of
from farebox.settings import fresh_work_dir
from farebox.sources import landed

#: File name endings the converter accepts.
CSV_SUFFIXES = (".csv", ".csv.gz")


def check_csv_inputs(files) -> None:
    """Fail on any input whose name does not end in ``.csv`` or ``.csv.gz``."""
    bad = [f for f in files if not f.lower().endswith(CSV_SUFFIXES)]
    if bad:
        raise ValueError(f"not a CSV input: {bad[:5]}{' ...' if len(bad) > 5 else ''}")


def parse_with_validity(lines: DataFrame, columns) -> DataFrame:
    """Typed data lines plus ``__valid``: right field count and every non-empty field parses."""
    columns = list(columns)
    text = landed.text_fields(lines, len(columns)).withColumn(
        "__width", F.size("__fields"))
    typed_cols = [landed.typed(F.col(f"__f{i}"), t).alias(n) for i, (n, t) in enumerate(columns)]
    typed = text.select("file_name", "line_no", "line", "__width",
                        *[F.col(f"__f{i}") for i in range(len(columns))], *typed_cols)
    valid = F.col("__width") == F.lit(len(columns))
    for i, (n, t) in enumerate(columns):
        if t != "string":
            valid = valid & (F.col(f"__f{i}").isNull() | F.col(n).isNotNull())
    return typed.select("file_name", "line_no", "line", *[n for n, _ in columns],
                        F.coalesce(valid, F.lit(False)).alias("__valid"))


def parse_by_header_with_validity(lines: DataFrame, columns) -> DataFrame:
    """Like ``parse_with_validity``, with each column bound to the header field of its name.

    The right field count is that of the file's own header, which may have other columns as well.
    """
    fields, header = landed.split_fields(), F.split("header", ",", -1)
    positions = [landed.header_position(header, n) for n, _ in columns]
    text = landed.data_lines(lines).select(
        "file_name", "line_no", "line", (F.size(fields) == F.size(header)).alias("__whole"),
        *[F.when(p > 0, landed.field(fields, p)).alias(f"__f{i}") for i, p in enumerate(positions)])
    typed = text.select("*", *[landed.typed(F.col(f"__f{i}"), t).alias(n) for i, (n, t) in enumerate(columns)])
    valid = F.col("__whole")
    for i, (n, _) in enumerate(columns):
        valid = valid & (F.col(f"__f{i}").isNull() | F.col(n).isNotNull())
    return typed.select("file_name", "line_no", "line", *[n for n, _ in columns], valid.alias("__valid"))


def convert_csv_to_parquet(spark: SparkSession, src: str, family: str, dest: str,
                           quarantine: str | None = None, mode: str = "errorifexists") -> str:
    """Convert a family's landed CSV files below ``src`` into typed Parquet at ``dest``.

    Rows keep the family's columns in file order plus ``source_file``, the landed file. A line with the
    wrong number of fields, or with a non-empty field that does not parse under its type, is not
    converted: it goes to ``quarantine`` (default ``<dest>_quarantine``) with its file name, line number
    and text. Any input not named ``.csv`` or ``.csv.gz`` fails the job before anything is written. An
    existing destination fails the job unless ``mode='overwrite'``. Returns the quarantine path.
    """
    fam = family_of(family)
    quarantine = quarantine or dest.rstrip("/") + "_quarantine"
    text = landed.read_text_files(spark, src, landed.family_glob(family))
    check_csv_inputs(text.inputFiles())
    rows = (parse_with_validity(landed.number_lines(text, src), fam.columns)
            .withColumn("line", F.when(~F.col("__valid"), F.col("line"))))
    # Saved once parsed: a filter on rows still to be parsed would parse the line again for every check in it.
    saved = fresh_work_dir(spark, "parsed_lines")
    rows.write.parquet(saved)
    parsed = spark.read.schema(rows.schema).parquet(saved)
    (parsed.filter("__valid")
        .select(*fam.names, F.col("file_name").alias("source_file"))
        .write.mode(mode).parquet(dest))
    (parsed.filter(~F.col("__valid"))
        .select("file_name", "line_no", "line")
        .write.mode(mode).parquet(quarantine))
    return quarantine


def reconcile_load_counts(lines: DataFrame, converted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per landed file: data lines, rows loaded, lines quarantined, and whether they balance.

    Three small grouped counts joined on the file name; the counts are partial aggregates per task, so a
    file with most of the rows costs no more than the rest.
    """
    data = lines.groupBy("file_name").agg(F.count_if(landed.is_data_line()).alias("data_lines"))
    loaded = (converted.groupBy(F.col("source_file").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("loaded")))
    rejected = quarantined.groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
    out = data.join(loaded, "file_name", "full").join(rejected, "file_name", "full")
    return out.select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        (F.coalesce("loaded", F.lit(0)) + F.coalesce("quarantined", F.lit(0))
         == F.coalesce("data_lines", F.lit(0))).alias("balanced"))
