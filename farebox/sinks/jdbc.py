"""Loading trips and lookups into a relational database over JDBC.

Each task opens its own connection and inserts its rows in batches, so loading runs in parallel with
bounded memory; ``connections`` caps how many tasks write at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.transforms import lowercase_columns
from farebox.sources import landed


def jdbc_create_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` with an empty table of the frame's schema."""
    df.limit(0).write.options(**(properties or {})).jdbc(url, table, mode="overwrite")


def jdbc_append(df: DataFrame, url: str, table: str, batch: int = 100_000,
                connections: int | None = None, properties: dict | None = None) -> None:
    """Append rows in insert batches of ``batch`` rows, over at most ``connections`` connections."""
    writer = df.write.options(**(properties or {})).option("batchsize", int(batch))
    if connections:
        writer = writer.option("numPartitions", int(connections))
    writer.jdbc(url, table, mode="append")


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a table, its definition and its rows, with the frame."""
    df.write.options(**(properties or {})).jdbc(url, table, mode="overwrite")


def load_month_to_database(spark: SparkSession, url: str, trips_table: str, landed_file: str,
                           zones: DataFrame, zones_table: str, root: str | None = None,
                           batch: int = 100_000, properties: dict | None = None) -> None:
    """Load one landed yellow file and the zone lookup into database tables.

    The zones table is replaced (column names lower-cased). The trips table is first replaced by an
    empty table of the trip schema, then every data line of the file is appended, parsed as the
    family's declared schema, in batches of ``batch`` rows, with lower-cased column names.
    """
    jdbc_replace(lowercase_columns(zones), url, zones_table, properties)
    lines = landed.number_lines(landed.read_text_files(spark, landed_file), root or landed_file)
    trips = lowercase_columns(landed.as_typed(lines, landed.family_of("yellow").columns)
                              .drop("file_name", "line_no"))
    jdbc_create_table(trips, url, trips_table, properties)
    jdbc_append(trips, url, trips_table, batch, properties=properties)
