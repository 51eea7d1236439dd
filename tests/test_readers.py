"""Spark CSV readers, seeds, schema reconciliation, SQL over views and user-defined functions."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import apply_scalar_udf, register_sql_function
from farebox.functions import columns as C
from farebox.operators.sql import sql_over_views
from farebox.schemas import  struct_of
from farebox.sources.tables import read_family, read_parquet_mixed, read_zones
from tests.conftest import rows_of_spark


@pytest.fixture(scope="module")
def zone_csv(spark, root):
    folder = tempfile.mkdtemp(prefix="zones-csv-", dir="/tmp") + "/z"
    read_zones(spark, root).coalesce(1).write.option("header", True).option("quoteAll", True) \
        .csv(folder)
    return folder


def test_parquet_files_with_disagreeing_types_are_reconciled(spark):
    base = tempfile.mkdtemp(prefix="drift-", dir="/tmp")
    a, b = f"{base}/m1", f"{base}/m2"
    spark.createDataFrame([(1, 2)], "VendorID int, ehail_fee bigint").write.parquet(a)
    spark.createDataFrame([(2, 1.5), (3, None)], "VendorID int, ehail_fee double").write.parquet(b)
    with pytest.raises(Exception):
        spark.read.option("mergeSchema", True).parquet(a, b).collect()
    schema = struct_of([("VendorID", "int"), ("ehail_fee", "double")])
    both = read_parquet_mixed(spark, base, schema)
    assert sorted(rows_of_spark(both), key=repr) == sorted([(1, 2.0), (2, 1.5), (3, None)], key=repr)
    dropped = read_parquet_mixed(spark, base, schema, drop=("ehail_fee",))
    assert dropped.columns == ["VendorID"] and dropped.count() == 3


def test_mixed_parquet_files_lose_no_value(spark, tmp_path):
    schema = struct_of([("n", "int"), ("x", "double"), ("s", "string")])
    assert read_parquet_mixed(spark, str(tmp_path), schema).count() == 0
    for name, rows, kinds in (("a b/1", [(7, 2**53, "t")], "n bigint, x bigint, s string"), ("2", [(8.0,)], "n double")):
        spark.createDataFrame(rows, kinds).write.parquet(str(tmp_path / name))
    table = read_parquet_mixed(spark, str(tmp_path), schema)
    assert table.schema == schema
    assert sorted(rows_of_spark(table)) == [(7, float(f"{2**53:.9g}"), "t"), (8, None, None)]
    spark.createDataFrame([(8.5,)], "n double").write.parquet(str(tmp_path / "3"))
    with pytest.raises(Exception, match="no whole number"):
        read_parquet_mixed(spark, str(tmp_path), schema).collect()


def test_sql_over_named_frames(spark):
    counts = sql_over_views(spark, "SELECT service, COUNT(*) AS n FROM s GROUP BY service",
                            s=spark.createDataFrame([("a",), ("a",), ("b",)], "service string"))
    assert sorted(rows_of_spark(counts)) == [("a", 2), ("b", 1)]


def test_python_udf_agrees_with_the_built_in_base_id(spark, root):
    def encode(base):
        # The same encoding rule, written as plain Python for comparison.
        if base is None:
            return None
        rest = base.strip()[1:].strip()
        if not rest.lstrip("+-").isdigit():
            return None
        n = int(rest)
        return ("s/" if n % 7 == 0 else "e/") + format(n, "03x")

    fhv = read_family(spark, root, "fhv")
    out = apply_scalar_udf(fhv, encode, "dispatching_base_num", T.StringType(), "py_id")
    out = out.withColumn("jvm_id", C.base_id("dispatching_base_num"))
    assert out.filter(~F.col("py_id").eqNullSafe(F.col("jvm_id"))).count() == 0


def test_sql_function_maps_payment_codes(spark):
    register_sql_function(
        spark, "payment_text", "code INT", "STRING",
        "CASE code WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
        "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END")
    got = spark.sql("SELECT payment_text(c) FROM VALUES (1), (6), (7), (NULL) AS t(c)").collect()
    assert [r[0] for r in got] == ["Credit card", "Voided trip", None, None]
    with pytest.raises(ValueError):
        register_sql_function(spark, "bad name", "x INT", "INT", "x")


def test_views_and_tables_publish_the_same_rows(spark, root):
    from farebox.plans import models
    dim = models.dim_zones(read_zones(spark, root))
    view = models.materialize(spark, dim, "dim_zones_view_test", "view")
    table = models.materialize(spark, dim, "dim_zones_table_test", "table",
                               tempfile.mkdtemp(prefix="dim-", dir="/tmp") + "/t")
    assert sorted(rows_of_spark(view)) == sorted(rows_of_spark(table))
