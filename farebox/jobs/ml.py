"""Jobs preparing tip features, training the tip model and scoring trips with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.ml import tips
from farebox.settings import fresh_work_dir
from farebox.sources.tables import read_family

_METRICS = T.StructType([
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("baseline_rmse", T.DoubleType()),
])


def prepare_tip_features(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with standardised numeric and one-hot categorical model features."""
    return tips.prepare_features(read_family(spark, root, "yellow"))


def train_tip_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train and save the tip model; one row of row counts and held-out quality figures."""
    model_path = model_path or fresh_work_dir(spark, "tip_model")
    r = tips.train_tip_model(read_family(spark, root, "yellow"), model_path)
    row = (r["n_train"], r["n_test"], r["rmse"], r["r2"], r["baseline_rmse"])
    return spark.createDataFrame([row], _METRICS)
