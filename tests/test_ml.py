"""Tip model: planted coefficients are recovered, and a reloaded model scores the same."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from farebox.functions.columns import ntz_literal
from farebox.ml import tips
from farebox.schemas import family
from farebox.sources.tables import read_family


def planted_trips(spark, n=4000, seed=7):
    """Made-up yellow trips whose card tips are 20% of the fare plus 0.5 per toll dollar."""
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2020, 6, 1)
    for i in range(n):
        pickup = start + dt.timedelta(hours=i * 3)
        fare = round(rng.uniform(3, 60), 2)
        tolls = rng.choice([0.0, 0.0, 6.12])
        payment = rng.choice([1, 1, 2])
        tip = round(0.2 * fare + 0.5 * tolls, 2) if payment == 1 else 0.0
        rows.append((1 + i % 2, pickup, pickup + dt.timedelta(minutes=10 + i % 30), 1,
                     round(fare / 3, 2), 1, "N", 1 + i % 50, 2 + i % 50, payment, fare, 0.5, 0.5,
                     tip, tolls, 0.3, fare + tip + tolls + 1.3, 2.5, "yellow_tripdata_x.csv"))
    schema = ", ".join(f"{n} {t}" for n, t in family("yellow").columns) + ", source_file string"
    return spark.createDataFrame(rows, schema)


def test_planted_tips_are_learned(spark):
    trips = planted_trips(spark)
    path = tempfile.mkdtemp(prefix="tipmodel-", dir="/tmp") + "/m"
    r = tips.train_tip_model(trips, path, cutoff=dt.datetime(2021, 6, 1))
    assert r["n_train"] + r["n_test"] == 4000
    assert r["rmse"] < 0.2 * r["baseline_rmse"]
    assert r["r2"] > 0.95


def test_reloaded_model_scores_the_same(spark, root):
    yellow = read_family(spark, root, "yellow")
    path = tempfile.mkdtemp(prefix="tipmodel-", dir="/tmp") + "/m"
    r = tips.train_tip_model(yellow, path)
    assert r["rmse"] < r["baseline_rmse"]
    later = yellow.filter(F.col("tpep_pickup_datetime") >= ntz_literal(dt.datetime(2021, 1, 1)))
    before = tips.score_with(r["model"], later).withColumnRenamed("predicted_tip", "a")
    after = tips.score_tips(later, path).withColumnRenamed("predicted_tip", "b")
    assert after.count() == later.count()
    pairs = before.select("a").collect(), after.select("b").collect()
    assert len(pairs[0]) == len(pairs[1])
    for x, y in zip(*pairs):
        if x[0] is None:
            assert y[0] is None
        else:
            assert y[0] == pytest.approx(x[0], rel=1e-9, abs=1e-12)
    nulls = after.filter(F.col("payment_type").isNull() & F.col("b").isNotNull()).count()
    assert nulls == 0


def test_scaled_feature_matches_sample_stddev(spark, root):
    yellow = read_family(spark, root, "yellow").filter(F.col("payment_type").isNotNull())
    feats = tips.feature_columns(yellow).filter(tips.complete_features())
    model = Pipeline(stages=tips.feature_stages()).fit(feats)
    scaler = model.stages[3]
    stats = feats.agg(F.stddev_samp("f_fare_amount").alias("sd"),
                      F.avg("f_fare_amount").alias("mean")).first()
    assert scaler.std[1] == pytest.approx(stats["sd"], rel=1e-9)
    assert scaler.mean[1] == pytest.approx(stats["mean"], rel=1e-9)


def test_one_feature_fit_matches_least_squares(spark, root):
    df = read_family(spark, root, "yellow").select(
        F.col("fare_amount").alias("x"), F.col("tip_amount").alias("y"))
    from pyspark.ml.feature import VectorAssembler
    fitted = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"),
                              LinearRegression(labelCol="y", solver="normal")]).fit(df)
    lr = fitted.stages[-1]
    ref = df.agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a")).first()
    assert lr.coefficients[0] == pytest.approx(ref["b"], rel=1e-6)
    assert lr.intercept == pytest.approx(ref["a"], rel=1e-6)


def test_prepared_features_have_one_width(spark, root):
    out = tips.prepare_features(read_family(spark, root, "yellow"))
    widths = {r[0] for r in out.select(F.size("features")).distinct().collect()}
    assert len(widths) == 1 and widths.pop() > len(tips.numeric_features())
