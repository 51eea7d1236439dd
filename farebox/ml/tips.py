"""Predicting the tip of a taxi trip.

Feature preparation and the regression form one MLlib ``Pipeline``, saved and loaded as a single
``PipelineModel``, so scoring always applies exactly the preparation the model was trained with.
Fitting is a distributed aggregation of the feature statistics; no rows are collected.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import columns as C

LABEL = "tip_amount"



def numeric_features() -> dict[str, Column]:
    """Derived numeric features: name and expression over the yellow trip columns.

    Distances and durations are clipped so odometer and clock faults cannot dominate a linear fit;
    ``card_fare`` lets the fit give card payments, whose tips are recorded, their own slope.
    """
    return {
        "trip_distance_clipped": F.least(F.greatest(F.col("trip_distance"), F.lit(0.0)),
                                         F.lit(100.0)),
        "fare_amount": F.col("fare_amount"),
        "extra": F.col("extra"),
        "tolls_amount": F.col("tolls_amount"),
        "trip_minutes_clipped": F.least(F.greatest(
            C.trip_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60.0, F.lit(0.0)),
            F.lit(240.0)),
        "card_fare": F.when(F.col("payment_type") == 1, F.col("fare_amount")).otherwise(
            F.when(F.col("payment_type").isNotNull(), F.lit(0.0))),
    }

#: Categorical features, one-hot encoded.
CATEGORICAL_FEATURES = ("payment_type", "RatecodeID", "VendorID", "store_and_fwd_flag")


def feature_columns(df: DataFrame, numeric=None, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Add the derived numeric feature columns and categorical columns as text."""
    numeric = numeric_features() if numeric is None else numeric
    out = df
    for name, expr in numeric.items():
        out = out.withColumn(f"f_{name}", expr.cast("double"))
    for name in categorical:
        out = out.withColumn(f"c_{name}", F.col(name).cast("string"))
    return out


def complete_features(numeric=None, categorical=CATEGORICAL_FEATURES) -> Column:
    """True when no feature of the row is NULL."""
    numeric = numeric_features() if numeric is None else numeric
    cond = F.lit(True)
    for name in numeric:
        cond = cond & F.col(f"f_{name}").isNotNull()
    for name in categorical:
        cond = cond & F.col(f"c_{name}").isNotNull()
    return cond


def feature_stages(numeric=None, categorical=CATEGORICAL_FEATURES, output: str = "features") -> list:
    """Pipeline stages: index and one-hot encode categories, standardise numbers, assemble."""
    numeric = numeric_features() if numeric is None else numeric
    cats = list(categorical)
    indexer = StringIndexer(inputCols=[f"c_{c}" for c in cats], outputCols=[f"i_{c}" for c in cats],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in cats], outputCols=[f"o_{c}" for c in cats],
                            handleInvalid="keep")
    numbers = VectorAssembler(inputCols=[f"f_{n}" for n in numeric], outputCol="numeric_raw",
                              handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True,
                            withStd=True)
    assembler = VectorAssembler(inputCols=["numeric_scaled"] + [f"o_{c}" for c in cats],
                                outputCol=output, handleInvalid="keep")
    return [indexer, encoder, numbers, scaler, assembler]


def prepare_features(df: DataFrame, numeric=None, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Trips with their model features: standardised numbers and one-hot categories, as an array.

    Rows with a NULL feature are left out. The preparation is fitted on the rows given.
    """
    rows = feature_columns(df, numeric, categorical).filter(complete_features(numeric, categorical))
    model = Pipeline(stages=feature_stages(numeric, categorical)).fit(rows)
    prepared = model.transform(rows)
    return prepared.select(*df.columns, vector_to_array("features").alias("features"))


def split_by_pickup(df: DataFrame, cutoff: dt.datetime, ts: str = "tpep_pickup_datetime"):
    """Training rows picked up before ``cutoff`` and test rows from it on."""
    return (df.filter(F.col(ts) < C.ntz_literal(cutoff)),
            df.filter(F.col(ts) >= C.ntz_literal(cutoff)))


def train_tip_model(trips: DataFrame, model_path: str, cutoff=dt.datetime(2021, 1, 1),
                    reg_param: float = 0.0, eval_range=(0.0, 100.0)) -> dict:
    """Fit the tip regression on trips before ``cutoff``, save it, and measure it on later trips.

    Rows with a NULL label or feature are left out of both sets. The saved model holds the whole
    feature preparation. Quality is measured on test rows whose tip lies in ``eval_range``: RMSE, R²,
    and the RMSE of always predicting the training mean. Returns those figures and the row counts.
    """
    rows = feature_columns(trips).filter(complete_features() & F.col(LABEL).isNotNull())
    train, test = (part.select(LABEL, *[c for c in rows.columns if c.startswith(("f_", "c_"))])
                   for part in split_by_pickup(rows, cutoff))
    # Fitting reads the training rows once per stage; keep them rather than re-parse them.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                              regParam=reg_param, solver="normal")
        model = Pipeline(stages=feature_stages() + [lr]).fit(train)
        model.write().overwrite().save(model_path)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
    finally:
        train.unpersist()

    lo, hi = eval_range
    scored = model.transform(test)
    in_range = F.col(LABEL).between(lo, hi)
    err = F.col("prediction") - F.col(LABEL)
    base_err = F.lit(stats["mean"]) - F.col(LABEL)
    m = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.when(in_range, err * err)).alias("sse"),
        F.sum(F.when(in_range, base_err * base_err)).alias("sse_base"),
        F.count(F.when(in_range, 1)).alias("n_eval"),
        F.var_pop(F.when(in_range, F.col(LABEL))).alias("var_eval"),
    ).first()
    n_eval = m["n_eval"] or 0
    rmse = math.sqrt(m["sse"] / n_eval) if n_eval else None
    base = math.sqrt(m["sse_base"] / n_eval) if n_eval else None
    r2 = 1.0 - (m["sse"] / n_eval) / m["var_eval"] if n_eval and m["var_eval"] else None
    return {"n_train": int(stats["n"]), "n_test": int(m["n_test"]), "rmse": rmse, "r2": r2,
            "baseline_rmse": base, "model": model}


def score_tips(trips: DataFrame, model_path: str, output: str = "predicted_tip") -> DataFrame:
    """Trips with the saved model's tip prediction; NULL where a feature is NULL."""
    model = PipelineModel.load(model_path)
    return score_with(model, trips, output)


def score_with(model: PipelineModel, trips: DataFrame, output: str = "predicted_tip") -> DataFrame:
    """Trips with ``model``'s tip prediction; NULL where a feature is NULL."""
    prepared = feature_columns(trips)
    scored = model.transform(prepared)
    pred = F.when(complete_features() & ~F.isnan("prediction"), F.col("prediction"))
    return scored.select(*trips.columns, pred.alias(output))
