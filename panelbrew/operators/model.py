"""Growth-potential model: learn the six-row volume growth from the customer features.

A linear model (Spark ML, distributed training) is fitted on customer-months whose
growth target is known and that lie before a hold-out period; the later months measure
accuracy against the naive "no change" forecast. Every customer is then scored on its
latest month, and customers are ranked by predicted growth.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbrew.functions.columns import finite_or_null

TARGET = "volumen_sem_dif6_fut"
# Panel rows between a month and the one its target looks ahead to.
HORIZON = 6

# Time-series inputs known at the scored month (no future rows are read).
SERIES_FEATURES = [
    "volumen", "volumen_sem", "volumen_sem_ar1", "volumen_sem_ar2", "volumen_dif1", "volumen_dif1_dif12",
    "volumen_sem_dif6", "ar_mes1", "ar_mes2", "ar_mes3", "ar1", "ar2", "ar3", "compra", "F_12m",
]
MACRO_FEATURES = ["uf", "dolar", "ipc", "imacec", "tpm", "tasa_desempleo"]


def model_frame(features: DataFrame, cols: list[str]) -> DataFrame:
    """One row per customer-month with finite-or-null double inputs.

    Repeated dimension rows of the enriched table are collapsed by averaging their
    measures, so a customer-month weighs once. ``target_month`` is the month whose volume
    completes the target.
    """
    after = Window.partitionBy("id_cliente").orderBy("id_periodo")
    aggs = [F.avg(finite_or_null(F.col(c).cast("double"))).alias(c) for c in cols]
    return features.groupBy("id_cliente", "id_periodo").agg(*aggs, F.max(TARGET).alias(TARGET)) \
        .withColumn("target_month", F.lead("id_periodo", HORIZON).over(after))


def fit_growth_model(frame: DataFrame, cols: list[str], holdout_from: int, reg: float = 0.1):
    """Fit on rows whose target is known before ``holdout_from``; returns (model, metrics as dict).

    The rows between those and the hold-out are left out: their targets hold volumes of
    held-out months.
    """
    imputed = [f"{c}_i" for c in cols]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LinearRegression(featuresCol="_x", labelCol=TARGET, predictionCol="prediction",
                         regParam=reg, elasticNetParam=0.5, maxIter=50),
    ])
    labelled = frame.where(F.col(TARGET).isNotNull())
    train = labelled.where(F.col("target_month") < holdout_from)
    test = labelled.where(F.col("id_periodo") >= holdout_from)
    model = pipeline.fit(train)
    scored = model.transform(test)
    err = F.col("prediction") - F.col(TARGET)
    metrics = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(F.col(TARGET) * F.col(TARGET))).alias("rmse_no_change"),
    ).first().asDict()
    metrics["n_train"] = train.count()
    return model, metrics


def score_customers(model, frame: DataFrame) -> DataFrame:
    """Predicted growth on each customer's latest month, ranked (1 = highest potential)."""
    w = Window.partitionBy("id_cliente").orderBy(F.desc("id_periodo"))
    latest = frame.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    scored = model.transform(latest)
    return scored.select("id_cliente", "id_periodo", "volumen_sem", F.col("prediction").alias("predicted_growth"))
