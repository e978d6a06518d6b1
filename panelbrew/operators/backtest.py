"""Backtest of a linear growth model: at each origin it knows only what was known then.

A least-squares model needs no more of its training rows than sums of products of their columns. These
are added up per month in which a row's target becomes known. The model of an origin then comes from the
running sum up to its month, so all origins together take one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbrew.functions.columns import finite_or_null

# Weight of the penalty that keeps coefficients of nearly equal columns small, per training row.
RIDGE = 1e-2


def products_by_month(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sum over each ``target_month`` of the outer products of ``(1, inputs, target)``.

    What reaches the driver depends on the number of months and inputs only.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            month = batch["target_month"].to_numpy()
            inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
            table = np.column_stack([np.ones(len(month)), inputs, batch["target"].to_numpy()])
            for m in np.unique(month).tolist():
                own = table[month == m]
                sums[m] = sums.get(m, 0) + own.T @ own
        for m, total in sums.items():
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([np.full(len(i), m, np.int32), i, j, total[i, j]], names=["month", "i", "j", "total"])

    sums = (rows.select("target_month", "inputs", "target").mapInArrow(add_up, "month int, i long, j long, total double")
            .groupBy("month", "i", "j").agg(F.sum("total").alias("total")).toPandas())
    out = {}
    for month, cells in sums.groupby("month"):
        total = np.zeros((cells["i"].max() + 1,) * 2)
        total[cells["i"], cells["j"]] = total[cells["j"], cells["i"]] = cells["total"]
        out[int(month)] = total
    return out


def solve(products: np.ndarray) -> np.ndarray:
    """Coefficients of the constant and the inputs, from summed products of training rows."""
    inner, target = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.diag(inner))
    scale[scale == 0] = 1  # a column that is always zero gets no weight
    penalty = RIDGE * np.eye(len(inner))
    penalty[0, 0] = 0
    return np.linalg.lstsq(inner / np.outer(scale, scale) + penalty, target / scale, rcond=None)[0] / scale


def origin_models(by_month: dict[int, np.ndarray], origins: list[int]) -> dict[int, tuple[int, np.ndarray]]:
    """Training rows and coefficients per origin, from the months up to it; origins without rows are left out."""
    models, total, months = {}, 0, sorted(by_month)
    for origin in sorted(origins):
        while months and months[0] <= origin:
            total = total + by_month[months.pop(0)]
        if not np.isscalar(total):
            models[origin] = (round(total[0, 0]), solve(total))
    return models


def backtest_predictions(frame: DataFrame, inputs: list[str], target: str) -> DataFrame:
    """``origin, id_cliente, n_train, prediction, target`` of all rows in origin months that have a target.

    ``frame`` has one row per customer and month, and in ``target_month`` when its target is known. Origins
    are the Junes and Decembers. Unknown inputs count as 0. ``frame`` is read twice and should be stored.
    """
    spark = frame.sparkSession
    values = F.array(*(F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(0.0)) for c in inputs))
    rows = frame.select("id_cliente", "id_periodo", "target_month", values.alias("inputs"),
                        finite_or_null(F.col(target)).alias("target")).where("target IS NOT NULL AND target_month IS NOT NULL")
    tested = rows.where((F.col("id_periodo") % 100).isin(6, 12))
    origins = [r.id_periodo for r in tested.select("id_periodo").distinct().collect()]  # two a year
    models = [(origin, n, weights.tolist()) for origin, (n, weights) in origin_models(products_by_month(rows), origins).items()]
    known = spark.createDataFrame(models, "origin int, n_train long, weights array<double>")
    products = F.zip_with(F.slice("weights", 2, len(inputs)), "inputs", lambda w, x: w * x)
    prediction = F.aggregate(products, F.element_at("weights", 1), lambda total, x: total + x)
    return tested.join(F.broadcast(known), F.col("id_periodo") == F.col("origin")).select(
        "origin", "id_cliente", "n_train", prediction.alias("prediction"), "target")


def backtest_errors(predictions: DataFrame) -> DataFrame:
    """Root mean squared errors per origin, of the model and of predicting no change."""
    def error(difference: Column) -> Column:
        return F.sqrt(F.avg(difference * difference))

    return predictions.groupBy("origin", "n_train").agg(
        F.count("*").alias("n_test"), error(F.col("target")).alias("rmse_no_change"),
        error(F.col("prediction") - F.col("target")).alias("rmse_model")).select(
        "origin", "n_train", "n_test", "rmse_no_change", "rmse_model")
