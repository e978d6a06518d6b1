"""The backtest's running sums against separate fits, and its blindness to later sales."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelbrew.operators.backtest import backtest_errors, backtest_predictions, solve
from panelbrew.operators.model import TARGET
from panelbrew.plans.model import backtest_inputs, growth_forecast_backtest
from panelbrew.sources.tables import read_staging_table


def test_models_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    months = [y * 100 + m for y in (2021, 2022) for m in range(1, 13)]
    rows = []
    for customer in range(40):
        for k, month in enumerate(months[:-6]):
            a, b = rng.normal(size=2).tolist()
            target = None if rng.random() < 0.1 else 3 * a - b + 5 + 0.1 * rng.normal()
            rows.append((customer, month, months[k + 6], a, None if k % 7 == 0 else b, target))
    frame = spark.createDataFrame(rows, f"id_cliente long, id_periodo int, target_month int, a double, b double, {TARGET} double")
    found = backtest_predictions(frame, ["a", "b"], TARGET).collect()
    assert {r.origin for r in found} == {202112, 202206}  # nothing is known by June 2021, December 2022 has no target
    table = [(c, m, t, np.array([1.0, a, b or 0.0]), y) for c, m, t, a, b, y in rows if y is not None]
    for origin in (202112, 202206):
        known = [(x, y) for _, _, t, x, y in table if t <= origin]
        full = np.array([[*x, y] for x, y in known])
        weights = solve(full.T @ full)
        assert weights == pytest.approx(np.linalg.lstsq(full[:, :-1], full[:, -1], rcond=None)[0], abs=0.1)
        expected = {c: (len(known), float(x @ weights)) for c, m, _, x, _ in table if m == origin}
        assert {r.id_cliente: (r.n_train, pytest.approx(r.prediction)) for r in found if r.origin == origin} == expected
    assert all(r.rmse_model < 0.3 < r.rmse_no_change for r in backtest_errors(backtest_predictions(frame, ["a", "b"], TARGET)).collect())
    assert backtest_predictions(frame.limit(0), ["a", "b"], TARGET).count() == 0


def test_later_sales_change_no_earlier_prediction(spark, sf0001):
    sales = read_staging_table(spark, sf0001, "venta_historica")
    later = F.when(F.col("id_periodo") > 202206, F.col("liq_um") * 7 + 100).otherwise(F.col("liq_um"))

    def predictions(rows):
        found = backtest_predictions(*backtest_inputs(spark, sf0001, rows), TARGET).where("origin <= 202206")
        return {(r.origin, r.id_cliente): r.prediction for r in found.collect()}

    before = predictions(sales)
    assert len(before) > 50 and predictions(sales.withColumn("liq_um", later)) == pytest.approx(before)


def test_backtest_of_the_sales_tables(spark, sf001):
    found = growth_forecast_backtest(spark, sf001).orderBy("origin").collect()
    assert [r.origin for r in found] == sorted({r.origin for r in found}) and len(found) >= 8
    assert all(r.n_train < s.n_train for r, s in zip(found, found[1:]))
    assert all(0 < r.rmse_model < 10 * r.rmse_no_change for r in found)
