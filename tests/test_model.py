"""The growth model fits on a time-based hold-out and scores every customer once."""

from __future__ import annotations

import math

from panelbrew.operators.model import TARGET, model_frame
from panelbrew.plans.model import growth_potential_model, run_sql


def test_growth_model_scores_every_customer_once(spark, sf001):
    scores = growth_potential_model(spark, sf001)
    rows = scores.collect()
    ids = [r.id_cliente for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(1 <= r.potential_decile <= 10 for r in rows)
    assert math.isfinite(rows[0].holdout_rmse) and rows[0].n_train > 0
    # on held-out later months the model must beat forecasting no change
    assert rows[0].holdout_rmse < rows[0].holdout_rmse_no_change


def test_run_sql_sees_the_staging_tables(spark, sf001):
    out = run_sql(spark, sf001, "SELECT COUNT(*) AS n FROM venta_historica v JOIN datos_macro m USING (id_periodo)")
    assert out.first().n > 0


def test_only_real_months_are_scored(spark, sf001):
    months = {r[0] for r in growth_potential_model(spark, sf001).select("id_periodo").distinct().collect()}
    assert all(1 <= m % 100 <= 12 and m < 202700 for m in months)


def test_training_targets_end_before_the_hold_out(spark):
    rows = [(1, 202300 + m, 1.0, 2.0) for m in range(1, 13)]
    frame = model_frame(spark.createDataFrame(rows, f"id_cliente long, id_periodo int, volumen double, {TARGET} double"),
                        ["volumen"])
    assert {r.id_periodo: r.target_month for r in frame.collect()} == {
        202300 + m: 202306 + m if m <= 6 else None for m in range(1, 13)}
