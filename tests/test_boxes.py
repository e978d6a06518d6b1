"""Box figures of whole columns, and exact sums that later rows are added to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_sum
from panelbrew.operators.incremental import refresh_through
from panelbrew.streaming.jobs import monthly_customer_volume_stream

INF = float("inf")


def test_infinite_volumes_reach_every_kind_of_sum(spark, tmp_path):
    early, late = datetime(2024, 1, 5), datetime(2024, 2, 5)
    rows = [(3, 1, 202401, 1.0, early), (3, 1, 202401, INF, early), (3, 1, 202401, 2.0, late), (3, 2, 202401, 0.1, early),
            (3, 2, 202401, 0.2, late), (3, 2, 202401, float("nan"), late)]
    sales = spark.createDataFrame(rows, "id_categoria int, id_cliente long, id_periodo int, liq_um double, fecha_carga timestamp")
    whole = {r.id_cliente: r.v for r in sales.groupBy("id_cliente").agg(exact_sum(F.col("liq_um")).alias("v")).collect()}
    stepwise = {r.id_cliente: r.volumen for r in refresh_through(spark, sales, str(tmp_path / "store"), [early, late]).collect()}
    running = {r.id_cliente: r.volumen_infinite for r in monthly_customer_volume_stream(sales).collect()}
    assert whole == stepwise == {1: INF, 2: 0.3}
    assert running == {1: INF, 2: None}
