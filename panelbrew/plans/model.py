"""Growth-potential scoring job and the ad-hoc SQL job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.periods import month_index, timestamp_month_index, valid_period
from panelbrew.operators.backtest import backtest_errors, backtest_predictions
from panelbrew.operators.enrich import enrich
from panelbrew.operators.features import customer_features, deal_out_customers, monthly_volume
from panelbrew.operators.model import (
    MACRO_FEATURES,
    SERIES_FEATURES,
    TARGET,
    fit_growth_model,
    model_frame,
    score_customers,
)
from panelbrew.plans.customers import known_month
from panelbrew.plans.features import feature_table
from panelbrew.session import output_dir
from panelbrew.sources.schemas import BEER
from panelbrew.sources.sinks import write_and_read
from panelbrew.sources.tables import load_staging, run_query, sales_extract

# Default analyst statement: monthly volume and lines per category and mix.
DEFAULT_SQL = """
SELECT id_categoria, id_periodo, tipo_mix, COUNT(*) AS n_rows, SUM(liq_um) AS liq_um
FROM venta_historica
GROUP BY id_categoria, id_periodo, tipo_mix
"""


def run_sql(spark: SparkSession, base_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run an analyst SQL statement over the four staging tables, visible under their names."""
    return run_query(spark, load_staging(spark, base_dir).as_dict(), sql)


def growth_potential_model(spark: SparkSession, base_dir: str, holdout_months: int = 12) -> DataFrame:
    """Fit the growth model on the beer feature table and score every customer.

    The last ``holdout_months`` labelled months are held out; the hold-out RMSE and the
    no-change baseline are attached to every scored row. ``potential_decile`` 1 marks the
    tenth of customers with the highest predicted growth; the decile edges come from a
    quantile sketch, so no global sort of all customers is needed. Codes that are no month,
    or lie after the last load, are neither learned from nor scored.
    """
    cols = SERIES_FEATURES + MACRO_FEATURES
    sales = load_staging(spark, base_dir).venta_historica
    loaded = sales.agg(timestamp_month_index(F.max("fecha_carga"))).first()[0]
    month = F.col("id_periodo")
    features = feature_table(spark, base_dir, BEER).where(valid_period(month) & (month_index(month) <= loaded))
    frame = write_and_read(spark, model_frame(features, cols), output_dir(spark, "growth_model_frame"))
    last = frame.where(F.col("volumen_sem_dif6_fut").isNotNull()).agg(F.max("id_periodo")).first()[0]
    if last is None:
        raise ValueError("no customer-month has a known growth target to learn from")
    year, month = divmod(last, 100)
    index = year * 12 + month - holdout_months
    holdout_from = (index - 1) // 12 * 100 + (index - 1) % 12 + 1
    model, metrics = fit_growth_model(frame, cols, holdout_from)
    scores = score_customers(model, frame)
    edges = scores.approxQuantile("predicted_growth", [i / 10 for i in range(9, 0, -1)], 0.001)
    decile = F.lit(10)
    for i, edge in reversed(list(enumerate(edges, start=1))):
        decile = F.when(F.col("predicted_growth") >= edge, F.lit(i)).otherwise(decile)
    return scores.select("*", decile.cast("int").alias("potential_decile"),
                         F.lit(metrics["rmse"]).alias("holdout_rmse"),
                         F.lit(metrics["rmse_no_change"]).alias("holdout_rmse_no_change"),
                         F.lit(metrics["n_train"]).cast("bigint").alias("n_train"))


DISTRICT_FEATURES = ["indice_gse", "n_habitantes", "n_ptos_interes"]


def backtest_inputs(spark: SparkSession, base_dir: str, sales: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Beer customer-months with the growth target, and the names of inputs that look at no later month.

    ``sales`` replaces the sales table. ``licensed`` says whether the customer's licence status is known.
    """
    tables = load_staging(spark, base_dir)
    lines = tables.venta_historica if sales is None else sales
    panel = deal_out_customers(monthly_volume(sales_extract(lines.where(known_month()), BEER)), lines.count())
    features = enrich(customer_features(panel),
                      tables.base_clientes, tables.info_distritos, tables.datos_macro)
    inputs = [*SERIES_FEATURES, "licensed", *DISTRICT_FEATURES, *MACRO_FEATURES]
    licensed = F.col("descr_flag_patente").isNotNull().cast("int")
    frame = model_frame(features.withColumn("licensed", licensed), inputs)
    return write_and_read(spark, frame, output_dir(spark, "backtest_frame")), inputs


def growth_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the growth model at every past June and December, against predicting no change."""
    frame, inputs = backtest_inputs(spark, base_dir)
    return backtest_errors(backtest_predictions(frame, inputs, TARGET))
