"""Validation of sales rows on ingest: the first failed rule names a row's reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_sum
from panelbrew.functions.periods import month_index, timestamp_month_index, valid_period

# Rules in the order they are checked; the first failure is the row's reason.
RULES = ("null_category", "null_customer", "bad_period", "future_period", "missing_volume")


def rejection_reason(period: str = "id_periodo", loaded: str = "fecha_carga") -> Column:
    """Reason a sales row fails validation, or null when it passes.

    null_category, null_customer, bad_period (not yyyyMM with month 1..12),
    future_period (the month is after the UTC month of the load), missing_volume
    (null or NaN). Negative volumes are valid returns.
    """
    code = F.col(period)
    return (F.when(F.col("id_categoria").isNull(), F.lit("null_category"))
             .when(F.col("id_cliente").isNull(), F.lit("null_customer"))
             .when(~valid_period(code), F.lit("bad_period"))
             .when(month_index(code) > timestamp_month_index(F.col(loaded)), F.lit("future_period"))
             .when(F.col("liq_um").isNull() | F.isnan("liq_um"), F.lit("missing_volume")))


def with_reason(sales: DataFrame) -> DataFrame:
    return sales.withColumn("reason", rejection_reason())


def quarantine(sales: DataFrame) -> DataFrame:
    """Every failing row, repeats kept, with its reason."""
    return with_reason(sales).where(F.col("reason").isNotNull())


def validated(sales: DataFrame) -> DataFrame:
    """Rows passing every rule, rows equal in all columns kept once.

    Rows that differ only in their load time are separate deliveries and all stay.
    """
    cols = sales.columns
    return with_reason(sales).where(F.col("reason").isNull()).select(*cols).dropDuplicates(cols)


def load_lag(sales: DataFrame) -> DataFrame:
    """Rows and volume per category and months between the sales month and the load month."""
    rows = sales.where(valid_period(F.col("id_periodo")))
    lag = (timestamp_month_index(F.col("fecha_carga")) - month_index(F.col("id_periodo"))).cast("int")
    return rows.groupBy("id_categoria", lag.alias("lag_months")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(exact_sum(F.col("liq_um")), F.lit(0.0)).alias("volume"))
