"""Customer time-series feature jobs over the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbrew.operators import features as ft
from panelbrew.operators.drift import column_drift
from panelbrew.operators.enrich import enrich
from panelbrew.operators.quality import duplicate_keys, null_fractions
from panelbrew.session import output_dir
from panelbrew.sources.schemas import BEER, NON_ALCOHOLIC
from panelbrew.sources.sinks import write_and_read, write_report
from panelbrew.sources.tables import load_staging, read_staging_table, sales_extract

KEY = ["id_cliente", "id_periodo"]


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_staging_table(spark, base_dir, "venta_historica")


def category_panel(spark: SparkSession, base_dir: str, category: int = BEER) -> DataFrame:
    """Monthly net volume per customer of one category (id_cliente, id_periodo, volumen)."""
    return ft.monthly_volume(sales_extract(sales(spark, base_dir), category))


def category_sales_extract(spark: SparkSession, base_dir: str, category: int = BEER) -> DataFrame:
    """One category's sales lines with the six declared columns, values as stored."""
    return sales_extract(sales(spark, base_dir), category)


def customer_monthly_volume(spark: SparkSession, base_dir: str,
                            categories: tuple[int, ...] = (BEER, NON_ALCOHOLIC)) -> DataFrame:
    """Net volume and line count per category, customer and month."""
    rows = sales(spark, base_dir).where(F.col("id_categoria").isin(*categories))
    return ft.monthly_volume(rows, keys=("id_categoria", "id_cliente", "id_periodo"),
                             row_count="n_rows")


def semester_growth_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-month volume per beer customer-month and its growth over the next six rows."""
    w = ft.customer_window()
    df = category_panel(spark, base_dir).withColumn("volumen_sem", ft.rolling_sum("volumen", 6, w))
    df = df.withColumn("volumen_sem_dif6", ft.difference("volumen_sem", 6, w))
    df = ft.add_growth_target(df, 6, w)
    return df.select(*KEY, "volumen", "volumen_sem", "volumen_sem_dif6", "volumen_sem_dif6_fut")


def rolling_six_month_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_panel(spark, base_dir).withColumn("volumen_sem", ft.rolling_sum("volumen", 6))


def semester_volume_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    w = ft.customer_window()
    df = category_panel(spark, base_dir).withColumn("volumen_sem", ft.rolling_sum("volumen", 6, w))
    return (df.withColumn("volumen_sem_ar1", ft.lag("volumen_sem", 6, w))
              .withColumn("volumen_sem_ar2", ft.lag("volumen_sem", 12, w)))


def semester_volume_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    w = ft.customer_window()
    df = category_panel(spark, base_dir).withColumn("volumen_sem", ft.rolling_sum("volumen", 6, w))
    return df.withColumn("volumen_sem_fut", ft.lead("volumen_sem", 6, w))


def volume_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    w = ft.customer_window()
    df = category_panel(spark, base_dir).withColumn("volumen_sem", ft.rolling_sum("volumen", 6, w))
    return (df.withColumn("volumen_dif1", ft.difference("volumen", 1, w))
              .withColumn("volumen_sem_dif6", ft.difference("volumen_sem", 6, w)))


def seasonal_volume_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    w = ft.customer_window()
    df = category_panel(spark, base_dir).withColumn("volumen_dif1", ft.difference("volumen", 1, w))
    return df.withColumn("volumen_dif1_dif12", ft.difference("volumen_dif1", 12, w))


def autoregressive_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    w = ft.customer_window()
    df = ft.add_semester_features(category_panel(spark, base_dir), w)
    df = ft.add_autoregressive_terms(df, 4, w)
    return df.select(*KEY, "volumen", *[f"ar_mes{i}" for i in range(4)], *[f"ar{i}" for i in range(4)])


def growth_target(spark: SparkSession, base_dir: str) -> DataFrame:
    w = ft.customer_window()
    df = category_panel(spark, base_dir).withColumn("volumen_sem", ft.rolling_sum("volumen", 6, w))
    df = df.withColumn("volumen_sem_dif6", ft.difference("volumen_sem", 6, w))
    return ft.add_growth_target(df, 6, w).select(*KEY, "volumen", "volumen_sem", "volumen_sem_dif6_fut")


def purchase_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_panel(spark, base_dir).withColumn("compra", ft.purchase_flag("volumen"))


def purchase_frequency_12(spark: SparkSession, base_dir: str) -> DataFrame:
    df = category_panel(spark, base_dir).withColumn("compra", ft.purchase_flag("volumen"))
    return ft.add_frequency(df, 12)


def recency_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    df = category_panel(spark, base_dir).withColumn("compra", ft.purchase_flag("volumen"))
    return ft.add_recency_remaining(df, "compra", "R", 12)


def recency_months_elapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    df = category_panel(spark, base_dir).withColumn("compra", ft.purchase_flag("volumen"))
    return ft.add_recency_elapsed(df, "compra", "R_elapsed", 12)


def calendar_filled_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.calendar_filled(category_panel(spark, base_dir))


def customer_history_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.history_span(category_panel(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str, category: int = BEER) -> DataFrame:
    """Monthly panel, its 19 derived columns and the customer, district and macro columns."""
    tables = load_staging(spark, base_dir)
    panel = ft.monthly_volume(sales_extract(tables.venta_historica, category))
    feats = ft.customer_features(ft.deal_out_customers(panel, tables.venta_historica.count()))
    return enrich(feats, tables.base_clientes, tables.info_distritos, tables.datos_macro)


def build_feature_table(spark: SparkSession, base_dir: str, category: int, name: str) -> DataFrame:
    """Write the feature table whole to the shared output folder and return the stored copy."""
    return write_and_read(spark, feature_table(spark, base_dir, category), output_dir(spark, name))


def beer_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The beer feature table, written to ``<output>/beer_customer_features``.

    Two reports on the stored table are written beside it: repeated customer-months, and the
    ten columns with the highest null fractions.
    """
    table = build_feature_table(spark, base_dir, BEER, "beer_customer_features")
    top = null_fractions(table).orderBy(F.desc("null_frac"), "col").limit(10)
    write_report({"duplicate_keys": duplicate_keys(table, KEY), "top_missing": top},
                 output_dir(spark, "beer_customer_features_reports"))
    return table


def nonalcoholic_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-alcoholic (category 3) feature table, written like the beer one."""
    return build_feature_table(spark, base_dir, NON_ALCOHOLIC, "nonalcoholic_customer_features")


def feature_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, repeated (id_cliente, id_periodo) keys and null fractions of the beer feature table.

    One row per column of the table, ranked by null fraction (ties by name); ``top10``
    marks the ten most incomplete columns.
    """
    table = build_feature_table(spark, base_dir, BEER, "checked_features")
    dup = duplicate_keys(table, KEY).first()
    fracs = null_fractions(table)
    ranked = fracs.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("null_frac"), F.asc("col"))).cast("int"))
    return ranked.select(
        "col", "n_rows",
        F.lit(dup["n_duplicates"] if dup else 0).cast("bigint").alias("n_duplicate_keys"),
        "null_frac", "rank", (F.col("rank") <= 10).alias("top10"))


def feature_table_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change of every beer feature, to catch a broken load before modelling."""
    table = build_feature_table(spark, base_dir, BEER, "drift_features")
    return column_drift(table, keys=tuple(KEY), codes=("id_barrio", "id_comuna"))


def enriched_sales(spark: SparkSession, base_dir: str, category: int) -> DataFrame:
    tables = load_staging(spark, base_dir)
    fact = sales_extract(tables.venta_historica, category)
    return enrich(fact, tables.base_clientes, tables.info_distritos, tables.datos_macro)


def enriched_monthly(spark: SparkSession, base_dir: str, category: int) -> DataFrame:
    tables = load_staging(spark, base_dir)
    panel = ft.monthly_volume(sales_extract(tables.venta_historica, category), out="liq_um")
    return enrich(panel, tables.base_clientes, tables.info_distritos, tables.datos_macro)


def enriched_beer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beer lines with customer, district and macro columns, written to the output folder."""
    return write_and_read(spark, enriched_sales(spark, base_dir, BEER),
                          output_dir(spark, "enriched_beer_sales"))


def enriched_nonalcoholic_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_and_read(spark, enriched_sales(spark, base_dir, NON_ALCOHOLIC),
                          output_dir(spark, "enriched_nonalcoholic_sales"))


def enriched_beer_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_monthly(spark, base_dir, BEER)


def enriched_nonalcoholic_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_monthly(spark, base_dir, NON_ALCOHOLIC)
