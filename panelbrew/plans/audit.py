"""Catalog and data-quality audit jobs over the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.periods import period_to_date
from panelbrew.operators import quality as qa
from panelbrew.operators.common import union_all, with_table_name
from panelbrew.sources.schemas import BEER, NON_ALCOHOLIC, TABLE_KEYS
from panelbrew.sources.tables import load_staging, read_staging_table, sales_extract


def staging(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return load_staging(spark, base_dir).as_dict()


def analysed_datasets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five datasets the analysis audits: three dimensions and two category extracts."""
    t = load_staging(spark, base_dir)
    return {
        "clientes": t.base_clientes,
        "barrios": t.info_distritos,
        "macro_vars": t.datos_macro,
        "ventas_cervezas": sales_extract(t.venta_historica, BEER),
        "ventas_analcoholicos": sales_extract(t.venta_historica, NON_ALCOHOLIC),
    }


def table_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows, columns and bytes on disk per staging table, largest first."""
    return qa.table_inventory(staging(spark, base_dir))


def type_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns per type family (text, numeric, date-time, boolean) per staging table."""
    return qa.type_census(staging(spark, base_dir))


def sales_column_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sales column: position, type, rows, nulls (NaN included) and rounded percentage."""
    return qa.sales_column_nulls(read_staging_table(spark, base_dir, "venta_historica"))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape and per-column type and non-null count of the five analysed datasets."""
    return union_all([qa.overview(df, name) for name, df in analysed_datasets(spark, base_dir).items()])


def data_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, exact distinct non-null values and null percentage per staging column."""
    return union_all([with_table_name(qa.data_dictionary(df), name)
                      for name, df in staging(spark, base_dir).items()])


def approx_data_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the data dictionary, with sketch-based distinct counts for very large tables."""
    return union_all([with_table_name(qa.data_dictionary(df, approximate=True), name)
                      for name, df in staging(spark, base_dir).items()])


def top_missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten columns with the highest null fraction per staging table."""
    return union_all([with_table_name(qa.top_missing(df, 10), name)
                      for name, df in staging(spark, base_dir).items()])


def volume_domain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative count, minimum and maximum of liq_um for categories 1 and 3."""
    sales = read_staging_table(spark, base_dir, "venta_historica")
    rows = sales.where(F.col("id_categoria").isin(BEER, NON_ALCOHOLIC))
    return qa.domain_check(rows, "liq_um", 0.0, by=["id_categoria"])


def duplicate_sale_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first per (customer, month, SKU) for categories 1 and 3."""
    sales = read_staging_table(spark, base_dir, "venta_historica")
    rows = sales.where(F.col("id_categoria").isin(BEER, NON_ALCOHOLIC))
    return qa.duplicate_keys(rows, list(TABLE_KEYS["venta_historica"]), by=["id_categoria"])


def duplicate_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys and exact repeated rows of the three dimension tables."""
    t = staging(spark, base_dir)
    frames = []
    for name in ("base_clientes", "info_distritos", "datos_macro"):
        df = t[name]
        key = TABLE_KEYS[name][0]
        dups = qa.duplicate_keys(df, [key])
        repeats = qa.exact_repeats(df).first()["n_exact_repeats"]
        frames.append(dups.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            "n_rows", "n_duplicates", "n_keys_repeated",
            F.lit(repeats).cast("bigint").alias("n_exact_repeats")))
    return union_all(frames)


def negative_volume_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, share and total of negative volumes over the whole sales table."""
    return qa.negative_summary(read_staging_table(spark, base_dir, "venta_historica"))


def negative_volume_by_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative volumes per product mix as stored: total, extremes, row count."""
    return qa.negative_by_group(read_staging_table(spark, base_dir, "venta_historica"))


def negative_volume_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales row with a negative volume, all columns as stored."""
    return qa.negative_rows(read_staging_table(spark, base_dir, "venta_historica"))


def dated_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct month code of the sales table and the first day of its month."""
    codes = read_staging_table(spark, base_dir, "venta_historica").select("id_periodo").distinct()
    return codes.select("id_periodo", period_to_date(F.col("id_periodo")).alias("periodo"))


def dangling_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referencing keys absent from the referenced table, for the three relations."""
    t = load_staging(spark, base_dir)
    return union_all([
        qa.dangling_keys(t.venta_historica, "id_cliente", t.base_clientes, "id_cliente",
                         "venta_historica.id_cliente->base_clientes.id_cliente"),
        qa.dangling_keys(t.base_clientes, "id_barrio", t.info_distritos, "id_barrio",
                         "base_clientes.id_barrio->info_distritos.id_barrio"),
        qa.dangling_keys(t.venta_historica, "id_periodo", t.datos_macro, "id_periodo",
                         "venta_historica.id_periodo->datos_macro.id_periodo"),
    ])


def duplicate_rows_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most repeated whole sales rows with their repeat counts."""
    return qa.duplicate_rows(read_staging_table(spark, base_dir, "venta_historica"), 10)


