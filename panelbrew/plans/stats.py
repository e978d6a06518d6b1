"""Statistics and distribution jobs over the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.columns import measure_columns
from panelbrew.operators import distributions as dist
from panelbrew.operators import stats as st
from panelbrew.operators.common import union_all, with_table_name
from panelbrew.operators.quantiles import approx_quantiles
from panelbrew.operators.seasons import seasonal_decomposition
from panelbrew.plans.customers import known_month
from panelbrew.sources.schemas import BEER, NON_ALCOHOLIC, TABLE_KEYS
from panelbrew.sources.tables import load_staging, read_staging_table


def staging(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return load_staging(spark, base_dir).as_dict()


def _per_table(spark, base_dir, fn, names=None) -> DataFrame:
    tables = staging(spark, base_dir)
    names = names or list(tables)
    return union_all([with_table_name(fn(tables[n]), n) for n in names])


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric staging column."""
    return _per_table(spark, base_dir, st.describe)


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its count per text staging column."""
    return _per_table(spark, base_dir, st.describe_text)


def shape_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per numeric staging column."""
    return _per_table(spark, base_dir, st.shape_stats)


def iqr_outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartile fences and the count and share of values outside them per numeric column."""
    return _per_table(spark, base_dir, st.iqr_outlier_summary)


def approx_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR outlier counts with sketch quartiles (rank error below 0.1%) and exact counts."""
    def one(df):
        out = st.iqr_outliers(df, approximate=True, accuracy=100_000)
        return out.select("col", "count", "q1", "q3", "lower", "upper", "outliers",
                          (F.col("outliers") * 100.0 / F.col("count")).alias("pct_outliers"))
    return _per_table(spark, base_dir, one)


def outlier_rows_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most 200 outlying values per table, spread evenly over its numeric columns."""
    tables = staging(spark, base_dir)
    return union_all([with_table_name(st.outlier_rows(df, list(TABLE_KEYS[n])), n)
                      for n, df in tables.items()])


def mix_volume_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-volume statistics per product mix: extremes, mean, deviation, mode, median."""
    return st.group_stats(read_staging_table(spark, base_dir, "venta_historica"), "tipo_mix", "liq_um")


def period_category_mix_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and volume per month, category and product mix."""
    return st.period_summary(read_staging_table(spark, base_dir, "venta_historica"))


def mix_trend_series(spark: SparkSession, base_dir: str,
                     categories: tuple[int, ...] = (BEER, NON_ALCOHOLIC)) -> DataFrame:
    """Dated monthly volume and row count per mix for each chart category."""
    sales = read_staging_table(spark, base_dir, "venta_historica")
    return union_all([st.trend_series(sales, c) for c in categories])


def mix_seasonal_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend, season and remainder of each product mix's monthly volume."""
    return seasonal_decomposition(read_staging_table(spark, base_dir, "venta_historica").where(known_month()))


def approx_volume_quartiles_by_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles of volume per mix (rank error below 1%), exact counts."""
    sales = read_staging_table(spark, base_dir, "venta_historica")
    rows = sales.where(F.col("tipo_mix").isNotNull() & ~F.isnan("liq_um") & F.col("liq_um").isNotNull()) \
                .select("tipo_mix", F.col("liq_um").alias("value"))
    q = approx_quantiles(rows, ["tipo_mix"], {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy=10_000)
    n = rows.groupBy("tipo_mix").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return n.join(q, on="tipo_mix").select("tipo_mix", "n", "q1", "median", "q3")


def plot_measure_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each staging table treated as measures for distribution charts."""
    rows = [(name, col, pos) for name, df in staging(spark, base_dir).items()
            for col, pos in measure_columns(df.schema, max_vars=50)]
    return spark.createDataFrame(rows, "table_name string, col string, position int")


def _measure_tables(spark, base_dir):
    tables = staging(spark, base_dir)
    return {n: tables[n] for n in ("info_distritos", "datos_macro")}


def measure_histograms(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """30-bin equal-width histograms of the district and macro measure columns."""
    frames = []
    for name, df in _measure_tables(spark, base_dir).items():
        cols = [c for c, _ in measure_columns(df.schema)]
        if cols:
            frames.append(with_table_name(dist.histogram(df, cols, bins), name))
    return union_all(frames)


def measure_density_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density curves of the district and macro measures, scaled for 30-bin histograms."""
    frames = []
    for name, df in _measure_tables(spark, base_dir).items():
        cols = [c for c, _ in measure_columns(df.schema)]
        if cols:
            frames.append(with_table_name(dist.density_overlay(df, cols, 200, 30), name))
    return union_all(frames)


def measure_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of each district and macro measure."""
    return union_all([with_table_name(dist.column_boxes(df, [c for c, _ in measure_columns(df.schema)]), name)
                      for name, df in _measure_tables(spark, base_dir).items()])


def volume_density_by_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density curve of volumes strictly between 0 and 10 per product mix."""
    sales = read_staging_table(spark, base_dir, "venta_historica")
    rows = sales.where((F.col("liq_um") > 0) & (F.col("liq_um") < 10) & F.col("tipo_mix").isNotNull()) \
                .select("tipo_mix", F.col("liq_um").alias("value"))
    return dist.kde(rows, ["tipo_mix"], 200, 3.0)


def volume_box_by_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of volume per product mix."""
    out = dist.box_stats(read_staging_table(spark, base_dir, "venta_historica"), "liq_um", "tipo_mix")
    return out.select("tipo_mix", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


