"""Explorative profile jobs: per-table profiles, correlation matrices and report bundles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.columns import measure_columns, numeric_columns
from panelbrew.operators import correlations as cor
from panelbrew.operators import distributions as dist
from panelbrew.operators import profile as pr
from panelbrew.operators import quality as qa
from panelbrew.operators import stats as st
from panelbrew.operators.alerts import column_alerts as alerts_of
from panelbrew.operators.audit import audit_columns
from panelbrew.operators.common import numeric_long, union_all, with_table_name
from panelbrew.operators.quantiles import ranked_values
from panelbrew.plans.audit import analysed_datasets
from panelbrew.plans.features import enriched_monthly, enriched_sales, feature_table
from panelbrew.session import output_dir
from panelbrew.sources.schemas import BEER, NON_ALCOHOLIC, TABLE_KEYS
from panelbrew.sources.sinks import write_and_read, write_report
from panelbrew.sources.tables import load_staging, read_staging_table


def staging(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return load_staging(spark, base_dir).as_dict()


def _per_table(spark, base_dir, fn, names=None) -> DataFrame:
    tables = staging(spark, base_dir)
    return union_all([with_table_name(fn(tables[n]), n) for n in (names or list(tables))])


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zeros, negatives, infinities, sum, variance, range, variation, tails and MAD per column."""
    return _per_table(spark, base_dir, pr.numeric_profile)


def character_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every character in the text columns, to spot stray blanks and damaged encodings."""
    return _per_table(spark, base_dir, pr.character_frequencies)


def value_counts_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent values of every text and integer staging column."""
    return _per_table(spark, base_dir, pr.value_counts_top)


def extreme_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five smallest and five largest distinct values of every numeric staging column."""
    return _per_table(spark, base_dir, pr.extreme_values)


def text_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length statistics of every text staging column."""
    return _per_table(spark, base_dir, pr.text_length_profile)


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts in every text staging column."""
    return _per_table(spark, base_dir, pr.word_frequencies)


def column_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile warnings per staging column."""
    return _per_table(spark, base_dir, alerts_of)


def sales_head_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last ten sales rows in the total order of all columns."""
    return pr.head_tail(read_staging_table(spark, base_dir, "venta_historica"), 10)


def pearson_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, cor.pearson)


def spearman_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, cor.spearman)


def cramers_v_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, cor.cramers_v)


def binned_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramér's V of all column pairs with a numeric column, cut into bins, in each staging table."""
    return _per_table(spark, base_dir, cor.binned_associations)


def missing_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, pr.missing_patterns)


def missing_indicator_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, cor.missing_indicator_correlations)


def interaction_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 x 10 bin counts for every pair of district and of macro measure columns."""
    tables = staging(spark, base_dir)
    frames = []
    for name in ("info_distritos", "datos_macro"):
        df = tables[name]
        cols = [c for c, _ in measure_columns(df.schema)]
        frames.append(with_table_name(cor.interaction_bins(df, cols, 10), name))
    return union_all(frames)


def enriched_sales_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between monthly beer volume and the customer, district and macro measures."""
    table = enriched_monthly(spark, base_dir, BEER)
    return cor.pearson(table, numeric_columns(table.schema))


def profile_sections(df: DataFrame, keys: list[str] | None = None, bins: int = 30) -> dict[str, DataFrame]:
    """Every section of an explorative profile of one table.

    The sections on single numeric columns share one stored table of ranked values.
    """
    numbers = numeric_columns(df.schema)
    ranked = ranked_values(numeric_long(df, numbers), ["col"])
    sections = {
        "overview": qa.overview(df, "table"),
        "dictionary": qa.data_dictionary(df),
        "describe": st.describe(df, ranked=ranked),
        "describe_text": st.describe_text(df),
        "shape": st.shape_stats(df),
        "numeric_profile": pr.numeric_profile(df, ranked=ranked),
        "histograms": dist.histogram(df, numbers, bins, ranked) if numbers else None,
        "boxes": dist.column_boxes(df, numbers, ranked=ranked),
        "value_counts": pr.value_counts_top(df),
        "extremes": pr.extreme_values(df, ranked=ranked),
        "text_lengths": pr.text_length_profile(df),
        "words": pr.word_frequencies(df),
        "characters": pr.character_frequencies(df),
        "pearson": cor.pearson(df),
        "spearman": cor.spearman(df),
        "cramers_v": cor.cramers_v(df),
        "binned_associations": cor.binned_associations(df),
        "missing_patterns": pr.missing_patterns(df),
        "missing_correlations": cor.missing_indicator_correlations(df),
        "interactions": cor.interaction_bins(df, numbers, 10),
        "duplicates": qa.duplicate_rows(df, 10),
        "alerts": alerts_of(df),
        "sample": pr.head_tail(df, 10),
    }
    if keys:
        sections["duplicate_keys"] = qa.duplicate_keys(df, keys)
    return {name: frame for name, frame in sections.items() if frame is not None}


def profile_table(spark: SparkSession, df: DataFrame, name: str, path: str,
                  keys: list[str] | None = None, materialize: bool = False, **sections) -> DataFrame:
    """Write every profile section of ``df`` under ``path`` and list what was written.

    ``materialize=True`` first writes ``df`` itself to ``<path>/_input`` and profiles the
    stored copy, so a derived table (joins, windows) is computed once, not once per section.
    """
    if materialize:
        df = write_and_read(spark, df, f"{path}/_input")
    written = write_report(profile_sections(df, keys, **sections), f"{path}/sections")
    rows = [(name, section, target, spark.read.parquet(target).count()) for section, target in written.items()]
    return spark.createDataFrame(rows, "dataset string, section string, path string, n_rows bigint")


def profile_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile all four staging tables in one call; the sections are written as separate tables."""
    root = output_dir(spark, "profile_bundle")
    return union_all([profile_table(spark, df, name, f"{root}/{name}", list(TABLE_KEYS[name]))
                      for name, df in staging(spark, base_dir).items()])


def profile_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the five extracts, the enriched line and monthly tables and the beer features."""
    tables = dict(analysed_datasets(spark, base_dir))
    tables["ventas_cervezas_enriquecidas"] = enriched_sales(spark, base_dir, BEER)
    tables["ventas_analcoholicas_enriquecidas"] = enriched_sales(spark, base_dir, NON_ALCOHOLIC)
    tables["ventas_cervezas_mensual"] = enriched_monthly(spark, base_dir, BEER)
    tables["ventas_analcoholicas_mensual"] = enriched_monthly(spark, base_dir, NON_ALCOHOLIC)
    tables["dataset_cervezas"] = feature_table(spark, base_dir, BEER)
    root = output_dir(spark, "profile_reports")

    def one(item):
        name, df = item
        return profile_table(spark, df, name, f"{root}/{name}", materialize=True)

    # each profile is many small jobs: profiling a few tables at once keeps the cores busy
    with ThreadPoolExecutor(max_workers=3) as pool:
        return union_all(list(pool.map(one, tables.items())))


DATASET_KEYS = {
    "clientes": ["id_cliente"],
    "barrios": ["id_barrio"],
    "macro_vars": ["id_periodo"],
    "ventas_cervezas": ["id_cliente", "id_periodo", "id_sku_venta"],
    "ventas_analcoholicos": ["id_cliente", "id_periodo", "id_sku_venta"],
}


def audit_sheets(df: DataFrame, columns: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """The tables written per dataset: schema, nulls, describe, outliers, outlier rows and
    the quality checks. ``columns`` is the stored per-column audit of ``df``, so the
    quantiles behind the describe and outlier sheets are computed only once."""
    numeric = columns.where(F.col("count") > 0)
    sheets = {
        "schema": qa.overview(df, "dataset"),
        "nulos": qa.null_fractions(df),
        "desc": columns.where(F.col("count").isNotNull()).select(
            "col", "count", "mean", "std", "min", F.col("q1").alias("q25"), F.col("median").alias("q50"),
            F.col("q3").alias("q75"), "max"),
        "outliers": numeric.select("col", "count", "outliers", "pct_outliers", "q1", "q3",
                                   (F.col("q3") - F.col("q1")).alias("iqr"), "lower", "upper", "min", "max")
                           .orderBy(F.desc("pct_outliers"), "col"),
        "out_rows": st.outlier_rows(df, keys, fences=numeric.select("col", "lower", "upper")),
        "top_missing": qa.top_missing(df, 10),
    }
    negatives = qa.domain_check(df, "liq_um", 0.0)
    if negatives is not None:
        sheets["negatives"] = negatives
    dups = qa.duplicate_keys(df, keys)
    if dups is not None:
        sheets["duplicate_keys"] = dups
    return sheets


def sales_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the five datasets; sheets are written per dataset, the column table returned."""
    root = output_dir(spark, "sales_audit_report")
    frames = []
    for name, df in analysed_datasets(spark, base_dir).items():
        columns = write_and_read(spark, audit_columns(df), f"{root}/{name}/columns")
        write_report(audit_sheets(df, columns, DATASET_KEYS[name]), f"{root}/{name}")
        frames.append(columns.select(F.lit(name).alias("dataset"), "*"))
    return union_all(frames)
