"""Incremental refresh of the customer feature table after each load.

The store keeps one committed version per load cutoff, ``<store>/cutoff=<T>``, holding
the features and the exact (decimal) monthly volume behind them. A refresh reads the
latest version before ``T``, adds the rows loaded since, and recomputes only the
customers that received rows, over their whole series: a late row can change its own
month and every later window. Other customers' rows are carried over as stored.
Each attempt at a version writes its own run folder; rerunning a refresh for the same
cutoff returns the committed version unchanged, and an interrupted attempt has no commit
marker and is ignored. Nothing is deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.columns import EXACT_SUM_TYPE, exact_parts, exact_total
from panelbrew.operators import features as ft
from panelbrew.sources.sinks import latest_run, write_run
from panelbrew.sources.storage import child_folders

KEY = ["id_cliente", "id_periodo"]
# What later loads are added to.
SUMS = ["volumen_exact", "volumen_infinite"]
REFRESH_COLUMNS = ["id_cliente", "id_periodo", "volumen", "volumen_sem", "volumen_sem_dif6",
                   "volumen_sem_dif6_fut", "compra", "F_12m"]


def cutoff_label(cutoff: datetime) -> str:
    return cutoff.strftime("%Y%m%dT%H%M%S%f")


def exact_panel(sales: DataFrame) -> DataFrame:
    """Monthly exact volume per customer (null and NaN ignored, 0 when none), infinite values apart."""
    rows = sales.where(F.col("id_cliente").isNotNull())
    finite, infinite = exact_parts(F.col("liq_um"))
    return rows.groupBy(*KEY).agg(F.coalesce(finite, F.lit(0).cast(EXACT_SUM_TYPE)).alias("volumen_exact"),
                                  infinite.alias("volumen_infinite"))


def refresh_columns(panel: DataFrame) -> DataFrame:
    """Features kept by the refreshed table, from an exact panel."""
    w = ft.customer_window()
    df = panel.withColumn("volumen", exact_total(F.col("volumen_exact"), F.col("volumen_infinite")))
    df = df.withColumn("volumen_sem", ft.rolling_sum("volumen", 6, w))
    df = df.withColumn("volumen_sem_dif6", ft.difference("volumen_sem", 6, w))
    df = ft.add_growth_target(df, 6, w)
    df = df.withColumn("compra", ft.purchase_flag("volumen"))
    df = ft.add_frequency(df, 12, w)
    return df.select(*REFRESH_COLUMNS, *SUMS)


def latest_version(spark: SparkSession, store: str, before: str | None = None) -> str | None:
    """Label of the newest committed version, optionally strictly before ``before``."""
    labels = [name.split("=", 1)[1] for name in child_folders(spark, store) if name.startswith("cutoff=")]
    labels = [lab for lab in labels if latest_run(spark, f"{store}/cutoff={lab}") is not None]
    if before is not None:
        labels = [lab for lab in labels if lab < before]
    return max(labels) if labels else None


def refresh(spark: SparkSession, sales: DataFrame, store: str, cutoff: datetime) -> DataFrame:
    """Bring the store up to the rows loaded by ``cutoff`` and return that version.

    ``sales`` is the category's sales lines with their ``fecha_carga``.
    """
    label = cutoff_label(cutoff)
    target = f"{store}/cutoff={label}"
    done = latest_run(spark, target)
    if done is not None:
        return spark.read.parquet(done)
    previous = latest_version(spark, store, before=label)
    loaded = sales.where(F.col("fecha_carga") <= F.lit(cutoff))
    if previous is None:
        table = refresh_columns(exact_panel(loaded))
    else:
        prev_cut = datetime.strptime(previous, "%Y%m%dT%H%M%S%f")
        old = spark.read.parquet(latest_run(spark, f"{store}/cutoff={previous}"))
        delta = exact_panel(loaded.where(F.col("fecha_carga") > F.lit(prev_cut)))
        touched = delta.select("id_cliente").distinct()
        kept = old.join(touched, on="id_cliente", how="left_anti")
        old_touched = old.join(touched, on="id_cliente", how="left_semi").select(*KEY, *SUMS)
        merged = old_touched.unionByName(delta).groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in SUMS))
        table = kept.unionByName(refresh_columns(merged))
    return spark.read.parquet(write_run(table, target))


def refresh_through(spark: SparkSession, sales: DataFrame, store: str, cutoffs: list[datetime]) -> DataFrame:
    """Apply the loads ending at each cutoff in order; returns the last version's features."""
    result = None
    for cutoff in sorted(cutoffs):
        result = refresh(spark, sales, store, cutoff)
    return result.select(*REFRESH_COLUMNS)
