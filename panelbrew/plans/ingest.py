"""Batch ingest jobs: validation, quarantine, load lags and the incremental feature refresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.operators import ingest as ig
from panelbrew.operators import load_audits as la
from panelbrew.operators.incremental import refresh_through
from panelbrew.session import output_dir
from panelbrew.sources.schemas import BEER
from panelbrew.sources.sinks import write_and_read, write_table
from panelbrew.sources.tables import read_staging_table


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_staging_table(spark, base_dir, "venta_historica")


def sales_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failing sales row with its reason, written to the quarantine table."""
    return write_and_read(spark, ig.quarantine(sales(spark, base_dir)), output_dir(spark, "sales_quarantine"))


def ingest(spark: SparkSession, sales_df: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows (exact repeats once) and failing rows with reasons; return the clean table.

    Both tables are replaced whole, so a rerun after a stop leaves every row written once.
    """
    write_table(ig.quarantine(sales_df), quarantine_path)
    return write_and_read(spark, ig.validated(sales_df), clean_path)


def validated_sales_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    root = output_dir(spark, "validated_sales_ingest")
    return ingest(spark, sales(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def load_lag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and volume per category and months between sales month and load month."""
    return ig.load_lag(sales(spark, base_dir))


def feed_store(spark: SparkSession, job: str, base_dir: str) -> str:
    """Folder of what a job keeps between runs, one per source folder, so different feeds never mix."""
    return output_dir(spark, f"{job}/{hashlib.sha1(base_dir.rstrip('/').encode()).hexdigest()[:12]}")


def load_cutoffs(sales_df: DataFrame, loads: int = 4) -> list:
    """``loads`` evenly spaced load cutoffs ending at the last load time."""
    bounds = sales_df.agg(F.min("fecha_carga").alias("lo"), F.max("fecha_carga").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    step = (bounds["hi"] - bounds["lo"]) / loads
    return [bounds["lo"] + step * i for i in range(1, loads)] + [bounds["hi"]]


def incremental_feature_refresh(spark: SparkSession, base_dir: str, loads: int = 4) -> DataFrame:
    """Beer features refreshed load by load; the last load ends at the newest row."""
    beer = sales(spark, base_dir).where(F.col("id_categoria") == BEER)
    cutoffs = load_cutoffs(beer, loads)
    return refresh_through(spark, beer, feed_store(spark, "incremental_feature_refresh", base_dir), cutoffs)


def load_audit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, missing values and distinct values of every monthly load and of all loads up to it.

    Audits are kept in a store. A run reads only the newest load in it and later ones.
    """
    store = feed_store(spark, "load_audit_history", base_dir)
    la.store_new_audits(sales(spark, base_dir), store)
    return la.audit_history(la.stored_audits(spark, store))
