"""Streaming jobs over the sales table read as a stream, run until the feed is drained."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_total
from panelbrew.session import output_dir
from panelbrew.sources.storage import is_folder
from panelbrew.sources.tables import table_path
from panelbrew.streaming import jobs
from panelbrew.streaming.feed import read_sales_stream

# Part files read in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales table as a stream, stored as one file or as a folder of part files."""
    table = table_path(base_dir, "venta_historica")
    source, names = (table, "*.parquet") if is_folder(spark, table) else (base_dir, "venta_historica.parquet")
    return read_sales_stream(spark, source, names, FILES_PER_BATCH, recursive=False)


def _locations(spark: SparkSession, name: str, base_dir: str) -> tuple[str, str]:
    # one output and checkpoint per source folder: a checkpoint belongs to one feed
    feed = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    root = output_dir(spark, f"{name}/{feed}")
    return f"{root}/table", f"{root}/checkpoint"


def streaming_sales_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated ingest of the streamed feed; returns the clean rows once it is drained."""
    out, ckpt = _locations(spark, "streaming_sales_ingest", base_dir)
    jobs.start_validated_ingest(spark, _feed(spark, base_dir), out, ckpt).awaitTermination()
    return jobs.clean_table(spark, out)


def streaming_monthly_customer_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running volume per category, customer and month, current after the feed is drained."""
    out, ckpt = _locations(spark, "streaming_monthly_customer_volume", base_dir)
    agg = jobs.monthly_customer_volume_stream(_feed(spark, base_dir))
    jobs.start_upsert_aggregate(spark, agg, out, ckpt).awaitTermination()
    table = jobs.current_values(spark, out, ["id_categoria", "id_cliente", "id_periodo"])
    return table.select("id_categoria", "id_cliente", "id_periodo",
                        F.coalesce(exact_total(F.col("volumen_exact"), F.col("volumen_infinite")), F.lit(0.0)).alias("volumen"),
                        F.col("n_rows").cast("bigint").alias("n_rows"), "last_load")


def streaming_period_mix_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rows and volume per month, category and mix after the feed is drained."""
    out, ckpt = _locations(spark, "streaming_period_mix_summary", base_dir)
    agg = jobs.period_mix_summary_stream(_feed(spark, base_dir))
    jobs.start_upsert_aggregate(spark, agg, out, ckpt).awaitTermination()
    table = jobs.current_values(spark, out, ["periodo", "id_categoria", "tipo_mix"])
    return table.select("periodo", "id_categoria", "tipo_mix",
                        F.col("cantidad_ventas").cast("bigint").alias("cantidad_ventas"),
                        exact_total(F.col("volumen_exact"), F.col("volumen_infinite")).alias("venta_hecto_litros"))
