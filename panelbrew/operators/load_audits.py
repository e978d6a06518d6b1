"""Audits of single loads, kept as mergeable sketches, and the history that they add up to.

Every audit writes a run with one row per load and column: exact counts and a sketch of the
distinct values. The history merges the sketches, so a new load is audited from its own rows
and the stored audits alone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from panelbrew.functions.columns import is_floating, missing, normalized_zero, value_or_null
from panelbrew.functions.periods import index_to_period, timestamp_month_index
from panelbrew.sources.sinks import new_run_id, write_run
from panelbrew.sources.storage import child_folders, committed

# 2 ** 14 registers: a standard error of 0.8 % at any number of values, in 16 KB.
SKETCH_BITS = 14


def _sketched(rows: DataFrame, name: str) -> Column:
    """The value as text that differs exactly if the value does; never empty, as sketches skip empty text."""
    kind, value = rows.schema[name].dataType, value_or_null(rows, name)
    if is_floating(kind):
        value = normalized_zero(value)
    elif isinstance(kind, TimestampType):
        value = F.unix_micros(value)
    return F.concat(F.lit("="), value.cast("string"))


def audit_loads(rows: DataFrame, loaded_at: str = "fecha_carga") -> DataFrame:
    """``load, col, n_rows, n_missing, sketch`` per month of loading (UTC) and column of ``rows``.

    Rows without a time of loading belong to no load.
    """
    names = rows.columns
    load = index_to_period(timestamp_month_index(F.col(loaded_at)))
    counted = rows.where(F.col(loaded_at).isNotNull()).groupBy(load.alias("_load")).agg(
        F.count("*").alias("_rows"), *(F.count_if(missing(rows, c)).alias(f"_missing_{k}") for k, c in enumerate(names)),
        *(F.hll_sketch_agg(_sketched(rows, c), F.lit(SKETCH_BITS)).alias(f"_sketch_{k}") for k, c in enumerate(names)))
    each = [F.struct(F.lit(c).alias("col"), F.col("_rows").alias("n_rows"), F.col(f"_missing_{k}").alias("n_missing"),
                     F.col(f"_sketch_{k}").alias("sketch")) for k, c in enumerate(names)]
    return counted.select(F.col("_load").alias("load"), F.inline(F.array(*each)))


def store_audit(rows: DataFrame, store: str) -> None:
    """Audit all loads in ``rows`` and keep the result; it replaces earlier audits of the same loads."""
    run_id = new_run_id()
    write_run(audit_loads(rows).withColumn("audit", F.lit(run_id)), store, run_id=run_id)


def stored_audits(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest audit of every load, or None before the first one."""
    runs = [f"{store}/{name}" for name in child_folders(spark, store) if name.startswith("run=")]
    runs = [run for run in runs if committed(spark, run)]
    if not runs:
        return None
    newest = F.max("audit").over(Window.partitionBy("load"))
    return spark.read.parquet(*runs).withColumn("newest", newest).where("audit = newest").drop("audit", "newest")


def store_new_audits(rows: DataFrame, store: str, loaded_at: str = "fecha_carga") -> None:
    """Audit the loads since the last stored one, which is read again as it may have grown since."""
    audits = stored_audits(rows.sparkSession, store)
    last = audits and audits.agg(F.max("load")).first()[0]
    if last:
        rows = rows.where(F.col(loaded_at) >= F.lit(datetime(last // 100, last % 100, 1, tzinfo=timezone.utc)))
    store_audit(rows, store)


def audit_history(audits: DataFrame) -> DataFrame:
    """Rows, missing share and distinct values of each load, and distinct values up to it."""
    upto = Window.partitionBy("col").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return audits.withColumn("merged", F.hll_union_agg("sketch").over(upto)).select(
        "load", "col", "n_rows", (F.col("n_missing") / F.col("n_rows")).alias("null_frac"),
        F.hll_sketch_estimate("sketch").cast("double").alias("n_distinct"),
        F.hll_sketch_estimate("merged").cast("double").alias("n_distinct_total"))
