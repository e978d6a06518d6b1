"""Continuous ingest and running aggregates over the sales feed.

Sinks are written with ``foreachBatch`` into one folder per micro-batch id, and every
write of a batch goes to a fresh ``attempt=<id>`` folder inside it. A batch replayed
after a restart (same id, same rows, as the checkpoint guarantees) adds another attempt;
readers take exactly one committed attempt per batch id, so nothing is lost, nothing is
counted twice and nothing has to be deleted. Rows are never dropped for lateness: there
is no watermark on the sales month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelbrew.functions.columns import exact_parts
from panelbrew.operators import ingest as ig
from panelbrew.sources.schemas import VENTA_HISTORICA
from panelbrew.sources.sinks import new_run_id
from panelbrew.sources.storage import child_folders, committed

# Columns of the clean table as stored, with those that its folders name.
CLEAN = (StructType(VENTA_HISTORICA.fields[:]).add("batch_id", "long").add("attempt", "string").add("load_month", "date"))
# Tasks that write one load month of a micro-batch.
TASKS_PER_MONTH = 8

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _attempt_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}/attempt={new_run_id()}"


def committed_batches(spark: SparkSession, root: str, below: int | None = None) -> list[str]:
    """One committed attempt folder per batch id (the earliest), optionally for ids < ``below``."""
    chosen = []
    for name in child_folders(spark, root):
        if not name.startswith("batch_id=") or (below is not None and int(name.split("=", 1)[1]) >= below):
            continue
        folder = f"{root.rstrip('/')}/{name}"
        for attempt in child_folders(spark, folder):
            if attempt.startswith("attempt=") and committed(spark, f"{folder}/{attempt}"):
                chosen.append(f"{folder}/{attempt}")
                break
    return chosen


def read_batches(spark: SparkSession, root: str, folders: list[str], schema: StructType | None = None) -> DataFrame:
    """The rows of the chosen attempt folders, with the batch id as a column.

    With a ``schema`` for all columns, partition columns included, folders may hold no rows.
    """
    if not folders:
        raise FileNotFoundError(f"no committed batch under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.option("basePath", root).parquet(*folders)
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")


def _use_disk_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB (spills to local disk) unless a provider is set."""
    if not spark.conf.get(STATE_PROVIDER, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def load_month() -> Column:
    """First day of the UTC month of the load time, the clean table's partition value."""
    return F.trunc(F.to_date(F.to_utc_timestamp("fecha_carga", F.current_timezone())), "month")


def _written_rows(spark: SparkSession, root: str, batch_id: int, months: list) -> DataFrame | None:
    """Clean rows written by earlier batches for the given load months (partition pruned)."""
    earlier = committed_batches(spark, root, below=batch_id)
    if not earlier:
        return None
    stored = read_batches(spark, root, earlier, CLEAN)
    return stored.where(F.col("load_month").isin(months)).drop("batch_id", "load_month")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, clean: str, quarantine: str) -> None:
    """Validate one micro-batch: failing rows to quarantine, new valid rows to the clean table.

    A valid row already written by an earlier batch (all seven columns equal) is skipped.
    Exact repeats share their load time, so only the clean partitions of the batch's load
    months are read to find them.
    """
    tagged = ig.with_reason(batch)
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(_attempt_folder(quarantine, batch_id))
    cols = batch.columns
    valid = tagged.where(F.col("reason").isNull()).select(*cols).dropDuplicates(cols)
    months = [r[0] for r in valid.select(load_month().alias("m")).distinct().collect()]
    seen = _written_rows(spark, clean, batch_id, months)
    if seen is not None:
        cond = [valid[c].eqNullSafe(seen[c]) for c in cols]
        valid = valid.join(seen, on=cond, how="left_anti")
    # few files per load month and batch, yet a month that holds most rows is spread over tasks
    spread = F.pmod(F.xxhash64(*cols), F.lit(TASKS_PER_MONTH))
    (valid.withColumn("load_month", load_month()).repartition("load_month", spread)
          .write.mode("errorifexists").partitionBy("load_month").parquet(_attempt_folder(clean, batch_id)))


def start_validated_ingest(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True):
    """Start the continuous validated ingest; returns the running StreamingQuery."""
    clean, quarantine = f"{out_dir}/clean", f"{out_dir}/quarantine"
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, clean, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows written so far (seven sales columns)."""
    root = f"{out_dir}/clean"
    return read_batches(spark, root, committed_batches(spark, root), CLEAN).drop("batch_id", "load_month")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    root = f"{out_dir}/quarantine"
    return read_batches(spark, root, committed_batches(spark, root)).drop("batch_id")


def start_upsert_aggregate(spark: SparkSession, aggregated: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True):
    """Run a streaming aggregate in update mode, logging each batch's changed groups.

    Every emitted row is the group's current value; the table view keeps, per group,
    the row of the latest batch.
    """
    _use_disk_state(spark)

    def write(df, bid):
        df.write.mode("errorifexists").parquet(_attempt_folder(out_dir, bid))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_values(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Latest value of every group in an upsert log (null keys are groups too)."""
    log = read_batches(spark, out_dir, committed_batches(spark, out_dir))
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def monthly_customer_volume_stream(stream: DataFrame) -> DataFrame:
    """Running exact volume, rows and last load time per category, customer and month."""
    rows = stream.where(F.col("id_cliente").isNotNull() & F.col("id_categoria").isNotNull())
    finite, infinite = exact_parts(F.col("liq_um"))
    return rows.groupBy("id_categoria", "id_cliente", "id_periodo").agg(
        finite.alias("volumen_exact"), infinite.alias("volumen_infinite"), F.count(F.lit(1)).alias("n_rows"),
        F.max("fecha_carga").alias("last_load"))


def period_mix_summary_stream(stream: DataFrame) -> DataFrame:
    """Running rows and exact volume per month, category and mix."""
    finite, infinite = exact_parts(F.col("liq_um"))
    return stream.groupBy(F.col("id_periodo").alias("periodo"), "id_categoria", "tipo_mix").agg(
        F.count(F.lit(1)).alias("cantidad_ventas"), finite.alias("volumen_exact"),
        infinite.alias("volumen_infinite"))
