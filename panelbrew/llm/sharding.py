"""Shards of near equal size by sampled splitters.

Size-weighted key samples give quantile boundaries, and rows are range-partitioned by them.
A range that got too much, because one key fills it, is subdivided by a hash of the row.
Running sizes inside the ranges then place the borders between shards to the row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbrew.llm.ranges import range_count, sampled_boundaries
from panelbrew.llm.storage import stored


# A range is subdivided when it holds this many times its share.
OVERFULL = 2


def _cells(sizes: pd.DataFrame, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of parts of each range, and the number of the first part."""
    filled = np.zeros(ranges)
    filled[sizes["range"]] = sizes["size"]
    share = max(1.0, filled.sum() / ranges)
    parts = np.where(filled > OVERFULL * share, np.ceil(filled / share), 1).astype(np.int64)
    return parts, np.cumsum(parts) - parts


def shard(rows: DataFrame, key: Column, size: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, from 0, gapless).

    Shards are ranges of ``key`` (a long; null sorts first) and their total sizes differ by
    less than two rows' sizes, also when one key holds a third of all rows. Rows of one key
    stay together unless a border or an overfull range parts them. ``size`` counts 1 at
    least. Input columns named ``shard`` or ``slot`` are replaced; an empty table stays
    empty. ``rows`` is written once to the shared folder: select what you need first.
    """
    spark = rows.sparkSession
    given = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    key = F.coalesce(key.cast("long"), F.lit(-(1 << 63)))
    keyed = rows.select(F.struct(*given).alias("row"), key.alias("key"),
                        F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).alias("size"),
                        F.xxhash64(F.monotonically_increasing_id()).alias("tie"))
    keyed = stored(keyed, "shard_keys")

    boundaries = sampled_boundaries(keyed, F.col("key"), F.col("size"), range_count(spark, 4 * shards))

    def cell_of(parts: np.ndarray, first: np.ndarray) -> Column:
        @F.pandas_udf("long")
        def find(keys: pd.Series, ties: pd.Series) -> pd.Series:
            at = np.searchsorted(boundaries, keys.to_numpy(), side="right")
            return pd.Series(first[at] + ties.to_numpy() % parts[at])

        return find("key", "tie")

    ranges = np.arange(len(boundaries) + 1)
    found = keyed.groupBy(cell_of(np.ones_like(ranges), ranges).alias("range")).agg(F.sum("size").alias("size"))
    placed = keyed.withColumn("cell", cell_of(*_cells(found.toPandas(), len(ranges))))

    cells = placed.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    cells = cells.sort_values("cell")
    total = int(cells["size"].sum())
    starts = pd.DataFrame({"cell": cells["cell"], "size_before": cells["size"].cumsum() - cells["size"],
                           "rows_before": cells["rows"].cumsum() - cells["rows"]}).astype("int64")
    starts = spark.createDataFrame(starts, "cell long, size_before long, rows_before long")

    in_cell = Window.partitionBy("cell").orderBy("key", "tie")
    sized = (placed.withColumn("size_until", F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("rank", F.row_number().over(in_cell))
             .join(F.broadcast(starts), "cell")  # one row per range
             .withColumn("at", F.col("rows_before") + F.col("rank") - 1)
             .withColumn("shard", F.floor((F.col("size_before") + F.col("size_until") - F.col("size"))
                                          / F.lit(max(total, 1)) * shards).cast("int")))
    first = sized.groupBy("shard").agg(F.min("at").alias("first"))
    return (sized.join(F.broadcast(first), "shard")  # one row per shard
            .select("row.*", "shard", (F.col("at") - F.col("first")).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts side by side."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    return (shard(rows, F.col("text_hash"), F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
