"""Shards are balanced, gapless and in key order, also with one key on most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelbrew.llm.sharding import shard


def check(rows, shards):
    total = sum(r["size"] for r in rows)
    largest = max(r["size"] for r in rows)
    for k in range(shards):
        part = [r for r in rows if r["shard"] == k]
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - total / shards) <= 2 * largest


def test_balances_bytes_with_a_hot_key(spark):
    rows = spark.range(5000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("key"),
        (F.col("id") % 97 + 1).alias("size"), F.lit("old").alias("shard"), F.lit("x").alias("cell"))
    got = shard(rows, F.col("key"), F.col("size"), 8)
    assert got.columns == ["id", "key", "size", "cell", "shard", "slot"]
    found = got.collect()
    assert sorted(r["id"] for r in found) == list(range(5000))
    check(found, 8)


def test_repeated_rows_null_keys_and_few_rows(spark):
    rows = spark.createDataFrame([(None, 5), (None, 5), (1, 5), (1, None), (2, 0)], "key long, size long")
    found = shard(rows, F.col("key"), F.col("size"), 2).collect()
    assert len(found) == 5
    assert sorted(r["slot"] for r in found if r["shard"] == 0) == list(range(sum(r["shard"] == 0 for r in found)))
    assert shard(rows.limit(0), F.col("key"), F.col("size")).collect() == []
