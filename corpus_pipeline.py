"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; it is written as
Parquet and read again as the next stage's ``docs``, so a stage that fails is all that has to
run again. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm import packing, quality, repeats, secrets, similarity
from panelbrew.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, following the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are very short, repeat themselves, or come from hosts that mostly do."""
    rows = docs.select(F.struct("*").alias("document"), "text", "source")
    # a failed document still counts for its host, but its text is no longer needed
    judged = stored(quality.rule_counts(rows).select(
        F.when(~F.col("base_failed"), F.col("document")).alias("document"), "source", "base_failed"), "judged_documents")
    return quality.judge_hosts(judged).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, one without id only if none has any."""
    # ids may repeat or be missing: a stored key tells all rows apart
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("document")), "keyed_documents")
    groups = similarity.near_duplicates(rows.select(F.col("key").alias("doc_id"), "document.text"))
    copies = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("key"), "component_id"), "near_copies")
    members = copies.union(copies.select("component_id", "component_id").distinct())
    doc_id = F.col("document.doc_id").cast("long")
    order = rows.select("key", F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "key").alias("place"))
    first = members.join(order, "key").groupBy("component_id").agg(F.min("place").alias("first")).select("first.key")
    others = stored(members.select("key").join(first, "key", "left_anti"), "surplus_copies")
    return rows.join(others, "key", "left_anti").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return _measured(repeats.remove_repeats(docs).select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets by a placeholder."""
    return _measured(secrets.mask(docs, secrets.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", cut_repeats),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
