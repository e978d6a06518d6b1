"""Quality rules on documents and on the hosts that serve them.

A document fails the base rules when it is very short or mostly repeats itself. A host's
failure rate is shrunk towards that of all hosts by a beta prior fitted to their rates, so
a few bad pages don't condemn a small host. Documents of hosts that mostly fail go too.
Everything here is Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Hosts with a higher shrunk failure rate are rejected.
MAX_HOST_RATE = 0.75

BLANK = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed != "", F.split(trimmed, BLANK + "+")).otherwise(F.array().cast("array<string>"))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first included."""

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))

    def places(ordered: Column) -> Column:
        def met(i: Column) -> Column:
            return F.get(ordered, i)["hash"]

        twice = F.filter(ordered, lambda x, i: x["hash"].eqNullSafe(met(i - 1)) | x["hash"].eqNullSafe(met(i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("end"))
    covered = F.aggregate(_let(F.sort_array(_let(words, windows)), places), start, lambda s, at: F.struct(
        (s["count"] + at + 3 - F.greatest(s["end"], at)).alias("count"), (at + 3).alias("end")))
    return F.when(F.size(words) >= 3, covered["count"]).otherwise(0)


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add the counts behind the rules, and ``base_failed``, to documents with a ``text``.

    Words are runs of characters other than blank and tab to carriage return; lengths are in
    characters. A null text has no words and fails. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "n_words": F.size(_words(text)).cast("long"),
        "word_chars": (F.char_length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _let(_words(text), _repeated_words).cast("long"),
    })
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and shrunk failure rate of each host; null hosts have none."""
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    overall = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(rate).alias("spread"),
                        F.avg(1 / F.col("documents")).alias("noise"))
    # variance between hosts beyond what so few documents show by chance gives the prior's weight
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - chance * F.col("noise"), chance * 1e-4, F.lit(1e-12))
    prior = overall.select("mean", F.greatest(chance / between - 1, F.lit(1.0)).alias("weight"))
    return hosts.join(F.broadcast(prior)).withColumn(  # a single row
        "rate", (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight")))


def judge_hosts(judged: DataFrame, host: str = "source") -> DataFrame:
    """Add ``kept``: passed the base rules, on a host that doesn't mostly fail.

    ``judged`` comes from :func:`rule_counts`, stored, as it is read twice.
    """
    # stored, so that Spark knows their size and sends a short list to the documents
    rejected = stored(host_rates(judged, host).where(F.col("rate") > MAX_HOST_RATE)
                      .select(F.col("host").alias("rejected_host")), "rejected_hosts")
    given = [judged[c] for c in judged.columns if c != "kept"]
    return (judged.join(rejected, judged[host] == rejected["rejected_host"], "left")
            .select(*given, (~judged["base_failed"] & F.col("rejected_host").isNull()).alias("kept")))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    judged = stored(rule_counts(docs).drop("text"), "rule_counts")
    return judge_hosts(judged).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
