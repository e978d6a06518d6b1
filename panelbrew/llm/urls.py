"""URL filtering by rules and, where none fits, by two character language models.

Rules allow or block a host with its subdomains below a path. The URLs that they decide teach
two models, one of allowed and one of blocked URLs: each gives a character a probability after
the characters before it, mixed over contexts of all lengths, so that the longest context seen
often counts most. A URL without a rule is judged by the difference of its mean log
probabilities, against a cut-off calibrated on decided URLs.

N-gram counts cover every decided URL and are never gathered in one place. URLs are dealt out in
chunks; a chunk asks once for each of its n-grams, however many of its URLs hold it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbrew.llm.slabs import member
from panelbrew.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains below a path, which starts with a slash."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule(True, "org"), Rule(False, "example.org", "/es/"), Rule(False, "example.org", "/en/1"),
         Rule(True, "com", "/fr/"), Rule(False, "com", "/de/"))

# Characters before a character that its probability may depend on; an n-gram has to fit 7 bytes.
CONTEXT = 5
# Weight of the estimate from the next shorter context, in occurrences.
BACK_OFF = 1.0
# URL bytes of a chunk.
CHUNK_BYTES = 1 << 20
# Steps per unit of score in which the cut-off is sought, and the scores that it covers.
STEPS = 200
WIDEST = 10

# Bytes that no UTF-8 text holds mark the beginning and the end of a URL.
_BEGIN, _END = b"\xfe", b"\xff"
# Counts of n-grams in allowed and blocked URLs, apart for both halves of these URLs.
_COUNTS = ("allowed_0", "allowed_1", "blocked_0", "blocked_1")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``name`` and ``allow`` of the longest rule that fits, or null."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    shortest_first = sorted(rules, key=lambda rule: len(rule.name))
    return reduce(lambda other, rule: F.when(fits(rule), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow")))
                  .otherwise(other), shortest_first, F.lit(None).cast("struct<name string, allow boolean>"))


class _Texts:
    """URLs in a row as bytes, and the n-gram that ends at each, as a number."""

    def __init__(self, urls: pa.ChunkedArray):
        marked = [_BEGIN + (u or "").encode() + _END for u in urls.to_pylist()]
        self.data = np.frombuffer(b"".join(marked), np.uint8).astype(np.int64)
        sizes = np.array([len(x) for x in marked])
        self.starts = np.cumsum(sizes) - sizes
        self.row = np.repeat(np.arange(len(marked)), sizes)
        self.place = np.arange(len(self.data)) - self.starts[self.row]
        self.predicted = sizes - 1

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of ``size`` bytes, and which positions have one; those of no byte stand for a predicted character."""
        value = np.full(len(self.data), 1 << 8 * size)
        for back in range(size):
            value[back:] |= self.data[:len(self.data) - back] << 8 * back
        return value, self.place >= max(size - 1, 0 if size else 1)


def _ask(urls: pa.Table) -> pa.Table:
    """Every n-gram of a chunk, with its occurrences in the chunk's decided URLs."""
    texts = _Texts(urls["url"])
    allow, half = urls["allow"].to_numpy(zero_copy_only=False), urls["half"].to_numpy()
    kind = np.array([-1 if a is None else (0 if a else 2) + h for a, h in zip(allow, half)])[texts.row]
    found = []
    for size in range(CONTEXT + 2):
        value, valid = texts.grams(size)
        gram, at = np.unique(value[valid], return_inverse=True)
        own = kind[valid]
        found.append((gram, *(np.bincount(at[own == k], minlength=len(gram)) for k in range(4))))
    gram, *counts = map(np.concatenate, zip(*found))
    return pa.table([np.full(len(gram), urls["chunk"][0].as_py()), gram, *counts], names=["chunk", "gram", *_COUNTS])


def _score(urls: pa.Table, known: pa.Table) -> np.ndarray:
    """Mean log probability among allowed URLs minus that among blocked ones, of each URL.

    A decided URL is scored by the other half of the decided URLs, which holds no copy of it.
    """
    texts = _Texts(urls["url"])
    order = np.argsort(known["gram"].to_numpy())
    gram = known["gram"].to_numpy()[order]
    counts = np.array([known[c].to_numpy()[order] for c in _COUNTS])
    decided, half = urls["allow"].is_valid().to_numpy(), urls["half"].to_numpy()
    use = np.array([~decided | (half == 1), ~decided | (half == 0)])[:, texts.row]

    def met(size: int) -> np.ndarray:
        value, valid = texts.grams(size)
        found, at = member(value, gram)
        found &= valid
        if not len(gram):
            return np.zeros((2, len(value)))
        return np.array([(counts[k:k + 2, at] * use).sum(axis=0) * found for k in (0, 2)], np.float64)

    chance = np.full((2, len(texts.data)), 1 / 256)
    ending = met(0)
    for size in range(CONTEXT + 1):
        # occurrences of the context, which ends one character earlier
        context = np.where(texts.place >= max(size, 1), np.roll(ending, 1, axis=1) if size else ending, 0)
        ending = met(size + 1)
        chance = (np.where(context > 0, ending, 0) + BACK_OFF * chance) / (context + BACK_OFF)
    difference = np.where(texts.place > 0, np.log(chance[0]) - np.log(chance[1]), 0)
    return np.add.reduceat(difference, texts.starts) / texts.predicted


def scored_urls(decided: DataFrame) -> DataFrame:
    """Add ``score`` to rows with a ``url`` and ``allow``, the decision on it or null. Rows come from a stored table."""
    total = decided.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    chunks = max(int(decided.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // CHUNK_BYTES)
    # by row number, as one URL may fill much of the table; copies share a half
    rows = decided.withColumns({"chunk": F.pmod(F.xxhash64("row"), F.lit(chunks)),
                                "half": F.pmod(F.xxhash64(F.coalesce("url", F.lit(""))), F.lit(2))})
    asked = rows.select("chunk", "url", "allow", "half").groupBy("chunk").applyInArrow(
        _ask, "chunk long, gram long, " + ", ".join(f"{c} long" for c in _COUNTS))
    everywhere = Window.partitionBy("gram")
    known = asked.select("chunk", "gram", *(F.sum(c).over(everywhere).alias(c) for c in _COUNTS)).where(
        " + ".join(_COUNTS) + " > 0")

    names = decided.columns

    def score(urls: pa.Table, known: pa.Table) -> pa.Table:
        found = _score(urls, known) if urls.num_rows else np.zeros(0)
        return urls.select(names).append_column("score", pa.array(found))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in decided.schema.fields)
    return rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, f"{fields}, score double")


def cut_off(scored: DataFrame) -> float:
    """The score from which URLs are allowed: the one with the smallest error rates on decided URLs.

    Without both kinds of decided URLs there is nothing to compare, and every score is allowed.
    """
    step = F.round(F.greatest(F.least("score", F.lit(WIDEST)), F.lit(-WIDEST)) * STEPS).cast("int")
    counts = np.zeros((2, 2 * WIDEST * STEPS + 2))
    for r in scored.where("allow IS NOT NULL").groupBy("allow", step.alias("step")).count().collect():  # one row per step
        counts[int(r.allow), r.step + WIDEST * STEPS + 1] = r["count"]
    if not counts.sum(axis=1).all():
        return float("-inf")
    below = counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)
    errors = below[1] + 1 - below[0]  # allowed URLs below the cut-off and blocked ones above
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return (float(best[len(best) // 2]) - WIDEST * STEPS - 0.5) / STEPS


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``pages``: ``key, host, path, rule, verdict, score``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, whose name is in ``rule``,
    else that of the language models. ``score`` is how far the URL lies above the cut-off. A null URL
    counts as empty; it and one without ``://`` have an empty host and path. Rows may repeat and keys be null.
    """
    address = F.col(url)
    parsed = pages.select(F.col(key).alias("key"), address.alias("url"), host_of(address).alias("host"), path_of(address).alias("path"))
    fitting = parsed.withColumn("fitting", longest_rule(F.col("host"), F.col("path"), rules))
    decided = stored(fitting.select("key", "url", "host", "path", F.col("fitting.name").alias("rule"), F.col("fitting.allow").alias("allow"),
                                    F.monotonically_increasing_id().alias("row")), "decided_urls")
    scored = stored(scored_urls(decided).drop("url", "row"), "scored_urls")
    cut = cut_off(scored)
    allowed = F.coalesce("allow", F.col("score") >= cut)
    return scored.select("key", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"),
                         (F.col("score") - cut).alias("score"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumnRenamed("key", "page_id")
