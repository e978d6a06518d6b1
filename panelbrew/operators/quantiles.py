"""Exact and approximate quantiles per group.

Exact quantiles use linear interpolation between order statistics (position p(n - 1),
0-based, in sorted order), as pandas, NumPy and DuckDB's ``quantile_cont`` do. A sketch
tells roughly where they lie, and only the values around them are sorted. Where value counts
exist already, a running count over them locates each position (see :func:`running_counts`).
``approx_quantiles`` uses Spark's Greenwald-Khanna sketch for fixed memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbrew.operators.common import join_null_safe
from panelbrew.session import output_dir
from panelbrew.sources.sinks import write_and_read


def value_counts(long_df: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """Occurrences of each non-null value per group: ``groups + [value, '_c']``."""
    return (long_df.where(F.col(value).isNotNull())
                   .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once; Spark then knows its size and sends a small table to every task."""
    return write_and_read(df.sparkSession, df, output_dir(df.sparkSession, name))


def running_counts(counts: DataFrame, groups: list[str], value: str = "value", weight: str = "_c") -> DataFrame:
    """Add ``_hi`` (total weight of values <= this one) and ``_n`` (group total) to value counts.

    ``counts`` has one row per group and distinct value. All rows are dealt out in sorted ranges, so no task
    holds a large group. A range sorts its own values and adds what the group's earlier ranges hold.
    """
    ranged = _stored(counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()), "ranged_counts")
    totals = ranged.groupBy(*groups, "_range").agg(F.sum(weight).alias("_total"))
    group = Window.partitionBy(*groups)
    earlier = F.sum("_total").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = _stored(totals.select(*groups, "_range", F.coalesce(earlier, F.lit(0)).alias("_before"),
                                    F.sum("_total").over(group).alias("_n")), "range_offsets")
    own = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return join_null_safe(ranged, offsets, [*groups, "_range"]).select(
        *counts.columns, (F.col("_before") + F.sum(weight).over(own)).alias("_hi"), "_n")


def ranked_values(long_df: DataFrame, groups: list[str]) -> DataFrame:
    """Stored value counts with running totals, from which any number of reports are read.

    The values are read and sorted once; each quantile is then a lookup.
    """
    return _stored(running_counts(value_counts(long_df, groups), groups), "ranked_values")


def finite_ranks(ranked: DataFrame, groups: list[str]) -> DataFrame:
    """``ranked_values`` as they are without the infinite values."""
    infinite = F.abs("value") == float("inf")
    edges = ranked.where(infinite).groupBy(*groups).agg(
        F.sum(F.when(F.col("value") < 0, F.col("_c")).otherwise(0)).alias("_below"), F.sum("_c").alias("_out"))
    # one row at most per group
    joined = join_null_safe(ranked.where(~infinite), edges, groups, "left")
    return joined.select(*groups, "value", "_c", (F.col("_hi") - F.coalesce("_below", F.lit(0))).alias("_hi"),
                         (F.col("_n") - F.coalesce("_out", F.lit(0))).alias("_n"))


def quantiles_from_counts(counts: DataFrame, groups: list[str], probs: dict[str, float],
                          value: str = "value") -> DataFrame:
    """Exact interpolated quantiles from ``value_counts`` output: one row per group."""
    return quantiles_from_ranks(running_counts(counts, groups, value), groups, probs, value)


def quantiles_from_ranks(cum: DataFrame, groups: list[str], probs: dict[str, float],
                         value: str = "value") -> DataFrame:
    """Exact interpolated quantiles from ``running_counts`` output: one row per group."""
    entries = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        first = F.col("_hi") - F.col("_c")
        entries.append(F.struct(
            F.lit(name).alias("_q"), pos.alias("_pos"),
            ((first <= lo) & (lo < F.col("_hi"))).alias("_has_lo"),
            ((first <= hi) & (hi < F.col("_hi"))).alias("_has_hi")))
    marks = cum.select(*groups, value, F.inline(F.array(*entries))).where("_has_lo OR _has_hi")
    per_q = marks.groupBy(*groups, "_q").agg(
        F.max(F.when(F.col("_has_lo"), F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_has_hi"), F.col(value))).alias("_hi_v"),
        F.max("_pos").alias("_pos"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    q = F.when(frac == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi_v") - F.col("_lo")) * frac)
    per_q = per_q.select(*groups, "_q", q.alias("_v"))
    return per_q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in probs])


def approx_quantiles(long_df: DataFrame, groups: list[str], probs: dict[str, float],
                     value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Quantiles taken from the data with rank error at most ``n / accuracy``."""
    names = list(probs)
    arr = F.percentile_approx(value, [float(probs[n]) for n in names], accuracy)
    out = long_df.where(F.col(value).isNotNull()).groupBy(*groups).agg(arr.alias("_qs"))
    return out.select(*groups, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])


# Rank error of the sketches that guide the selection, as 1 / SKETCH_ACCURACY of a group's values.
SKETCH_ACCURACY = 2_000


def exact_quantiles(long_df: DataFrame, groups: list[str], probs: dict[str, float], value: str = "value",
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group without sorting the values.

    A sketch first brackets every quantile between two values a few ranks apart. A second pass counts what
    lies below a bracket as one number and keeps only the values inside, so about ``8 / accuracy`` of a
    group's values are sorted, whatever its size. Nulls are ignored; ``long_df`` is read twice.
    """
    reach = 3 / accuracy
    known = long_df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_x"))
    edges = [edge for p in probs.values() for edge in (max(p - reach, 0.0), min(p + reach, 1.0))]
    sketches = known.groupBy(*groups).agg(F.count("*").alias("_n"), F.percentile_approx("_x", edges, accuracy).alias("_edges"))
    bracketed = join_null_safe(known, _stored(sketches, "quantile_sketches"), groups)
    short = F.col("_n") <= 2 * accuracy  # a bracket would be narrower than a rank
    entries = [F.struct(F.lit(name).alias("_q"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("_pos"),
                        F.when(short | (F.col("_x") >= F.col("_edges")[2 * k]), F.col("_x")).alias("_v"),
                        (short | (F.col("_x") <= F.col("_edges")[2 * k + 1])).alias("_near"))
               for k, (name, p) in enumerate(probs.items())]
    counts = (bracketed.select(*groups, F.inline(F.array(*entries))).where("_near")
              .groupBy(*groups, "_q", "_pos", "_v").agg(F.count("*").alias("_c")))
    ordered = Window.partitionBy(*groups, "_q").orderBy(F.col("_v").asc_nulls_first())
    upto = counts.withColumn("_hi", F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_hi") - F.col("_c") <= rank) & (rank < F.col("_hi")), F.col("_v")))

    found = upto.groupBy(*groups, "_q", "_pos").agg(at(F.floor("_pos")).alias("_low"), at(F.ceil("_pos")).alias("_high"))
    share = F.col("_pos") - F.floor("_pos")
    inside = F.col("_low").isNotNull() & F.col("_high").isNotNull()
    between = F.when(share == 0, F.col("_low")).otherwise(F.col("_low") + (F.col("_high") - F.col("_low")) * share)
    each = found.withColumn("_v", F.when(inside, between).otherwise(F.raise_error(F.lit("a quantile lies outside its bracket"))))
    return each.groupBy(*groups).agg(*(F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in probs))
