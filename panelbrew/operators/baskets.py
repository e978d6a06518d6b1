"""Rules on products that are bought together.

Sets of products are counted on bits: each widely bought product has one bit per basket, and a set's
baskets are those where all its products' bits are on. A set can only be frequent if its parts are, so
the sets of each size come from those one smaller.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_sum, finite_or_null
from panelbrew.session import output_dir
from panelbrew.sources.sinks import write_and_read


# Sets whose bits a task holds at once.
SETS_AT_ONCE = 500


def basket_bits(baskets: DataFrame, products: list[int]) -> DataFrame:
    """One row ``bits`` per batch of baskets: for each of the ascending ``products``, which baskets hold it."""
    codes = np.array(products, np.int64)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["items"]
            basket = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
            item = held.flatten().to_numpy()
            place = np.minimum(np.searchsorted(codes, item), len(codes) - 1)
            known = codes[place] == item
            table = np.zeros((len(codes), len(held)), bool)
            table[place[known], basket[known]] = True
            yield pa.record_batch([pa.array([np.packbits(table, axis=1).tobytes()], pa.binary())], names=["bits"])

    return baskets.select("items").mapInArrow(mark, "bits binary")


def count_sets(bits: DataFrame, n_products: int, sets: list[tuple[int, ...]]) -> dict[int, int]:
    """Baskets that hold all products of a set, by the set's place in ``sets``; sets hold places of products."""
    members = np.array(sets)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(members), np.int64)
        for batch in batches:
            for packed in batch["bits"]:
                table = np.frombuffer(packed.as_buffer(), np.uint8).reshape(n_products, -1)
                for start in range(0, len(members), SETS_AT_ONCE):
                    some = members[start:start + SETS_AT_ONCE]
                    shared = table[some[:, 0]]
                    for column in some.T[1:]:
                        shared &= table[column]
                    n[start:start + SETS_AT_ONCE] += np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(n)
        yield pa.record_batch([found, n[found]], names=["place", "n"])

    return {r.place: r.n for r in bits.mapInArrow(add_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more product all of whose parts are among the ascending tuples ``sets``."""
    known, out = set(sets), []
    for start, group in groupby(sorted(sets), key=lambda s: s[:-1]):
        for pair in combinations([s[-1] for s in group], 2):
            larger = start + pair
            if all(larger[:i] + larger[i + 1:] in known for i in range(len(start))):
                out.append(larger)
    return out


def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """``items, freq`` of every set of products that at least ``needed`` baskets hold, whatever its size.

    ``baskets`` has arrays ``items`` without repeats. Only frequent sets and their counts reach the driver.
    """
    spark = baskets.sparkSession
    singles = (baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
               .where(F.col("n") >= needed).orderBy("product").collect())
    products = [r["product"] for r in singles]
    found = [([r["product"]], r["n"]) for r in singles]
    sets = larger_sets([(i,) for i in range(len(products))])
    if sets:
        bits = write_and_read(spark, basket_bits(baskets, products), output_dir(spark, "basket_bits"))
    while sets:
        counts = count_sets(bits, len(products), sets)
        frequent = [(s, counts[i]) for i, s in enumerate(sets) if counts.get(i, 0) >= needed]
        found += [([products[i] for i in s], n) for s, n in frequent]
        sets = larger_sets([s for s, _ in frequent])
    return spark.createDataFrame(found, "items array<bigint>, freq bigint")


def affinity_rules(sales: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Rules "baskets with these products also hold that one" for all sets in ``min_share`` of the baskets.

    A basket is what a customer buys in a month, net of returns. Frequent sets may have any size; a set of
    k products gives k rules. Without baskets there are no rules.
    """
    spark = sales.sparkSession
    bought = (sales.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente", "id_periodo", "id_sku_venta")
              .agg(exact_sum(finite_or_null(F.col("liq_um"))).alias("volume")).where("volume > 0"))
    baskets = write_and_read(spark, bought.groupBy("id_cliente", "id_periodo").agg(F.collect_list("id_sku_venta").alias("items")),
                             output_dir(spark, "baskets"))
    total = baskets.count()
    needed = max(1, math.ceil(Fraction(str(min_share)) * total))  # exact, where a product of floats may round up
    products = F.array_join(F.col("items").cast("array<string>"), ",").alias("products")
    sets = write_and_read(spark, frequent_sets(baskets, needed).select("items", products, "freq"),
                          output_dir(spark, "frequent_products"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_together"), F.explode("items").alias("consequent")).select(
        F.array_join(F.array_remove("items", F.col("consequent")).cast("array<string>"), ",").alias("antecedent"), "consequent", "n_together")
    before = sets.select(F.col("products").alias("antecedent"), F.col("freq").alias("n_before"))
    after = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_after"))
    confidence = F.col("n_together") / F.col("n_before")
    return rules.join(before, "antecedent").join(after, "consequent").select(
        "antecedent", "consequent", "n_together", (F.col("n_together") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_after") / F.lit(total))).alias("lift"))
