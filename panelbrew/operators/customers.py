"""Reports on customers: one resolved master row each, assortments, cohorts, growth by outlet type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelbrew.functions.columns import exact_sum, finite, finite_or_null
from panelbrew.functions.periods import index_to_period, month_index, valid_period
from panelbrew.operators.common import join_null_safe
from panelbrew.operators.enrich import broadcast_if_small
from panelbrew.operators.quantiles import exact_quantiles
from panelbrew.session import output_dir
from panelbrew.sources.sinks import write_and_read


def tidy_text(col: Column) -> Column:
    """Text in upper case without spaces around it; blank text is null."""
    tidy = F.upper(F.trim(col))
    return F.when(tidy != "", tidy)


def resolve_rows(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; a column keeps its value where the key's rows agree on it, else null.

    Text is compared by :func:`tidy_text` and nulls don't count. The lowest and the highest value
    tell whether there is none, one or several, so a key with many rows needs no more memory than
    one with two. ``conflicts`` names the columns with several values, ``n_rows`` counts the rows.
    """
    fields = [f for f in rows.schema.fields if f.name != key]
    values = {f.name: tidy_text(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name) for f in fields}
    merged = rows.groupBy(key).agg(F.count("*").alias("n_rows"), *(F.min(v).alias(f"low_{c}") for c, v in values.items()),
                                   *(F.max(v).alias(f"high_{c}") for c, v in values.items()))
    several = {c: F.col(f"low_{c}") < F.col(f"high_{c}") for c in values}
    return merged.select(key, *(F.when(~several[c], F.col(f"low_{c}")).alias(c) for c in values),
                         F.concat_ws(",", *(F.when(several[c], c) for c in values)).alias("conflicts"), "n_rows")


def customer_segments(customers: DataFrame) -> DataFrame:
    """Each different ``id_cliente, segmento`` of the master, without blank segments."""
    return customers.select("id_cliente", tidy_text(F.col("segmento")).alias("segmento")).where("segmento IS NOT NULL").distinct()


def assortment_gaps(sales: DataFrame, customers: DataFrame, gaps: int = 5) -> DataFrame:
    """The ``gaps`` products most bought in a buyer's segment that it doesn't buy, most buyers first.

    A segment's products are ranked once. If a buyer's own products there have ranks r1 < r2 < ..., then
    ``r_i - i`` products that it lacks come before its i-th, so its k-th gap has rank k plus the number
    of own products with ``r_i - i < k``. That takes one row per purchase and none per missing product.
    """
    bought = (sales.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente", "id_sku_venta")
              .agg(exact_sum(F.col("liq_um")).alias("volume")).where("volume > 0").drop("volume"))
    purchases = bought.join(customer_segments(customers), "id_cliente")
    buyers = purchases.select("segmento", "id_cliente").distinct().groupBy("segmento").agg(F.count("*").alias("n_segment"))
    ranks = purchases.groupBy("segmento", "id_sku_venta").agg(F.count("*").alias("n_buyers")).withColumn(
        "place", F.row_number().over(Window.partitionBy("segmento").orderBy(F.desc("n_buyers"), "id_sku_venta")))
    spark = sales.sparkSession  # stored, as it is read three times
    ranks = broadcast_if_small(write_and_read(spark, ranks.join(buyers, "segmento"), output_dir(spark, "segment_products")))
    own = Window.partitionBy("id_cliente", "segmento").orderBy("place")
    lacking = purchases.join(ranks.select("segmento", "id_sku_venta", "place"), ["segmento", "id_sku_venta"]).withColumn(
        "before", F.col("place") - F.row_number().over(own))
    skipped = F.array(*(F.count_if(F.col("before") < k) for k in range(1, gaps + 1)))
    wanted = (lacking.groupBy("id_cliente", "segmento").agg(skipped.alias("skipped"))
              .select("id_cliente", "segmento", F.posexplode("skipped").alias("k", "skipped"))
              .select("id_cliente", "segmento", (F.col("k") + 1).alias("rank"), (F.col("k") + 1 + F.col("skipped")).alias("place")))
    return wanted.join(ranks, ["segmento", "place"]).select(
        "id_cliente", "segmento", "rank", "id_sku_venta", "n_buyers", (F.col("n_buyers") / F.col("n_segment")).alias("penetration"))


def cohort_retention(panel: DataFrame) -> DataFrame:
    """Active customers and volume of each cohort, by months since its first purchase.

    ``panel`` has the net ``volumen`` per category, customer and valid month. A cohort is all customers of
    a category whose first month with a positive volume is the same.
    """
    month = month_index(F.col("id_periodo"))
    buying = panel.where("volumen > 0").withColumn("month", month)
    first = F.min("month").over(Window.partitionBy("id_categoria", "id_cliente"))
    counted = (buying.withColumn("first", first).groupBy("id_categoria", "first", (F.col("month") - F.col("first")).alias("months_since"))
               .agg(F.count("*").alias("n_active"), F.sum("volumen").alias("volume")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("id_categoria", "first"))
    return counted.withColumn("n_customers", size).select(
        "id_categoria", index_to_period(F.col("first")).alias("cohort"), "months_since", "n_customers", "n_active",
        (F.col("n_active") / F.col("n_customers")).alias("retention"), "volume")


def growth_bridge(sales: DataFrame) -> DataFrame:
    """Change of each category's yearly volume, split by what its customers did.

    Every customer's year counts as the later one of a pair and as the earlier one of the next, so two
    years are compared without a join. Rows without a customer are one part of their own.
    """
    year = F.floor(F.col("id_periodo") / 100).cast("int")
    yearly = (sales.where(valid_period(F.col("id_periodo"))).groupBy("id_categoria", "id_cliente", year.alias("year"))
              .agg(F.coalesce(exact_sum(finite_or_null(F.col("liq_um"))), F.lit(0.0)).alias("volume")))
    roles = F.array(F.struct(F.col("year"), F.col("volume").alias("after"), F.lit(None).cast("double").alias("before")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("after"), F.col("volume").alias("before")))
    pairs = (yearly.select("id_categoria", "id_cliente", F.inline(roles)).groupBy("id_categoria", "id_cliente", "year")
             .agg(F.max("after").alias("after"), F.max("before").alias("before")))
    after, before = F.col("after"), F.col("before")
    change = F.coalesce(after, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))
    known = F.col("id_cliente").isNotNull()
    parts = {"gained": known & before.isNull(), "lost": known & after.isNull(), "grown": known & (after > before),
             "shrunk": known & (after < before), "unassigned": ~known}
    kinds = {"n_gained": parts["gained"], "n_lost": parts["lost"], "n_kept": known & after.isNotNull() & before.isNotNull()}
    total = pairs.groupBy("id_categoria", "year").agg(
        F.sum("before").alias("volume_before"), F.sum("after").alias("volume"),
        *(F.coalesce(F.sum(F.when(which, change)), F.lit(0.0)).alias(name) for name, which in parts.items()),
        *(F.count_if(which).alias(name) for name, which in kinds.items()))
    # a sum is null exactly if the category has no row in that year
    return total.where("volume_before IS NOT NULL AND volume IS NOT NULL")


def wealth_band(index: Column) -> Column:
    """1 to 5 by fifths of the socio-economic index from 0 to 1; null if it is unknown."""
    known = F.when(~F.isnan(index), index)
    return F.when(known < 0.2, 1).when(known < 0.4, 2).when(known < 0.6, 3).when(known < 0.8, 4).when(known >= 0.8, 5)


def segment_growth(panel: DataFrame, customers: DataFrame, districts: DataFrame) -> DataFrame:
    """Purchase frequency and growth per segment, channel and wealth band of the district.

    ``panel`` has ``volumen_sem``, ``volumen_sem_dif6_fut`` and ``F_12m`` per customer and month. A customer
    whose master or district rows differ belongs to each of their groups, once; copies add nothing.
    """
    groups = ["segmento", "canal", "gse_band"]
    bands = districts.select("id_barrio", wealth_band(F.col("indice_gse")).alias("gse_band")).distinct()
    member = (customers.select("id_cliente", "id_barrio", *(tidy_text(F.col(c)).alias(c) for c in groups[:2])).distinct()
              .join(broadcast_if_small(bands), "id_barrio", "left").select("id_cliente", *groups).distinct())
    growth = F.col("volumen_sem_dif6_fut")
    rows = panel.select("id_cliente", "F_12m", finite_or_null(growth).alias("growth"),
                        F.when(finite(growth), F.col("volumen_sem")).alias("base")).join(member, "id_cliente", "left")
    # customers first: their number needs no distinct count, and a large group is spread over many tasks
    each = rows.groupBy(*groups, "id_cliente").agg(F.count("*").alias("rows"), F.sum("F_12m").alias("frequency"),
                                                   F.count("growth").alias("targets"), F.sum("growth").alias("growth"), F.sum("base").alias("base"))
    sums = each.groupBy(*groups).agg(
        F.count("*").alias("n_customers"), F.sum("rows").alias("n_rows"), (F.sum("frequency") / F.sum("rows")).alias("mean_frequency"),
        F.sum("targets").alias("n_targets"), F.try_divide(F.sum("growth"), F.sum("targets")).alias("mean_growth"),
        F.when(F.sum("base") > 0, F.sum("growth") / F.sum("base")).alias("growth_rate"))
    medians = exact_quantiles(rows.select(*groups, F.col("growth").alias("value")), groups, {"median_growth": 0.5})
    return join_null_safe(sums, medians, groups, "left").select(
        *groups, "n_customers", "n_rows", "mean_frequency", "n_targets", "mean_growth", "median_growth", "growth_rate")
