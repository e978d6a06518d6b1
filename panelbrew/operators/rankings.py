"""Customers compared with each other: volume classes per year and potential against peers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_parts, exact_sum, finite_or_null
from panelbrew.functions.periods import month_index, valid_period
from panelbrew.operators.common import join_null_safe
from panelbrew.operators.customers import tidy_text, wealth_band
from panelbrew.operators.enrich import broadcast_if_small
from panelbrew.operators.quantiles import exact_quantiles
from panelbrew.session import output_dir
from panelbrew.sources.sinks import write_and_read

# Leaves room for a product with a one-digit share within Spark's 38 digits.
_VOLUME = "decimal(36,10)"
# Volume share of the higher-ranked customers below which a customer is in class A or B.
CLASS_A, CLASS_B = Decimal("0.8"), Decimal("0.95")


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank, cumulative share and class of each customer and year, and the class of the year before.

    Customers are dealt out in ranges sorted by year and volume. Each range ranks its own and adds what the
    year's earlier ranges hold, so no task sorts a whole year.
    """
    spark = sales.sparkSession
    year = F.floor(F.col("id_periodo") / 100).cast("int")
    volume, _ = exact_parts(finite_or_null(F.col("liq_um")))
    yearly = (sales.where(F.col("id_cliente").isNotNull() & valid_period(F.col("id_periodo")))
              .groupBy("id_cliente", year.alias("year")).agg(volume.cast(_VOLUME).alias("exact")).where("exact > 0"))
    ranged = yearly.repartitionByRange("year", F.desc("exact"), "id_cliente").withColumn("part", F.spark_partition_id())
    ranged = write_and_read(spark, ranged, output_dir(spark, "ranked_customers"))
    whole = Window.partitionBy("year")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("year", "part").agg(F.count("*").alias("n"), F.sum("exact").alias("held")).select(
        "year", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).cast(_VOLUME).alias("held_before"),
        F.sum("held").over(whole).cast(_VOLUME).alias("total"))
    own = Window.partitionBy("year", "part").orderBy(F.desc("exact"), "id_cliente")
    running = F.sum("exact").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(_VOLUME)
    ranked = ranged.join(parts, ["year", "part"]).select(
        "id_cliente", "year", "exact", "total", (F.col("n_before") + F.row_number().over(own)).alias("rank"),
        (F.col("held_before") + running).cast(_VOLUME).alias("upto"))
    above, total = F.col("upto") - F.col("exact"), F.col("total")
    classed = ranked.withColumn("class", F.when(above < total * F.lit(CLASS_A), "A").when(above < total * F.lit(CLASS_B).cast("decimal(2,2)"), "B").otherwise("C"))
    years = Window.partitionBy("id_cliente").orderBy("year")
    return classed.select(
        "id_cliente", "year", F.col("exact").cast("double").alias("volume"), "rank",
        (F.col("upto").cast("double") / total.cast("double")).alias("cum_share"), "class",
        F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("class").over(years)).alias("class_before"))


def peer_potential(sales: DataFrame, customers: DataFrame, districts: DataFrame, months: int = 12) -> DataFrame:
    """Volume that each buyer lacks to the 75th percentile of outlets of its segment and district wealth.

    ``sales`` are lines of real months; the last ``months`` of them count. A buyer whose master or district
    rows differ belongs to each of their groups, once; copies add nothing.
    """
    spark = sales.sparkSession
    month, groups = month_index(F.col("id_periodo")), ["segmento", "gse_band"]
    lines = sales.where(F.col("id_cliente").isNotNull())
    last = lines.agg(F.max(month)).first()[0] or 0
    bought = (lines.where(month > last - months).groupBy("id_cliente")
              .agg(exact_sum(finite_or_null(F.col("liq_um"))).alias("volume")).where("volume > 0"))
    bands = districts.select("id_barrio", wealth_band(F.col("indice_gse")).alias("gse_band")).distinct()
    member = (customers.select("id_cliente", "id_barrio", tidy_text(F.col("segmento")).alias("segmento")).distinct()
              .join(broadcast_if_small(bands), "id_barrio", "left").select("id_cliente", *groups).distinct())
    buyers = write_and_read(spark, bought.join(member, "id_cliente", "left"), output_dir(spark, "buyers_by_group"))
    peers = join_null_safe(buyers.groupBy(*groups).agg(F.count("*").alias("n_peers")),
                           exact_quantiles(buyers.select(*groups, F.col("volume").alias("value")), groups, {"benchmark": 0.75}), groups)
    return join_null_safe(buyers, broadcast_if_small(peers), groups).select(
        "id_cliente", *groups, "volume", "n_peers", "benchmark", F.greatest(F.col("benchmark") - F.col("volume"), F.lit(0.0)).alias("potential"))
