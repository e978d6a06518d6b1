"""Monthly volume split into trend, season and remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_sum, finite_or_null
from panelbrew.functions.periods import index_to_period, month_index
from panelbrew.operators.common import join_null_safe
from panelbrew.operators.customers import tidy_text


def seasonal_decomposition(sales: DataFrame) -> DataFrame:
    """Trend, season and remainder of each mix's monthly volume, from its first to its last month.

    The trend is the centred mean of twelve months. Spelling variants of a mix count as one, and lines
    without a mix are a group. ``sales`` are lines of real months; after the first sum only months are left.
    """
    summed = sales.groupBy(tidy_text(F.col("tipo_mix")).alias("tipo_mix"), month_index(F.col("id_periodo")).alias("month")).agg(
        F.coalesce(exact_sum(finite_or_null(F.col("liq_um"))), F.lit(0.0)).alias("volume"))
    calendar = summed.groupBy("tipo_mix").agg(F.sequence(F.min("month"), F.max("month")).alias("months")).select(
        "tipo_mix", F.explode("months").alias("month"), F.lit(0.0).alias("volume"))
    monthly = summed.unionByName(calendar).groupBy("tipo_mix", "month").agg(F.sum("volume").alias("volume"))
    months = Window.partitionBy("tipo_mix").orderBy("month")
    inner, outer = (F.sum("volume").over(months.rowsBetween(-reach, reach)) for reach in (5, 6))
    full = F.count("*").over(months.rowsBetween(-6, 6)) == 13
    trended = monthly.withColumn("trend", F.when(full, (inner + outer) / 24)).withColumn("of_year", (F.col("month") - 1) % 12)
    mix = Window.partitionBy("tipo_mix")
    seasons = trended.groupBy("tipo_mix", "of_year").agg(F.avg(F.col("volume") - F.col("trend")).alias("mean")).select(
        "tipo_mix", "of_year", F.when(F.count("mean").over(mix) == 12, F.col("mean") - F.avg("mean").over(mix)).alias("season"))
    return join_null_safe(trended, seasons, ["tipo_mix", "of_year"]).select(
        "tipo_mix", index_to_period(F.col("month")).alias("id_periodo"), "volume", "trend", "season",
        (F.col("volume") - F.col("trend") - F.col("season")).alias("remainder"))
