"""Per-column audit table: dictionary, descriptive statistics, moments and IQR fences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbrew.functions.columns import finite_or_null, numeric_columns, round_half_even
from panelbrew.operators import quality as qa
from panelbrew.operators import stats as st

def audit_columns(df: DataFrame, k: float = 1.5) -> DataFrame:
    """One row per column: type, distinct count, null share and, for numeric columns,
    count, mean, std, min, quartiles, max, skew, kurtosis, fences and outliers."""
    cols = numeric_columns(df.schema)
    dictionary = qa.data_dictionary(df)
    order = {c: i for i, c in enumerate(df.columns)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    m = st.moments(df, cols)
    n = F.col("count").cast("double")
    # an all-null column has no statistics at all, its count included
    shape = m.select("col", F.when(F.col("count") > 0, F.col("count")).alias("count"),
                     *[finite_or_null(F.col(c)).alias(c) for c in ("mean", "std", "min", "max")],
                     st.corrected_skew(n, F.col("_g1"), F.col("_sd_pop")).alias("skew"),
                     st.corrected_kurtosis(n, F.col("_g2"), F.col("_sd_pop")).alias("kurtosis"))
    fences = st.iqr_outliers(df, cols, k, extra={"median": 0.5}).select(
        "col", "q1", "median", "q3", "lower", "upper", "outliers",
        round_half_even(F.col("outliers") * 100.0 / F.col("count"), 2).alias("pct_outliers"))
    out = (dictionary.join(F.broadcast(shape), on="col", how="left")
                     .join(F.broadcast(fences), on="col", how="left"))
    out = out.withColumn("_pos", pos[F.col("col")]).orderBy("_pos")
    return out.select("col", "dtype", "nunique", "null_pct", "count", "mean", "std", "min",
                      *[finite_or_null(F.col(c)).alias(c) for c in ("q1", "median", "q3")], "max",
                      "skew", "kurtosis", finite_or_null(F.col("lower")).alias("lower"),
                      finite_or_null(F.col("upper")).alias("upper"), "outliers", "pct_outliers")
