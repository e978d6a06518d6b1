"""Catalog and data-quality audit operators (exact counts, never catalog estimates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelbrew.functions.columns import (
    ddl_name,
    exact_sum,
    is_floating,
    missing,
    normalized_zero,
    round_half_even,
    type_family,
    value_or_null,
)
from panelbrew.operators.common import stack_rows, union_all


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and bytes of data files per table, largest first.

    ``tables`` must be direct file scans: the sizes come from the hidden ``_metadata``
    column, aggregated in the same pass that counts the rows.
    """
    frames = []
    for name, df in tables.items():
        per_file = (df.select(F.col("_metadata.file_path").alias("path"),
                              F.col("_metadata.file_size").alias("size"))
                      .groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size")))
        frames.append(per_file.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size_bytes"),
        ).select(F.lit(name.lower()).alias("table_name"), "n_rows",
                 F.lit(len(df.columns)).cast("int").alias("n_columns"), "size_bytes"))
    return union_all(frames).orderBy(F.desc("size_bytes"), "table_name")


CENSUS_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("n_columns", IntegerType()),
    StructField("n_text", IntegerType()), StructField("n_numeric", IntegerType()),
    StructField("n_datetime", IntegerType()), StructField("n_boolean", IntegerType()),
])


def type_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Column counts by type family per table, from the declared schemas."""
    rows = []
    for name, df in tables.items():
        families = [type_family(f.dataType) for f in df.schema.fields]
        rows.append((name.lower(), len(families), families.count("text"), families.count("numeric"),
                     families.count("datetime"), families.count("boolean")))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def column_nulls(df: DataFrame) -> DataFrame:
    """Per column in order: position, name, DDL type, rows and null count (NaN as null).

    One aggregate pass over the table, then an unpivot of the single result row.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    structs = [F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(c).alias("column_name"),
                        F.lit(ddl_name(df.schema[c].dataType)).alias("data_type"),
                        F.col("_n").cast("bigint").alias("n_rows"),
                        F.col(f"_m{i}").cast("bigint").alias("n_nulls"))
               for i, c in enumerate(df.columns)]
    return stack_rows(df.agg(*aggs), structs)


def sales_column_nulls(df: DataFrame) -> DataFrame:
    """Null audit with the percentage rounded half away from zero to 2 decimals."""
    return column_nulls(df).withColumn(
        "pct_null", F.round(F.try_divide(F.col("n_nulls") * 100.0, F.col("n_rows")), 2))


def null_fractions(df: DataFrame) -> DataFrame:
    """Per column: position, name, rows, nulls and the null fraction."""
    return (column_nulls(df).withColumnRenamed("column_name", "col")
            .withColumn("null_frac", F.try_divide(F.col("n_nulls").cast("double"), F.col("n_rows"))))


def overview(df: DataFrame, dataset: str) -> DataFrame:
    """Shape and per-column DDL type and non-null count (NaN counts as missing)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(~missing(df, c)).alias(f"_v{i}") for i, c in enumerate(df.columns)]
    structs = [F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("col"),
                        F.lit(ddl_name(df.schema[c].dataType)).alias("dtype"),
                        F.col("_n").cast("bigint").alias("n_rows"),
                        F.lit(len(df.columns)).cast("int").alias("n_columns"),
                        F.col(f"_v{i}").cast("bigint").alias("non_null"))
               for i, c in enumerate(df.columns)]
    return stack_rows(df.agg(*aggs), structs)


def distinct_value(df: DataFrame, name: str):
    """The value compared for distinct counts: NaN as null, -0.0 equal to 0.0."""
    col = value_or_null(df, name)
    return normalized_zero(col) if is_floating(df.schema[name].dataType) else col


def distinct_counts(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct non-null values per column: ``(col, n_distinct)``.

    Exact counts run one single-column ``distinct`` per column in one job; each branch
    scans only its own column and aggregates in two stages, so no row is copied once per
    column. ``approximate=True`` uses HyperLogLog++ sketches with relative standard
    deviation ``rsd`` instead: one pass, fixed memory per column at any size.
    """
    if approximate:
        aggs = [F.approx_count_distinct(distinct_value(df, c), rsd).alias(f"_d{i}") for i, c in enumerate(df.columns)]
        structs = [F.struct(F.lit(c).alias("col"), F.col(f"_d{i}").cast("bigint").alias("n_distinct"))
                   for i, c in enumerate(df.columns)]
        return stack_rows(df.agg(*aggs), structs)
    branches = []
    for c in df.columns:
        values = df.select(distinct_value(df, c).alias("v")).where(F.col("v").isNotNull()).distinct()
        branches.append(values.agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
                              .select(F.lit(c).alias("col"), "n_distinct"))
    return union_all(branches)


def data_dictionary(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: DDL type, distinct non-null values and null percentage (half to even)."""
    nulls = column_nulls(df).select(
        F.col("column_name").alias("col"), "position", "data_type",
        round_half_even(F.try_divide(F.col("n_nulls") * 100.0, F.col("n_rows")), 2).alias("null_pct"))
    distinct_name = "approx_nunique" if approximate else "nunique"
    distinct_type = "double" if approximate else "bigint"
    counts = distinct_counts(df, approximate, rsd)
    # both sides have one row per column of the table
    out = nulls.join(F.broadcast(counts), on="col")
    return out.orderBy("position").select(
        "col", F.col("data_type").alias("dtype"), F.col("n_distinct").cast(distinct_type).alias(distinct_name),
        "null_pct")


def top_missing(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with the highest null fraction, ties by column name."""
    ranked = null_fractions(df).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("null_frac"), F.asc("col"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("col", "rank", "null_frac")


def domain_check(df: DataFrame, col: str = "liq_um", lower: float = 0.0,
                 by: list[str] | None = None) -> DataFrame | None:
    """Values below ``lower``, and the smallest and largest value; None if ``col`` is absent."""
    if col not in df.columns:
        return None
    value = value_or_null(df, col)
    aggs = [F.count_if(F.col(col) < lower).cast("bigint").alias("n_negative"),
            F.min(value).alias(f"min_{col}"), F.max(value).alias(f"max_{col}")]
    return df.groupBy(*(by or [])).agg(*aggs)


def duplicate_keys(df: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame | None:
    """Rows beyond the first per key (null keys equal), and keys seen twice or more.

    Counting runs as a partial aggregate per key, so a key holding a large share of the
    rows is combined map side. None when a key column is absent.
    """
    if any(k not in df.columns for k in keys):
        return None
    by = by or []
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.groupBy(*by).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
        F.count_if(F.col("_c") > 1).cast("bigint").alias("n_keys_repeated"),
    )


def exact_repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first per whole-row value (nulls equal, NaN equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
              .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("n_exact_repeats")))


def negative_summary(df: DataFrame, col: str = "liq_um") -> DataFrame:
    """Count, share of all rows and exact sum of negative values."""
    negative = F.col(col) < 0
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(negative).cast("bigint").alias("n_negative"),
        F.coalesce(exact_sum(F.when(negative, F.col(col))), F.lit(0.0)).alias("sum_negative"),
    ).select("n_rows", "n_negative",
             F.try_divide(F.col("n_negative") * 100.0, F.col("n_rows")).alias("pct_negative"),
             "sum_negative")


def negative_by_group(df: DataFrame, by: str = "tipo_mix", col: str = "liq_um") -> DataFrame:
    """Per group of non-null ``by``: sum, most negative, closest to zero and count of negatives."""
    rows = df.where((F.col(col) < 0) & F.col(by).isNotNull())
    return rows.groupBy(by).agg(
        exact_sum(F.col(col)).alias(f"sum_{col}"),
        F.min(col).alias(f"min_{col}"),
        F.max(col).alias(f"max_{col}"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def negative_rows(df: DataFrame, col: str = "liq_um") -> DataFrame:
    """Every row whose value is below zero (null and NaN excluded), repeats kept."""
    return df.where(F.col(col) < 0)


def dangling_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, relation: str) -> DataFrame:
    """Referencing rows whose key the referenced table lacks.

    The fact is first reduced to one row per key with its row count (a partial aggregate,
    so a hot key costs nothing extra), then matched against the distinct dimension keys.
    """
    per_key = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
              .withColumn("_hit", F.lit(True))
    joined = per_key.join(keys, on="_k", how="left")
    present = F.col("_k").isNotNull()
    lost = present & F.col("_hit").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(present, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(lost, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_missing_rows"),
        F.count_if(lost).cast("bigint").alias("n_missing_keys"),
        F.coalesce(F.sum(F.when(~present, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_null_rows"),
    ).select(F.lit(relation).alias("relation"), "*")


def duplicate_rows(df: DataFrame, k: int = 10) -> DataFrame:
    """Whole rows seen twice or more, most repeated first (ties by values, nulls first)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") >= 2)
    order = [F.desc("n")] + [F.asc_nulls_first(c) for c in df.columns]
    top = groups.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
              .select("rank", *df.columns, "n")


