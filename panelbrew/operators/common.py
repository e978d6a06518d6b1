"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbrew.functions.columns import as_double


def stack_rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide row into one row per struct (a column-wise unpivot)."""
    return one_row.select(F.inline(F.array(*structs)))


def numeric_long(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form ``(col, value)`` of numeric columns as double, NaN as null.

    ``keep`` columns are carried along on every output row. The explosion happens map
    side, before any aggregation, so its cost is one pass over the input.
    """
    keep = keep or []
    if not cols:
        fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep)
        schema = (fields + ", " if fields else "") + "col string, value double"
        return df.sparkSession.createDataFrame([], schema)
    structs = [F.struct(F.lit(c).alias("col"), as_double(df, c).alias("value")) for c in cols]
    return df.select(*keep, F.inline(F.array(*structs)))


def string_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form ``(col, value)`` of string columns."""
    if not cols:
        return df.sparkSession.createDataFrame([], "col string, value string")
    structs = [F.struct(F.lit(c).alias("col"), F.col(c).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*structs)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; right's keys are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how=how) if keys else left.join(renamed, how=how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_table_name(df: DataFrame, name: str, column: str = "table_name") -> DataFrame:
    return df.select(F.lit(name).alias(column), "*")
