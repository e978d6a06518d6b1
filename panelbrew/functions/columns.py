"""Type families, missing-value tests and exact sums as Spark column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Decimal type used for exact sums of hectolitre volumes (ten decimals, 28 integer digits).
EXACT_SUM_TYPE = DecimalType(38, 10)


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def is_integral(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType)


def type_family(dtype: DataType) -> str | None:
    """'text', 'numeric', 'datetime', 'boolean' or None for any other type."""
    if isinstance(dtype, StringType):
        return "text"
    if isinstance(dtype, NumericType):
        return "numeric"
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return "datetime"
    if isinstance(dtype, BooleanType):
        return "boolean"
    return None


def ddl_name(dtype: DataType) -> str:
    """Spark DDL type name: int, bigint, double, string, timestamp, ..."""
    return dtype.simpleString()


def numeric_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if is_numeric(f.dataType)]


def string_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating column."""
    col = F.col(name)
    if is_floating(df.schema[name].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def value_or_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null (other types unchanged)."""
    col = F.col(name)
    if is_floating(df.schema[name].dataType):
        return F.when(~F.isnan(col), col)
    return col


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN as null, for statistics over numeric columns."""
    return value_or_null(df, name).cast("double")


def finite(col: Column) -> Column:
    """True for values that are neither null, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_null(col: Column) -> Column:
    """The value when finite, else null."""
    return F.when(finite(col), col)


def normalized_zero(col: Column) -> Column:
    """Map -0.0 to 0.0 so the two zeros count as one value."""
    return F.when(col == 0, F.lit(0.0)).otherwise(col)


def exact_parts(col: Column) -> tuple[Column, Column]:
    """Sums of the finite values (decimal) and of the infinite ones (double), NaN ignored.

    Jobs that add to earlier sums keep both; :func:`exact_total` puts them together. Each is
    null when the group has no such value.
    """
    clean = F.when(~F.isnan(col), col)
    infinite = F.abs(clean) == F.lit(float("inf"))
    return F.sum(F.when(~infinite, clean).cast(EXACT_SUM_TYPE)), F.sum(F.when(infinite, clean))


def exact_total(finite_sum: Column, infinite_sum: Column) -> Column:
    """The sum as a double: infinite (or NaN, for both signs) as soon as a value is."""
    return F.coalesce(infinite_sum, finite_sum.cast("double"))


def exact_sum(col: Column) -> Column:
    """Sum of a double column without float rounding drift, nulls and NaN ignored.

    Finite values are summed as DECIMAL(38, 10), so the result does not depend on the
    order in which partitions are combined (a float sum can turn an exact zero into a
    tiny positive number and flip a purchase flag). Groups holding an infinite value
    sum to infinity or NaN. Null when the group has no value.
    """
    return exact_total(*exact_parts(col))


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero (SQL ``round``)."""
    return F.round(col, scale)


def round_half_even(col: Column, scale: int) -> Column:
    """Round half to even (Python / pandas ``round``)."""
    return F.bround(col, scale)


# Name fragments that mark identifier-like columns, excluded from measure charts.
MEASURE_EXCLUDE = ("id", "codigo", "sku", "liq_um")


def measure_columns(schema: StructType, exclude: tuple[str, ...] = MEASURE_EXCLUDE,
                    max_vars: int | None = None, whole_parts: bool = False) -> list[tuple[str, int]]:
    """Numeric columns treated as measures: ``[(name, 1-based position), ...]``.

    By default a column is left out when its lower-cased name contains any fragment of
    ``exclude`` as a substring (so ``densidad_hab`` is out, because it contains "id").
    ``whole_parts=True`` matches whole underscore-separated name parts instead.
    ``max_vars`` keeps only the first columns, for charts with limited room.
    """
    chosen = []
    for position, field in enumerate(schema.fields, start=1):
        if not is_numeric(field.dataType):
            continue
        name = field.name.lower()
        if whole_parts:
            parts = set(re.split(r"_+", name))
            hit = any(frag in parts or ("_" in frag and frag in name) for frag in exclude)
        else:
            hit = any(frag in name for frag in exclude)
        if not hit:
            chosen.append((field.name, position))
    return chosen[:max_vars]
