"""Ranges of a sorted key with near equal sizes, from a sample of the rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 20_011


def sampled_boundaries(rows: DataFrame, key: Column, size: Column, ranges: int, per_range: int = 64) -> np.ndarray:
    """Ascending keys that part ``rows`` into at most ``ranges`` ranges of near equal size.

    Rows are drawn with a chance in proportion to their size, so a few large rows weigh as
    much as many small ones. About ``ranges * per_range`` keys reach the driver, whatever
    the number of rows. ``key`` is a long without nulls, ``size`` a positive number.
    """
    sized = rows.select(key.alias("key"), size.cast("double").alias("size"))
    total = sized.agg(F.sum("size")).first()[0]
    if not total or ranges < 2:
        return np.zeros(0, np.int64)
    stride = total / (ranges * per_range)
    drawn = sized.where(F.rand(SEED) * stride < F.col("size")).toPandas().sort_values("key")
    if drawn.empty:
        return np.zeros(0, np.int64)
    share = np.cumsum(np.maximum(drawn["size"].to_numpy(), stride))
    at = np.searchsorted(share, share[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn["key"].to_numpy()[np.minimum(at, len(share) - 1)])


def range_of(key: Column, boundaries: np.ndarray) -> Column:
    """Number of the range that holds ``key``; a boundary belongs to the range above it."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(boundaries, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)


def range_count(spark, least: int) -> int:
    """Enough ranges to keep every shuffle partition busy."""
    return max(least, 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))
