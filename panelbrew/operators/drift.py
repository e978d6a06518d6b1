"""Month-over-month drift of every column of a monthly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbrew.functions.columns import as_double, finite_or_null, is_numeric, missing
from panelbrew.functions.periods import month_index, valid_period
from panelbrew.operators.common import join_null_safe, stack_rows
from panelbrew.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def column_drift(table: DataFrame, keys: tuple[str, ...], codes: tuple[str, ...] = (), period: str = "id_periodo") -> DataFrame:
    """Null share, mean and quartiles of each column per month, and their change since the month before.

    ``keys`` are no features; ``codes`` are numbers without a meaningful mean, of which, as of text, only the
    null share is reported. Values that aren't finite count in neither mean nor quartiles. A change is null
    without the calendar month before, and for periods that are no months. ``table`` is read three times.
    """
    features = [f for f in table.schema.fields if f.name not in keys]
    measures = {f.name for f in features if is_numeric(f.dataType) and f.name not in codes}

    def value(name: str):
        return finite_or_null(as_double(table, name)) if name in measures else F.lit(None).cast("double")

    # a row per month holds all columns, so the table needs no copy of its rows for each of them
    wide = table.groupBy(period).agg(F.count("*").alias("n_rows"), *(
        F.struct(F.avg(missing(table, f.name).cast("int")).alias("null_frac"), F.avg(value(f.name)).alias("mean")).alias(f"_{k}")
        for k, f in enumerate(features)))
    each = stack_rows(wide, [F.struct(F.lit(f.name).alias("feature"), F.col(period), F.col("n_rows"), F.col(f"_{k}.null_frac"),
                                      F.col(f"_{k}.mean")) for k, f in enumerate(features)])
    values = table.select(period, F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), value(c).alias("value"))
                                                     for c in sorted(measures)))))
    stats = join_null_safe(each, exact_quantiles(values, ["feature", period], QUARTILES), ["feature", period], "left")
    month = F.when(valid_period(F.col(period)), month_index(F.col(period)))
    earlier = Window.partitionBy("feature").orderBy("_month")  # one row per month
    follows = F.col("_month") - F.lag("_month").over(earlier) == 1
    measured = ("null_frac", "mean", *QUARTILES)
    return stats.withColumn("_month", month).select(
        "feature", period, "n_rows", *measured, *(F.when(follows, F.col(c) - F.lag(c).over(earlier)).alias(f"{c}_change") for c in measured))
