"""Per-customer monthly panel and its time-series features.

The panel has one row per customer and month present in the sales. Every feature is a
window over ``partitionBy(customer).orderBy(period)``, so all of them share a single
shuffle and sort; offsets count panel rows, not calendar months (a month without sales
has no row). The monthly aggregate runs before the window, so a customer holding a
large share of the sales lines contributes at most one row per month to the window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbrew.functions.columns import exact_sum
from panelbrew.functions.periods import month_index, period_to_date, valid_period

CUSTOMER = "id_cliente"
PERIOD = "id_periodo"


def monthly_volume(sales: DataFrame, keys: tuple[str, ...] = (CUSTOMER, PERIOD),
                   value: str = "liq_um", out: str = "volumen",
                   row_count: str | None = None) -> DataFrame:
    """Net volume per key group (customer and month by default).

    Rows with a null customer are left out; every other row counts, repeats too. The
    volume is the exact sum ignoring null and NaN, 0 when the group has no value.
    """
    rows = sales.where(F.col(CUSTOMER).isNotNull()) if CUSTOMER in keys else sales
    aggs = [F.coalesce(exact_sum(F.col(value)), F.lit(0.0)).alias(out)]
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    return rows.groupBy(*keys).agg(*aggs)


# Sales lines whose customer-months one task holds at most, on average. Joined features take about 0.3 KB per line.
LINES_PER_TASK = 1_000_000


def deal_out_customers(panel: DataFrame, lines: int) -> DataFrame:
    """``panel`` in as many parts by customer as its ``lines`` of sales need, so that tasks don't grow with the table.

    Spark sizes its tasks by the few narrow columns of the panel, though the features and everything joined to
    them stay in the same tasks. A panel that the cores hold at once is left as it is.
    """
    parts = math.ceil(lines / LINES_PER_TASK)
    return panel if parts <= panel.sparkSession.sparkContext.defaultParallelism else panel.repartition(parts, CUSTOMER)


def customer_window(customer: str = CUSTOMER, period: str = PERIOD) -> Window:
    return Window.partitionBy(customer).orderBy(period)


def rolling_sum(col: str, n: int, w: Window | None = None) -> Column:
    """Sum over the current row and up to ``n - 1`` earlier rows (partial windows allowed)."""
    w = w or customer_window()
    return F.sum(col).over(w.rowsBetween(-(n - 1), Window.currentRow))


def lag(col: str, n: int, w: Window | None = None) -> Column:
    return F.lag(col, n).over(w or customer_window())


def lead(col: str, n: int, w: Window | None = None) -> Column:
    return F.lead(col, n).over(w or customer_window())


def difference(col: str, n: int = 1, w: Window | None = None) -> Column:
    """Value minus its value ``n`` rows back; null without such a row."""
    return F.col(col) - lag(col, n, w)


def purchase_flag(col: str = "volumen") -> Column:
    """1 when the month's net volume is positive, else 0."""
    return F.when(F.col(col) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def add_recency_remaining(df: DataFrame, flag: str = "compra", out: str = "R", cap: int = 12,
                          w: Window | None = None) -> DataFrame:
    """Recency score R as the feature table defines it (it reads future rows).

    On a purchase row: the number of purchase rows from this row to the end of the
    customer's series. Other rows carry the latest such value from at most ``cap`` rows
    back; rows with none get ``cap``.
    """
    w = w or customer_window()
    total = F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    running = F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    remaining = F.when(F.col(flag) == 1, total - running + F.col(flag))
    carried = F.last("_remaining", ignorenulls=True).over(w.rowsBetween(-cap, Window.currentRow))
    return (df.withColumn("_remaining", remaining)
              .withColumn(out, F.coalesce(carried, F.lit(cap)).cast("int"))
              .drop("_remaining"))


def add_recency_elapsed(df: DataFrame, flag: str = "compra", out: str = "R_elapsed", cap: int = 12,
                        period: str = PERIOD, w: Window | None = None) -> DataFrame:
    """Calendar months since the latest purchase row up to this one, capped; ``cap`` if none."""
    w = w or customer_window(period=period)
    idx = month_index(F.col(period))
    last_buy = F.last(F.when(F.col(flag) == 1, idx), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elapsed = F.least(idx - last_buy, F.lit(cap))
    return df.withColumn(out, F.coalesce(elapsed, F.lit(cap)).cast("int"))


def add_semester_features(panel: DataFrame, w: Window | None = None) -> DataFrame:
    """volumen_sem plus its lags, lead and the differences built on it."""
    w = w or customer_window()
    return (panel
            .withColumn("volumen_sem", rolling_sum("volumen", 6, w))
            .withColumn("volumen_sem_ar1", lag("volumen_sem", 6, w))
            .withColumn("volumen_sem_ar2", lag("volumen_sem", 12, w))
            .withColumn("volumen_sem_fut", lead("volumen_sem", 6, w))
            .withColumn("volumen_dif1", difference("volumen", 1, w))
            .withColumn("volumen_dif1_dif12", difference("volumen_dif1", 12, w))
            .withColumn("volumen_sem_dif6", difference("volumen_sem", 6, w)))


def add_autoregressive_terms(df: DataFrame, order: int = 4, w: Window | None = None) -> DataFrame:
    """ar_mes{i}: volumen_dif1_dif12 i rows back; ar{i}: volumen_sem_dif6 6i rows back."""
    w = w or customer_window()
    cols = []
    for i in range(order):
        cols.append(lag("volumen_dif1_dif12", i, w).alias(f"ar_mes{i}") if i else
                    F.col("volumen_dif1_dif12").alias(f"ar_mes{i}"))
        cols.append(lag("volumen_sem_dif6", 6 * i, w).alias(f"ar{i}") if i else
                    F.col("volumen_sem_dif6").alias(f"ar{i}"))
    return df.select("*", *cols)


def add_growth_target(df: DataFrame, horizon: int = 6, w: Window | None = None) -> DataFrame:
    """volumen_sem_dif6_fut: the six-row volume change over the next ``horizon`` rows.

    Equal to ``volumen_sem[t + 6] - volumen_sem[t]``; null on a customer's last rows.
    """
    return df.withColumn("volumen_sem_dif6_fut", lead("volumen_sem_dif6", horizon, w))


def add_frequency(df: DataFrame, n: int = 12, w: Window | None = None) -> DataFrame:
    """F_12m: purchase rows among the current and up to ``n - 1`` earlier rows."""
    return df.withColumn("F_12m", rolling_sum("compra", n, w).cast("bigint"))


# Derived columns of the feature table, in output order.
FEATURE_COLUMNS = [
    "volumen", "volumen_sem", "volumen_sem_ar1", "volumen_sem_ar2", "volumen_sem_fut",
    "volumen_dif1", "volumen_dif1_dif12", "volumen_sem_dif6",
    "ar_mes0", "ar0", "ar_mes1", "ar1", "ar_mes2", "ar2", "ar_mes3", "ar3",
    "volumen_sem_dif6_fut", "compra", "F_12m", "R",
]


def customer_features(panel: DataFrame) -> DataFrame:
    """All time-series features over a (id_cliente, id_periodo, volumen) panel."""
    w = customer_window()
    df = add_semester_features(panel, w)
    df = add_autoregressive_terms(df, 4, w)
    df = add_growth_target(df, 6, w)
    df = df.withColumn("compra", purchase_flag("volumen"))
    df = add_frequency(df, 12, w)
    df = add_recency_remaining(df, "compra", "R", 12, w)
    return df.select(CUSTOMER, PERIOD, *FEATURE_COLUMNS)


def calendar_filled(panel: DataFrame, customer: str = CUSTOMER, period: str = PERIOD,
                    value: str = "volumen") -> DataFrame:
    """Panel on a full calendar: months between a customer's first and last month get 0.

    Only valid month codes take part. Each row emits itself and the empty months up to
    the customer's next row, so the fill needs one window and no join.
    """
    w = customer_window(customer, period)
    rows = panel.where(valid_period(F.col(period)))
    start = period_to_date(F.col(period))
    bounded = rows.select(customer, period, value, start.alias("_start"),
                          F.lead(start).over(w).alias("_next"))
    months = F.when(F.col("_next").isNull(), F.array(F.col("_start"))).otherwise(
        F.sequence(F.col("_start"), F.add_months(F.col("_next"), -1), F.expr("interval 1 month")))
    exploded = bounded.select(customer, period, value, F.posexplode(months).alias("_k", "_month"))
    return exploded.select(
        customer,
        (F.year("_month") * 100 + F.month("_month")).cast("int").alias(period),
        F.when(F.col("_k") == 0, F.col(value)).otherwise(F.lit(0.0)).alias(value),
        (F.col("_k") > 0).alias("filled"),
    )


def history_span(panel: DataFrame, complete_after: int = 30,
                 customer: str = CUSTOMER, period: str = PERIOD) -> DataFrame:
    """Per customer: panel rows, first and last valid month, calendar gaps, complete rows.

    ``n_complete`` counts rows that have every lag and the six-rows-ahead target, i.e.
    ``max(0, n_months - complete_after)``.
    """
    code = F.col(period)
    valid = valid_period(code)
    first = F.min(F.when(valid, code))
    last = F.max(F.when(valid, code))
    n_valid = F.count(F.when(valid, F.lit(1)))
    span = month_index(last) - month_index(first) + 1
    return panel.groupBy(customer).agg(
        F.count(F.lit(1)).alias("n_months"),
        first.alias("first_periodo"),
        last.alias("last_periodo"),
        F.coalesce(F.greatest(span - n_valid, F.lit(0)), F.lit(0)).cast("bigint").alias("n_gaps"),
    ).withColumn("n_complete", F.greatest(F.col("n_months") - complete_after, F.lit(0)).cast("bigint"))
