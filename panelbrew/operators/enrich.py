"""Star-schema enrichment: left equi-joins from a fact to its dimensions.

The customer's district is reached through the customer row, so the district join only
references customer columns. That lets the two dimensions be joined to each other first
(``customers LEFT JOIN districts``) and the fact joined once to the result: the large
fact is shuffled at most once instead of twice, and the rows multiply exactly as in the
chained form (a key present k times in a dimension yields k rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every task without a shuffle.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Cheap size check: counts no more than ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Larger inputs are returned unchanged and joined by shuffle (AQE may still broadcast
    them at run time when their measured size allows).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def dimension_side(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that tasks look keys up in.

    Small ones are broadcast. Of a larger one, a task holds its share in a hash table; the fact's
    rows stream past it and are never sorted, so memory doesn't depend on their number.
    """
    return F.broadcast(df) if has_at_most(df, BROADCAST_MAX_ROWS) else df.hint("shuffle_hash")


def customer_dimension(customers: DataFrame, districts: DataFrame,
                       district_key: str = "id_barrio") -> DataFrame:
    """Customers left-joined to their district: all customer columns, then district measures."""
    district_cols = [c for c in districts.columns if c != district_key]
    return (customers.join(broadcast_if_small(districts), on=district_key, how="left")
                     .select(*customers.columns, *district_cols))


def enrich(fact: DataFrame, customers: DataFrame, districts: DataFrame, macro: DataFrame,
           customer_key: str = "id_cliente", district_key: str = "id_barrio",
           period_key: str = "id_periodo") -> DataFrame:
    """Fact rows left-joined to customer, the customer's district and the month's macro row.

    Output: the fact's columns, then customer columns without the key, district columns
    without the key, macro columns without the key. Unmatched keys give nulls; null fact
    keys match nothing (dimension keys are never null).
    """
    dim = customer_dimension(customers, districts, district_key)
    macro_cols = [c for c in macro.columns if c != period_key]
    dim_cols = [c for c in dim.columns if c != customer_key]
    joined = (fact.join(dimension_side(dim), on=customer_key, how="left")
                  .join(broadcast_if_small(macro), on=period_key, how="left"))
    return joined.select(*fact.columns, *dim_cols, *macro_cols)
