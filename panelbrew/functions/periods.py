"""Month codes written as yyyyMM integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_period(code: Column) -> Column:
    """True when the code is six digits with year 1000..9999 and month 1..12."""
    month = code % 100
    return code.between(100001, 999912) & month.between(1, 12)


def period_to_date(code: Column) -> Column:
    """First day of the month the code names, null for codes that are not months."""
    return F.when(valid_period(code), F.make_date(F.floor(code / 100).cast("int"), code % 100, F.lit(1)))


def month_index(code: Column) -> Column:
    """Months since year 0: (code div 100) x 12 + (code mod 100)."""
    return (F.floor(code / 100) * 12 + code % 100).cast("int")


def timestamp_month_index(ts: Column) -> Column:
    """Month index of a timestamp's UTC calendar month, whatever the session time zone."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return (F.year(utc) * 12 + F.month(utc)).cast("int")


def index_to_period(index: Column) -> Column:
    """Inverse of :func:`month_index` for valid months."""
    year = F.floor((index - 1) / 12)
    return (year * 100 + (index - year * 12)).cast("int")
