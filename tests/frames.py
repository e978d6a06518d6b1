"""Comparison of query results: same columns, same rows in any order, floats to a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    return tuple((0, "", "") if v is None else
                 (1, "num" if isinstance(v, (int, float)) and not isinstance(v, bool) else type(v).__name__,
                  f"{v:.6e}" if isinstance(v, float) else str(v))
                 for v in row)


def assert_same_rows(columns: list[str], actual: list[tuple], expected_columns: list[str],
                     expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(columns) == list(expected_columns), f"columns {columns} != {expected_columns}"
    got = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for col, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
                assert math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol), f"{col}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{col}: {a!r} != {b!r} in {g} vs {w}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
