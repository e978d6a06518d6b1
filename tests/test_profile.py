"""Profile sections and association measures against brute-force computations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from panelbrew.plans.profile import binned_associations


def plain_cramers_v(x: pd.Series, y: pd.Series) -> tuple[int, float | None]:
    """Cramér's V from the whole table of two columns, numbers cut into ten bins."""
    known = [s.notna() & (~np.isinf(s) if s.dtype != object else True) for s in (x, y)]
    x, y = (s[known[0] & known[1]] for s in (x, y))

    def binned(s: pd.Series) -> pd.Series:
        if s.dtype == object or not len(s):
            return s
        low, high = s.min(), s.max()
        return s * 0 if low == high else np.minimum(np.floor(10 * (s - low) / (high - low)), 9)

    table = pd.crosstab(binned(x), binned(y)).to_numpy().astype(float)
    if not table.size or min(table.shape) < 2:
        return len(x), None
    expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
    return len(x), np.sqrt(((table - expected) ** 2 / expected).sum() / (table.sum() * (min(table.shape) - 1)))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_binned_associations_of_the_staging_tables(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: (r.n, r.v) for r in binned_associations(spark, base).collect()}
    pairs = 0
    for name in ("venta_historica", "base_clientes", "info_distritos", "datos_macro"):
        frame = pd.read_parquet(f"{base}/{name}.parquet").drop(columns="fecha_carga", errors="ignore")
        frame = frame.astype({c: float for c in frame.columns if pd.api.types.is_numeric_dtype(frame[c])})
        for a, b in combinations(frame.columns, 2):
            if frame[a].dtype == float or frame[b].dtype == float:
                n, v = plain_cramers_v(frame[a], frame[b])
                assert got[name, a, b] == (n, v if v is None else pytest.approx(v, abs=1e-9)), (name, a, b)
                pairs += 1
    assert pairs == len(got)
