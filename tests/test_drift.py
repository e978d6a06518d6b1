"""Feature drift against NumPy on the stored feature table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelbrew.operators.drift import column_drift
from panelbrew.plans.features import feature_table_drift
from panelbrew.session import output_dir
from panelbrew.sources.sinks import read_latest

MEASURED = ("null_frac", "mean", "q1", "median", "q3")


def plain_statistics(column: pd.Series, numeric: bool) -> tuple:
    share = float(column.isna().mean())
    values = column.astype(float).to_numpy() if numeric else np.zeros(0)
    values = values[np.isfinite(values)]
    return (share, *((float(values.mean()), *map(float, np.quantile(values, [0.25, 0.5, 0.75]))) if len(values) else (None,) * 4))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_drift_matches_numpy(spark, folder, request):
    found = {(r.feature, r.id_periodo): r for r in feature_table_drift(spark, request.getfixturevalue(folder)).collect()}
    table = read_latest(spark, output_dir(spark, "drift_features")).toPandas()
    features = [c for c in table.columns if c not in ("id_cliente", "id_periodo")]
    measures = {c for c in features if pd.api.types.is_numeric_dtype(table[c]) and c not in ("id_barrio", "id_comuna")}
    expected = {(c, int(month)): (len(rows), plain_statistics(rows[c], c in measures))
                for month, rows in table.groupby("id_periodo") for c in features}
    assert found.keys() == expected.keys()
    for (feature, month), r in found.items():
        n, values = expected[feature, month]
        assert r.n_rows == n
        valid = 100001 <= month <= 999912 and 1 <= month % 100 <= 12
        before = expected.get((feature, month - 89 if month % 100 == 1 else month - 1)) if valid else None
        for k, name in enumerate(MEASURED):
            assert r[name] == (None if values[k] is None else pytest.approx(values[k], rel=1e-9, abs=1e-9)), (feature, month, name)
            known = before is not None and None not in (values[k], before[1][k])
            assert r[f"{name}_change"] == (pytest.approx(values[k] - before[1][k], rel=1e-6, abs=1e-6) if known else None)


def test_gaps_and_codes_that_are_no_months_have_no_change(spark):
    rows = [(1, 202312, 1.0), (1, 202401, 4.0), (2, 202401, None), (1, 202403, 5.0), (1, 202413, 6.0), (1, 0, float("nan"))]
    out = column_drift(spark.createDataFrame(rows, "id_cliente int, id_periodo int, x double"), ("id_cliente", "id_periodo"))
    assert {r.id_periodo: (r.null_frac, r.mean, r.mean_change, r.null_frac_change) for r in out.collect()} == {
        202312: (0.0, 1.0, None, None), 202401: (0.5, 4.0, 3.0, 0.5), 202403: (0.0, 5.0, None, None), 202413: (0.0, 6.0, None, None),
        0: (1.0, None, None, None)}
    assert column_drift(out.select("id_periodo", "mean").limit(0), ("id_periodo",)).count() == 0
