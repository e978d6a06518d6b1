"""Report jobs write every section as a readable table and list it."""

from __future__ import annotations

import pytest

from panelbrew.plans import profile
from panelbrew.plans.profile import profile_bundle


def test_profile_bundle_writes_every_section(spark, sf0001):
    index = profile_bundle(spark, sf0001).collect()
    assert {r.dataset for r in index} == {"venta_historica", "base_clientes", "info_distritos", "datos_macro"}
    sections = {r.section for r in index}
    assert {"overview", "dictionary", "describe", "pearson", "spearman", "alerts", "sample", "duplicate_keys"} <= sections
    for r in index:
        assert spark.read.parquet(r.path).count() == r.n_rows


def test_profile_reports_hold_rank_correlations(spark, monkeypatch):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 8.0), (3.0, 9.0), (4.0, 2.0), (None, 5.0)], "a double, b double")
    monkeypatch.setattr(profile, "analysed_datasets", lambda spark, base_dir: {})
    for made in ("enriched_sales", "enriched_monthly", "feature_table"):
        monkeypatch.setattr(profile, made, lambda spark, base_dir, category: df)
    write = profile.write_report
    monkeypatch.setattr(profile, "write_report", lambda tables, path: write({"spearman": tables["spearman"]}, path))
    found = profile.profile_reports(spark, "").collect()
    assert len(found) == 5
    for r in found:
        row = spark.read.parquet(r.path).first()
        assert (row.col_a, row.col_b, row.n) == ("a", "b", 4) and row.rho == pytest.approx(0.4)
