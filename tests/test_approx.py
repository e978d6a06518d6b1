"""Sketch-based queries stay within their stated error bounds; the inventory is exact."""

from __future__ import annotations

import os

import duckdb

from panelbrew.plans import audit, stats

TABLES = ("venta_historica", "base_clientes", "info_distritos", "datos_macro")


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def test_approx_quartiles_by_mix_are_data_values_within_one_percent_rank(spark, sf001):
    con = duck(sf001)
    for r in stats.approx_volume_quartiles_by_mix(spark, sf001).collect():
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            below, equal = con.execute(
                "SELECT COUNT(*) FILTER (WHERE liq_um < ?), COUNT(*) FILTER (WHERE liq_um = ?) FROM venta_historica "
                "WHERE tipo_mix = ? AND NOT isnan(liq_um)", [r[name], r[name], r.tipo_mix]).fetchone()
            assert equal > 0
            # some rank within the tied block of the value lies within 1% of the target
            target = p * r.n
            assert below - 0.01 * r.n <= target <= below + equal + 0.01 * r.n


def test_approx_iqr_counts_are_exact_for_the_returned_fences(spark, sf001):
    con = duck(sf001)
    for r in stats.approx_iqr_outliers(spark, sf001).where("table_name = 'venta_historica'").collect():
        col = r.col
        value = f"CASE WHEN NOT isnan({col}) THEN {col} END" if col == "liq_um" else f"CAST({col} AS DOUBLE)"
        n, out = con.execute(f"SELECT COUNT(v), COUNT(*) FILTER (WHERE v < ? OR v > ?) FROM "
                             f"(SELECT {value} AS v FROM venta_historica)", [r.lower, r.upper]).fetchone()
        assert (r["count"], r.outliers) == (n, out)
        assert r.lower == r.q1 - 1.5 * (r.q3 - r.q1)


def test_approx_distinct_counts_within_ten_percent(spark, sf001):
    exact = {(r.table_name, r.col): r.nunique for r in audit.data_dictionary(spark, sf001).collect()}
    for r in audit.approx_data_dictionary(spark, sf001).collect():
        truth = exact[(r.table_name, r.col)]
        assert abs(r.approx_nunique - truth) <= 0.1 * truth


def test_table_inventory_is_exact_and_largest_first(spark, sf001):
    con = duck(sf001)
    rows = audit.table_inventory(spark, sf001).collect()
    assert [r.size_bytes for r in rows] == sorted((r.size_bytes for r in rows), reverse=True)
    for r in rows:
        assert r.n_rows == con.execute(f"SELECT COUNT(*) FROM {r.table_name}").fetchone()[0]
        assert r.size_bytes == os.path.getsize(f"{sf001}/{r.table_name}.parquet")
