"""Audits, validated reads and enrichment on small hand-built tables."""

from __future__ import annotations

import pytest

from panelbrew.operators import quality as qa
from panelbrew.operators.enrich import enrich
from panelbrew.sources.schemas import VENTA_HISTORICA
from panelbrew.sources.tables import SchemaMismatchError, read_table


def test_duplicate_keys_counts_rows_beyond_the_first(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10), (None, 1), (None, 2)], "k bigint, v int")
    r = qa.duplicate_keys(df, ["k"]).first()
    assert (r.n_rows, r.n_duplicates, r.n_keys_repeated) == (6, 3, 2)
    assert qa.duplicate_keys(df, ["absent"]) is None


def test_exact_repeats_treat_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (None, None), (None, None), (2, 0.0)],
                               "k bigint, v double")
    assert qa.exact_repeats(df).first().n_exact_repeats == 2


def test_data_dictionary_counts_distinct_values_exactly(spark):
    df = spark.createDataFrame([("a", 0.0), ("A", -0.0), ("a ", float("nan")), (None, None), ("a", 1.5)],
                               "s string, x double")
    got = {r.col: r for r in qa.data_dictionary(df).collect()}
    assert got["s"].nunique == 3 and got["s"].null_pct == 20.0
    assert got["x"].nunique == 2 and got["x"].null_pct == 40.0
    approx = {r.col: r for r in qa.data_dictionary(df, approximate=True).collect()}
    assert approx["s"].approx_nunique == 3.0


def test_top_missing_ranks_by_fraction_then_name(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, 2)], "b int, a int, c int")
    rows = qa.top_missing(df, 2).orderBy("rank").collect()
    assert [(r.col, r.rank, r.null_frac) for r in rows] == [("a", 1, 1.0), ("b", 2, 0.5)]


def test_dangling_keys_counts_rows_keys_and_nulls(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1,), (2,), (2,)], "k bigint")
    r = qa.dangling_keys(fact, "k", dim, "k", "f.k->d.k").first()
    assert (r.n_rows, r.n_missing_rows, r.n_missing_keys, r.n_null_rows) == (5, 2, 1, 1)


def test_negative_summaries_ignore_nan(spark):
    df = spark.createDataFrame([("A", -1.5), ("A", -0.5), ("B", float("nan")), (None, -2.0), ("A", 3.0)],
                               "tipo_mix string, liq_um double")
    s = qa.negative_summary(df).first()
    assert (s.n_rows, s.n_negative, s.sum_negative, s.pct_negative) == (5, 3, -4.0, 60.0)
    by = qa.negative_by_group(df).collect()
    assert [(r.tipo_mix, r.sum_liq_um, r.min_liq_um, r.max_liq_um, r.n_rows) for r in by] == [("A", -2.0, -1.5, -0.5, 2)]


def test_read_table_fails_on_missing_or_retyped_columns(spark, tmp_path):
    good = tmp_path / "good"
    spark.createDataFrame([], VENTA_HISTORICA).write.parquet(str(good))
    assert read_table(spark, str(good), VENTA_HISTORICA).columns == VENTA_HISTORICA.names
    bad = tmp_path / "bad"
    spark.createDataFrame([(1, "x")], "id_categoria bigint, tipo_mix string").write.parquet(str(bad))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(bad), VENTA_HISTORICA)


def test_enrich_keeps_unmatched_rows_and_multiplies_on_repeated_keys(spark):
    fact = spark.createDataFrame([(1, 202301, 1.0), (2, 202301, 2.0), (None, 202302, 3.0), (4, 202399, 4.0)],
                                 "id_cliente bigint, id_periodo int, liq_um double")
    customers = spark.createDataFrame([(1, 10, "X"), (2, 20, "Y"), (2, 20, "Z"), (4, None, "W")],
                                      "id_cliente bigint, id_barrio bigint, segmento string")
    districts = spark.createDataFrame([(10, 0.5), (10, 0.7)], "id_barrio bigint, indice_gse double")
    macro = spark.createDataFrame([(202301, 30.0)], "id_periodo int, uf double")
    rows = enrich(fact, customers, districts, macro).collect()
    assert len(rows) == 6
    assert enrich(fact, customers, districts, macro).columns == [
        "id_cliente", "id_periodo", "liq_um", "id_barrio", "segmento", "indice_gse", "uf"]
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.id_cliente, []).append(r)
    assert sorted(r.indice_gse for r in by_customer[1]) == [0.5, 0.7]
    assert sorted(r.segmento for r in by_customer[2]) == ["Y", "Z"]
    assert by_customer[None][0].segmento is None and by_customer[None][0].uf is None
    assert by_customer[4][0].indice_gse is None and by_customer[4][0].uf is None
