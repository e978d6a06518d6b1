"""Enrichment with dimensions too large to broadcast."""

from __future__ import annotations

from panelbrew.operators import enrich


def test_a_large_dimension_is_looked_up_without_sorting_the_fact(spark, monkeypatch):
    monkeypatch.setattr(enrich, "BROADCAST_MAX_ROWS", 1)
    fact = spark.createDataFrame([(1, 202001, 5.0), (1, 202001, 5.0), (2, 202002, 1.0), (None, 202001, 2.0), (9, 202001, 3.0)],
                                 "id_cliente long, id_periodo int, liq_um double")
    customers = spark.createDataFrame([(1, 10), (1, 11), (2, None)], "id_cliente long, id_barrio long")
    districts = spark.createDataFrame([(10, 0.5)], "id_barrio long, indice_gse double")
    macro = spark.createDataFrame([(202001, 30.0)], "id_periodo int, uf double")
    found = enrich.enrich(fact, customers, districts, macro)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 202001, 5.0, 10, 0.5, 30.0), (1, 202001, 5.0, 11, None, 30.0), (1, 202001, 5.0, 10, 0.5, 30.0),
        (1, 202001, 5.0, 11, None, 30.0), (2, 202002, 1.0, None, None, None), (None, 202001, 2.0, None, None, 30.0),
        (9, 202001, 3.0, None, None, 30.0)], key=str)
