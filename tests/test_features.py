"""Customer time-series features on small hand-built panels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelbrew.operators import features as ft

SALES = "id_categoria int, id_cliente bigint, id_periodo int, liq_um double"


def panel_of(spark, rows):
    return spark.createDataFrame(rows, "id_cliente bigint, id_periodo int, volumen double")


def consecutive_months(n, start_year=2020):
    return [start_year * 100 + 100 * (i // 12) + i % 12 + 1 for i in range(n)]


def by_period(df, col):
    return [r[col] for r in df.orderBy("id_periodo").collect()]


def test_monthly_volume_sums_exactly_and_drops_null_customers(spark):
    rows = [(1, 7, 202301, 0.1), (1, 7, 202301, 0.2), (1, 7, 202301, -0.3),   # nets to exactly zero
            (1, 7, 202302, None), (1, 7, 202302, float("nan")),                  # no value: volume 0
            (1, None, 202301, 5.0),                                              # null customer: dropped
            (1, 7, 202303, 2.5), (1, 7, 202303, 2.5)]                            # repeats both count
    out = ft.monthly_volume(spark.createDataFrame(rows, SALES), row_count="n")
    got = {(r.id_cliente, r.id_periodo): (r.volumen, r.n) for r in out.collect()}
    assert got == {(7, 202301): (0.0, 3), (7, 202302): (0.0, 2), (7, 202303): (5.0, 2)}
    flags = out.withColumn("compra", ft.purchase_flag("volumen"))
    assert {r.id_periodo: r.compra for r in flags.collect()} == {202301: 0, 202302: 0, 202303: 1}


def test_offsets_count_rows_not_months(spark):
    panel = panel_of(spark, [(1, 202301, 1.0), (1, 202302, 2.0), (1, 202306, 6.0)])
    out = panel.withColumn("prev", ft.lag("volumen", 1))
    assert by_period(out, "prev") == [None, 1.0, 2.0]


def test_recency_both_forms_on_the_documented_example(spark):
    flags = [0, 1, 0, 0, 1, 1, 0]
    periods = consecutive_months(len(flags))
    panel = panel_of(spark, [(1, p, float(f)) for p, f in zip(periods, flags)])
    panel = panel.withColumn("compra", ft.purchase_flag("volumen"))
    remaining = ft.add_recency_remaining(panel)
    elapsed = ft.add_recency_elapsed(panel)
    assert by_period(remaining, "R") == [12, 3, 3, 3, 2, 1, 1]
    assert by_period(elapsed, "R_elapsed") == [12, 0, 1, 2, 0, 0, 1]


def test_recency_carries_at_most_twelve_rows(spark):
    flags = [1] + [0] * 14
    panel = panel_of(spark, [(1, p, float(f)) for p, f in zip(consecutive_months(15), flags)])
    out = ft.add_recency_remaining(panel.withColumn("compra", ft.purchase_flag("volumen")))
    assert by_period(out, "R") == [1] * 13 + [12, 12]


def test_elapsed_recency_uses_calendar_months_across_gaps(spark):
    panel = panel_of(spark, [(1, 202301, 1.0), (1, 202305, 0.0), (1, 202402, 0.0)])
    out = ft.add_recency_elapsed(panel.withColumn("compra", ft.purchase_flag("volumen")))
    assert by_period(out, "R_elapsed") == [0, 4, 12]


def test_warm_up_only_row_25_has_every_feature_and_target(spark):
    periods = consecutive_months(31)
    panel = panel_of(spark, [(1, p, float(i % 7 + 1)) for i, p in enumerate(periods)])
    feats = ft.customer_features(panel)
    complete = feats.dropna().orderBy("id_periodo").collect()
    assert [periods.index(r.id_periodo) + 1 for r in complete] == [25]
    rows = feats.orderBy("id_periodo").collect()
    first_ar_mes3 = next(i for i, r in enumerate(rows, 1) if r.ar_mes3 is not None)
    first_ar3 = next(i for i, r in enumerate(rows, 1) if r.ar3 is not None)
    assert (first_ar_mes3, first_ar3) == (17, 25)


def test_features_match_a_plain_python_computation(spark):
    vols = [3.0, 0.0, 5.0, -1.0, 2.0, 7.0, 1.0, 4.0, 0.0, 6.0, 2.0, 3.0, 8.0, 1.0, 0.0, 5.0, 2.0, 9.0, 1.0, 4.0]
    periods = consecutive_months(len(vols))
    feats = ft.customer_features(panel_of(spark, [(1, p, v) for p, v in zip(periods, vols)]))
    rows = feats.orderBy("id_periodo").collect()
    n = len(vols)
    sem = [sum(vols[max(0, i - 5): i + 1]) for i in range(n)]
    dif6 = [sem[i] - sem[i - 6] if i >= 6 else None for i in range(n)]
    for i, r in enumerate(rows):
        assert r.volumen_sem == pytest.approx(sem[i])
        assert r.volumen_sem_fut == (pytest.approx(sem[i + 6]) if i + 6 < n else None)
        assert r.volumen_sem_dif6_fut == (pytest.approx(dif6[i + 6]) if i + 6 < n else None)
        assert r.F_12m == sum(1 for v in vols[max(0, i - 11): i + 1] if v > 0)
        assert r.volumen_dif1 == (pytest.approx(vols[i] - vols[i - 1]) if i else None)


def test_calendar_fill_and_history_span(spark):
    panel = panel_of(spark, [(1, 202311, 1.0), (1, 202402, 2.0), (1, 202413, 9.0), (2, 202401, 3.0)])
    filled = ft.calendar_filled(panel).orderBy("id_cliente", "id_periodo").collect()
    assert [(r.id_cliente, r.id_periodo, r.volumen, r.filled) for r in filled] == [
        (1, 202311, 1.0, False), (1, 202312, 0.0, True), (1, 202401, 0.0, True), (1, 202402, 2.0, False),
        (2, 202401, 3.0, False)]
    span = {r.id_cliente: r for r in ft.history_span(panel).collect()}
    assert (span[1].n_months, span[1].first_periodo, span[1].last_periodo, span[1].n_gaps) == (3, 202311, 202402, 2)
    assert (span[2].n_months, span[2].n_gaps, span[2].n_complete) == (1, 0, 0)


def test_features_do_not_depend_on_partitioning(spark):
    rows = [(c, p, float((c * 7 + i) % 11 - 3)) for c in range(1, 6) for i, p in enumerate(consecutive_months(20))]
    one = ft.customer_features(panel_of(spark, rows).coalesce(1))
    many = ft.customer_features(panel_of(spark, rows).repartition(7))
    assert sorted(one.collect()) == sorted(many.collect())


def test_future_change_only_moves_forward_looking_columns(spark):
    periods = consecutive_months(24)
    base = [(1, p, float(i % 5)) for i, p in enumerate(periods)]
    changed = base[:-1] + [(1, periods[-1], 100.0)]
    a = ft.customer_features(panel_of(spark, base)).orderBy("id_periodo").collect()
    b = ft.customer_features(panel_of(spark, changed)).orderBy("id_periodo").collect()
    forward = {"volumen_sem_fut", "volumen_sem_dif6_fut", "R"}
    for ra, rb in zip(a[:-1], b[:-1]):
        diff = {k for k in ra.asDict() if ra[k] != rb[k]}
        assert diff <= forward


def test_large_panels_are_dealt_out_by_their_size(spark):
    rows = [(customer, 202301 + month, float(customer * month % 7)) for customer in range(60) for month in range(12)]
    panel = spark.createDataFrame(rows, "id_cliente long, id_periodo int, volumen double")
    dealt = ft.deal_out_customers(panel, 23 * ft.LINES_PER_TASK)
    features = ft.customer_features(dealt)
    parts = features.select("id_cliente", F.spark_partition_id().alias("part")).distinct()
    assert features.rdd.getNumPartitions() == 23 and parts.count() == 60
    assert sorted(map(str, features.collect())) == sorted(map(str, ft.customer_features(panel).collect()))
    assert ft.deal_out_customers(panel, ft.LINES_PER_TASK) is panel
