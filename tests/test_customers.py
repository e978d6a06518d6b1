"""Customer reports against plain loops over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from panelbrew.operators import customers as cu
from panelbrew.operators.enrich import enrich
from panelbrew.plans import customers as jobs
from panelbrew.plans.features import beer_customer_features
from panelbrew.session import output_dir
from panelbrew.sources.sinks import read_latest

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd_dir"])


def rows_of(base: str, name: str) -> list[dict]:
    frame = pd.read_parquet(f"{base}/{name}.parquet", dtype_backend="numpy_nullable")
    return [{k: None if v is pd.NA else v for k, v in r.items()} for r in frame.astype(object).to_dict("records")]


def tidy(text: str | None) -> str | None:
    return (text or "").strip(" ").upper() or None


def volume(values: list[float | None]) -> float:
    """Exact sum of the finite values."""
    return float(sum((Decimal(repr(v)) for v in values if v is not None and math.isfinite(v)), Decimal()))


def valid(period: int) -> bool:
    return 100001 <= period <= 999912 and 1 <= period % 100 <= 12


def known(row: dict) -> bool:
    return valid(row["id_periodo"]) and row["id_periodo"] <= row["fecha_carga"].year * 100 + row["fecha_carga"].month


@FOLDERS
def test_resolved_master(spark, folder, request):
    base = request.getfixturevalue(folder)
    customers = rows_of(base, "base_clientes")
    by_customer = defaultdict(list)
    for r in customers:
        by_customer[r["id_cliente"]].append(r)
    columns = [c for c in customers[0] if c != "id_cliente"]
    expected = {}
    for key, rows in by_customer.items():
        values = {c: {tidy(r[c]) if isinstance(r[c], str) else r[c] for r in rows} - {None} for c in columns}
        expected[key] = (*(min(v) if len(v) == 1 else None for v in values.values()),
                         ",".join(c for c in columns if len(values[c]) > 1), len(rows))
    found = jobs.resolved_customer_master(spark, base)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    doubtful = sum(len(rows) for key, rows in by_customer.items() if expected[key][-2])
    quarantine = read_latest(spark, output_dir(spark, "resolved_customer_master_quarantine"))
    assert quarantine.count() == doubtful and (doubtful > 0 or folder != "sf001")


def test_resolved_customers_do_not_multiply_sales(spark):
    customers = spark.createDataFrame([(1, 5, " a "), (1, 5, "A"), (1, 6, ""), (2, None, None)], "id_cliente long, id_barrio long, segmento string")
    resolved = cu.resolve_rows(customers, "id_cliente")
    assert sorted(map(tuple, resolved.collect())) == [(1, None, "A", "id_barrio", 3), (2, None, None, "", 1)]
    fact = spark.createDataFrame([(1, 202401)] * 3 + [(2, 202401), (9, 202401)], "id_cliente long, id_periodo int")
    districts = spark.createDataFrame([(5, 0.5)], "id_barrio long, indice_gse double")
    macro = spark.createDataFrame([(202401, 1.0)], "id_periodo int, uf double")
    assert enrich(fact, resolved, districts, macro).count() == 5 < enrich(fact, customers, districts, macro).count()


@FOLDERS
def test_assortment_gaps(spark, folder, request):
    base = request.getfixturevalue(folder)
    bought = defaultdict(list)
    for r in rows_of(base, "venta_historica"):
        if r["id_cliente"] is not None:
            bought[r["id_cliente"], r["id_sku_venta"]].append(r["liq_um"])
    own = defaultdict(set)
    for (customer, product), values in bought.items():
        if volume(values) > 0:
            own[customer].add(product)
    members = defaultdict(set)
    for r in rows_of(base, "base_clientes"):
        if tidy(r["segmento"]) and r["id_cliente"] in own:
            members[tidy(r["segmento"])].add(r["id_cliente"])
    expected = {}
    for segment, buyers in members.items():
        counts = Counter(p for b in buyers for p in own[b])
        ranked = sorted(counts, key=lambda p: (-counts[p], p))
        for b in buyers:
            for k, p in enumerate([p for p in ranked if p not in own[b]][:5], 1):
                expected[b, segment, k] = (p, counts[p], counts[p] / len(buyers))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.assortment_gaps(spark, base).collect()}
    assert found == expected
    # some customers belong to two segments
    assert folder != "sf001" or len({(b, s) for b, s, _ in expected}) > len({b for b, _, _ in expected})


@FOLDERS
def test_cohorts(spark, folder, request):
    base = request.getfixturevalue(folder)
    months = defaultdict(list)
    for r in rows_of(base, "venta_historica"):
        if r["id_categoria"] in (1, 3) and r["id_cliente"] is not None and known(r):
            months[r["id_categoria"], r["id_cliente"], r["id_periodo"] // 100 * 12 + r["id_periodo"] % 100].append(r["liq_um"])
    buying = {k: volume(v) for k, v in months.items() if volume(v) > 0}
    first = {}
    for category, customer, month in buying:
        first[category, customer] = min(month, first.get((category, customer), month))
    active, total = Counter(), Counter()
    for (category, customer, month), litres in buying.items():
        start = first[category, customer]
        active[category, start, month - start] += 1
        total[category, start, month - start] += litres
    found = {(r.id_categoria, r.cohort // 100 * 12 + r.cohort % 100, r.months_since): r for r in jobs.customer_cohort_retention(spark, base).collect()}
    assert {k: (r.n_active, r.n_customers) for k, r in found.items()} == {k: (n, active[k[0], k[1], 0]) for k, n in active.items()}
    assert all(r.volume == pytest.approx(total[k]) and r.retention == r.n_active / r.n_customers for k, r in found.items())
    assert sum(r.n_customers for r in found.values() if r.months_since == 0) == len(first)


@FOLDERS
def test_growth_bridge(spark, folder, request):
    base = request.getfixturevalue(folder)
    yearly = defaultdict(lambda: defaultdict(list))
    for r in rows_of(base, "venta_historica"):
        if valid(r["id_periodo"]):
            yearly[r["id_categoria"], r["id_periodo"] // 100][r["id_cliente"]].append(r["liq_um"])
    years = {k: {c: volume(v) for c, v in customers.items()} for k, customers in yearly.items()}
    expected = {}
    for (category, year), now in years.items():
        before = years.get((category, year - 1))
        if before:
            own, earlier = ({c: v for c, v in side.items() if c is not None} for side in (now, before))
            both = [own[c] - earlier[c] for c in own.keys() & earlier.keys()]
            new, gone = own.keys() - earlier.keys(), earlier.keys() - own.keys()
            expected[category, year] = (
                sum(before.values()), sum(now.values()), sum(own[c] for c in new), -sum(earlier[c] for c in gone),
                sum(d for d in both if d > 0), sum(d for d in both if d < 0), now.get(None, 0) - before.get(None, 0), len(new), len(gone), len(both))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.volume_growth_bridge(spark, base).collect()}
    assert found.keys() == expected.keys()
    for k, values in found.items():
        assert values == pytest.approx(expected[k], abs=1e-6)
        assert sum(values[2:7]) == pytest.approx(values[1] - values[0], abs=1e-6)


@FOLDERS
def test_segment_growth(spark, folder, request):
    base = request.getfixturevalue(folder)
    bands = defaultdict(set)
    for r in rows_of(base, "info_distritos"):
        index = r["indice_gse"]
        bands[r["id_barrio"]].add(None if index is None or math.isnan(index) else sum(index >= x for x in (0.2, 0.4, 0.6, 0.8)) + 1)
    groups = defaultdict(set)
    for r in rows_of(base, "base_clientes"):
        for band in bands.get(r["id_barrio"], {None}):
            groups[r["id_cliente"]].add((tidy(r["segmento"]), tidy(r["canal"]), band))
    panel = beer_customer_features(spark, base).select("id_cliente", "id_periodo", "volumen_sem", "volumen_sem_dif6_fut", "F_12m").distinct().collect()
    rows = defaultdict(list)
    for r in panel:
        for group in groups.get(r.id_cliente, {(None, None, None)}):
            rows[group].append(r)
    found = {tuple(r)[:3]: r for r in jobs.customer_segment_growth(spark, base).collect()}
    assert found.keys() == rows.keys()
    for group, r in found.items():
        grown = [x for x in rows[group] if x.volumen_sem_dif6_fut is not None and math.isfinite(x.volumen_sem_dif6_fut)]
        assert (r.n_customers, r.n_rows, r.n_targets) == (len({x.id_cliente for x in rows[group]}), len(rows[group]), len(grown))
        assert r.mean_frequency == pytest.approx(np.mean([x.F_12m for x in rows[group]]))
        if grown:
            growth = [x.volumen_sem_dif6_fut for x in grown]
            assert (r.mean_growth, r.median_growth) == pytest.approx((np.mean(growth), np.median(growth)), abs=1e-9)
            volumes = sum(x.volumen_sem for x in grown)
            assert r.growth_rate == (pytest.approx(sum(growth) / volumes, abs=1e-9) if volumes > 0 else None)
        else:
            assert (r.mean_growth, r.median_growth, r.growth_rate) == (None, None, None)
