"""Volume classes, peer potential, product rules and seasons against plain loops over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from panelbrew.operators.baskets import affinity_rules, frequent_sets
from panelbrew.plans import customers as jobs
from panelbrew.plans import stats
from tests.test_customers import FOLDERS, known, rows_of, tidy, valid, volume


@FOLDERS
def test_abc_classes(spark, folder, request):
    base = request.getfixturevalue(folder)
    values = defaultdict(list)
    for r in rows_of(base, "venta_historica"):
        if r["id_cliente"] is not None and valid(r["id_periodo"]):
            values[r["id_periodo"] // 100, r["id_cliente"]].append(r["liq_um"])
    years, expected = defaultdict(list), {}
    for (year, customer), found in values.items():
        if volume(found) > 0:
            years[year].append((-volume(found), customer))
    for year in sorted(years):
        total, above = -sum(v for v, _ in years[year]), 0.0
        for rank, (v, customer) in enumerate(sorted(years[year]), 1):
            kind = "A" if above < 0.8 * total else "B" if above < 0.95 * total else "C"
            above -= v
            before = expected.get((customer, year - 1))
            expected[customer, year] = (-v, rank, above / total, kind, before and before[3])
    found = {(r.id_cliente, r.year): tuple(r)[2:] for r in jobs.customer_abc_classes(spark, base).collect()}
    assert found.keys() == expected.keys() and found
    for key, want in expected.items():
        assert found[key][1] == want[1] and found[key][3:] == want[3:]
        assert found[key][0::2][:2] == pytest.approx(want[0::2][:2])


@FOLDERS
def test_peer_potential(spark, folder, request):
    base = request.getfixturevalue(folder)
    beer = [r for r in rows_of(base, "venta_historica") if r["id_categoria"] == 1 and r["id_cliente"] is not None and known(r)]
    last = max(r["id_periodo"] for r in beer)
    values, bands, groups, peers = defaultdict(list), defaultdict(set), defaultdict(set), defaultdict(dict)
    for r in beer:
        if r["id_periodo"] > last - 100:
            values[r["id_cliente"]].append(r["liq_um"])
    for r in rows_of(base, "info_distritos"):
        index = r["indice_gse"]
        bands[r["id_barrio"]].add(None if index is None or index != index else 1 + sum(index >= edge for edge in (0.2, 0.4, 0.6, 0.8)))
    for r in rows_of(base, "base_clientes"):
        groups[r["id_cliente"]] |= {(tidy(r["segmento"]), band) for band in bands.get(r["id_barrio"], {None})}
    for customer, found in values.items():
        if volume(found) > 0:
            for group in groups.get(customer, {(None, None)}):
                peers[group][customer] = volume(found)
    expected = {}
    for group, members in peers.items():
        benchmark = float(np.percentile(list(members.values()), 75))
        for customer, own in members.items():
            expected[customer, *group] = (own, len(members), benchmark, max(0.0, benchmark - own))
    found = jobs.customer_peer_potential(spark, base).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        assert tuple(r)[3:] == pytest.approx(expected[tuple(r)[:3]], abs=1e-9)


def test_affinity_rules_name_every_frequent_set(spark):
    rng = np.random.default_rng(4)
    baskets = [{int(p) for p in np.flatnonzero(rng.random(7) < (0.9, 0.6, 0.5, 0.3, 0.2, 0.1, 0.05))} for _ in range(150)]
    lines = [(k, 202401, p + 8, 1.0) for k, basket in enumerate(baskets) for p in basket]
    lines += [(0, 202401, 99, 2.0), (0, 202401, 99, -2.0), (None, 202401, 8, 1.0), (900, 202401, 8, None)]
    sales = spark.createDataFrame(lines, "id_cliente long, id_periodo int, id_sku_venta long, liq_um double")
    counts, total = Counter(), sum(map(bool, baskets))
    for basket in baskets:
        for size in range(1, 8):
            counts.update(combinations(sorted(p + 8 for p in basket), size))
    expected = {}
    for items, n in counts.items():
        if len(items) > 1 and n * 50 >= total:
            for one in items:
                rest = tuple(p for p in items if p != one)
                confidence = n / counts[rest]
                expected[",".join(map(str, rest)), one] = (n, n / total, confidence, confidence * total / counts[one,])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in affinity_rules(sales).collect()}
    assert found.keys() == expected.keys() and max(key[0].count(",") for key in found) > 1
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)
    assert affinity_rules(sales.limit(0)).collect() == []


def test_frequent_sets_are_counted_over_all_batches(spark):
    rng = np.random.default_rng(9)
    codes = [3, 5, 2**40, 11, 12]
    baskets = [sorted(codes[p] for p in np.flatnonzero(rng.random(5) < 0.6)) for _ in range(301)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        rows = spark.createDataFrame([(b[::-1],) for b in baskets], "items array<bigint>").repartition(3)
        found = {tuple(r["items"]): r["freq"] for r in frequent_sets(rows, 40).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts = Counter(items for b in baskets for size in range(1, 6) for items in combinations(b, size))
    assert found == {items: n for items, n in counts.items() if n >= 40} and max(map(len, found)) > 2


@FOLDERS
def test_seasonal_decomposition(spark, folder, request):
    base = request.getfixturevalue(folder)
    values = defaultdict(lambda: defaultdict(list))
    for r in rows_of(base, "venta_historica"):
        if known(r) and valid(r["id_periodo"]):
            values[tidy(r["tipo_mix"])][r["id_periodo"] // 100 * 12 + r["id_periodo"] % 100 - 1].append(r["liq_um"])
    expected = {}
    for mix, months in values.items():
        first, n = min(months), max(months) - min(months) + 1
        v = np.array([volume(months.get(first + k, [])) for k in range(n)])
        trend = np.full(n, np.nan)
        for k in range(6, n - 6):
            trend[k] = (v[k - 5:k + 6].sum() + (v[k - 6] + v[k + 6]) / 2) / 12
        of_year = (first + np.arange(n)) % 12
        gaps = [(v - trend)[(of_year == m) & ~np.isnan(trend)] for m in range(12)]
        means = np.array([g.mean() if len(g) else np.nan for g in gaps])
        season = (means - means.mean())[of_year]
        for k in range(n):
            expected[mix, (first + k) // 12 * 100 + (first + k) % 12 + 1] = (v[k], trend[k], season[k], v[k] - trend[k] - season[k])
    found = {tuple(r)[:2]: [np.nan if x is None else x for x in tuple(r)[2:]] for r in stats.mix_seasonal_decomposition(spark, base).collect()}
    assert found.keys() == expected.keys()
    for key, want in expected.items():
        assert found[key] == pytest.approx(want, abs=1e-6, nan_ok=True)
