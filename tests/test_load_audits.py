"""Stored audits of loads: exact counts, bounded estimates, and no second reading of earlier loads."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelbrew.operators import load_audits as la
from panelbrew.plans.ingest import load_audit_history
from panelbrew.session import output_dir
from tests.test_customers import FOLDERS, rows_of


def history(spark, store):
    return {(r.load, r.col): tuple(r)[2:] for r in la.audit_history(la.stored_audits(spark, store)).collect()}


@FOLDERS
def test_history_against_exact_counts(spark, folder, request):
    base = request.getfixturevalue(folder)
    loads = defaultdict(list)
    for r in rows_of(base, "venta_historica"):
        loads[r["fecha_carga"].year * 100 + r["fecha_carga"].month].append(r)
    seen, expected = defaultdict(set), {}
    for load in sorted(loads):
        for name in loads[load][0]:
            known = [r[name] for r in loads[load] if r[name] is not None and r[name] == r[name]]
            seen[name] |= set(known)
            expected[load, name] = (len(loads[load]), 1 - len(known) / len(loads[load]), len(set(known)), len(seen[name]))
    for _ in range(2):  # the second run starts from the stored audits
        found = {(r.load, r.col): tuple(r)[2:] for r in load_audit_history(spark, base).collect()}
        assert found.keys() == expected.keys()
        for key, want in expected.items():
            assert found[key][:2] == pytest.approx(want[:2])
            assert found[key][2:] == pytest.approx(want[2:], rel=0.05)


def test_a_new_load_needs_no_earlier_rows(spark):
    rows = spark.range(900).select("id", F.when(F.col("id") % 3 > 0, F.lit("")).alias("text"),
                                   F.expr("timestamp_seconds(1700000000 + (id div 300) * 2700000)").alias("fecha_carga"))
    one, each = (output_dir(spark, f"audits-{uuid.uuid4().hex}") for _ in range(2))
    la.store_audit(rows, one)
    for load in range(3):
        la.store_new_audits(rows.where(F.col("id").between(load * 300, load * 300 + 299)), each)
    found = history(spark, each)
    assert found == history(spark, one) and len(found) == 9
    assert found[202401, "text"] == (300, pytest.approx(1 / 3), 1, 1) and found[202401, "id"][3] == pytest.approx(900, rel=0.05)
    la.store_audit(rows.where("id >= 890"), each)  # replaces the last load's audit
    assert history(spark, each)[202401, "id"][0] == 10 and len(history(spark, each)) == 9
