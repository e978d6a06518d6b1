"""Validation, incremental refresh and streaming jobs on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelbrew.plans import streams
from panelbrew.sources.schemas import VENTA_HISTORICA
from panelbrew.operators import ingest as ig
from panelbrew.operators.incremental import REFRESH_COLUMNS, refresh, refresh_columns, exact_panel
from panelbrew.streaming import jobs
from panelbrew.streaming.feed import read_sales_stream

T = dt.datetime


def sales_rows(spark, rows):
    return spark.createDataFrame(rows, VENTA_HISTORICA)


def row(cat=1, cli=7, per=202301, mix="MASIVA", sku=100, liq=1.0, ts=T(2023, 2, 3, 10, 0)):
    return (cat, cli, per, mix, sku, liq, ts)


def test_rules_name_the_first_failure(spark):
    rows = [row(cat=None, cli=None), row(cli=None, per=202313), row(per=202413), row(per=0),
            row(per=202303, ts=T(2023, 2, 28, 23, 59)), row(liq=float("nan")), row(liq=None),
            row(liq=-2.0), row(per=202302, ts=T(2023, 2, 1, 0, 0))]
    reasons = [r.reason for r in ig.with_reason(sales_rows(spark, rows)).collect()]
    assert reasons == ["null_category", "null_customer", "bad_period", "bad_period", "future_period",
                       "missing_volume", "missing_volume", None, None]


def test_validated_collapses_exact_repeats_only(spark):
    rows = [row(), row(), row(ts=T(2023, 2, 9, 8, 0)), row(liq=None)]
    out = ig.validated(sales_rows(spark, rows)).collect()
    assert len(out) == 2


def test_load_lag_in_months(spark):
    rows = [row(per=202301, ts=T(2023, 2, 1)), row(per=202301, ts=T(2024, 8, 1), liq=2.0), row(per=202313)]
    got = {r.lag_months: (r.n_rows, r.volume) for r in ig.load_lag(sales_rows(spark, rows)).collect()}
    assert got == {1: (1, 1.0), 19: (1, 2.0)}


def full_rebuild(spark, sales, cutoff):
    loaded = sales.where(F.col("fecha_carga") <= F.lit(cutoff))
    return refresh_columns(exact_panel(loaded)).select(*REFRESH_COLUMNS)


def test_incremental_refresh_equals_full_rebuild(spark, tmp_path):
    periods = [202300 + m for m in range(1, 13)] + [202400 + m for m in range(1, 13)]
    rows = []
    for c in (1, 2, 3):
        for i, p in enumerate(periods):
            load = T(p // 100, p % 100, 1) + dt.timedelta(days=35)
            rows.append(row(cli=c, per=p, liq=float((c + i) % 5 - 1), ts=load))
    rows.append(row(cli=2, per=202303, liq=50.0, ts=T(2024, 6, 15)))   # a late delivery
    sales = sales_rows(spark, rows)
    store = str(tmp_path / "store")
    cutoffs = [T(2023, 8, 1), T(2024, 5, 1), T(2024, 7, 1), T(2025, 3, 1)]
    for cut in cutoffs:
        got = refresh(spark, sales, store, cut).select(*REFRESH_COLUMNS)
        assert sorted(got.collect()) == sorted(full_rebuild(spark, sales, cut).collect())
    again = refresh(spark, sales, store, cutoffs[1]).select(*REFRESH_COLUMNS)
    assert sorted(again.collect()) == sorted(full_rebuild(spark, sales, cutoffs[1]).collect())


def land(spark, folder, rows):
    sales_rows(spark, rows).coalesce(1).write.mode("overwrite").parquet(folder)


def test_streaming_ingest_keeps_each_row_once_across_batches_and_restarts(spark, tmp_path):
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    a, b = row(ts=T(2023, 2, 3)), row(sku=200, ts=T(2023, 2, 4))
    land(spark, str(feed / "b1"), [a, a, b, row(cli=None)])
    land(spark, str(feed / "b2"), [a, row(sku=300, ts=T(2023, 3, 1))])
    stream = read_sales_stream(spark, str(feed), max_files_per_trigger=1)
    jobs.start_validated_ingest(spark, stream, out, ckpt).awaitTermination()
    assert jobs.clean_table(spark, out).count() == 3
    # a restart from the checkpoint only reads the new file
    land(spark, str(feed / "b3"), [b, row(sku=400, ts=T(2023, 4, 1))])
    stream = read_sales_stream(spark, str(feed), max_files_per_trigger=1)
    jobs.start_validated_ingest(spark, stream, out, ckpt).awaitTermination()
    clean = jobs.clean_table(spark, out)
    assert clean.count() == 4 and clean.distinct().count() == 4
    assert jobs.quarantine_table(spark, out).select("reason").collect()[0].reason == "null_customer"


def test_streaming_running_volume_matches_batch(spark, tmp_path):
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [row(liq=1.5), row(liq=2.0, cli=8), row(liq=float("nan"))]
    second = [row(liq=-0.5, ts=T(2024, 1, 1)), row(per=202212, liq=3.0, ts=T(2024, 2, 1))]
    land(spark, str(feed / "b1"), first)
    land(spark, str(feed / "b2"), second)
    agg = jobs.monthly_customer_volume_stream(read_sales_stream(spark, str(feed), max_files_per_trigger=1))
    jobs.start_upsert_aggregate(spark, agg, out, ckpt).awaitTermination()
    got = {(r.id_cliente, r.id_periodo): (float(r.volumen_exact), r.n_rows, r.last_load)
           for r in jobs.current_values(spark, out, ["id_categoria", "id_cliente", "id_periodo"]).collect()}
    assert got == {(7, 202301): (1.0, 3, T(2024, 1, 1)), (8, 202301): (2.0, 1, T(2023, 2, 3, 10, 0)),
                   (7, 202212): (3.0, 1, T(2024, 2, 1))}


def test_a_replayed_batch_is_read_once(spark, tmp_path):
    out = str(tmp_path / "out")
    batch = sales_rows(spark, [row(), row(sku=9), row(cli=None)])
    for _ in range(2):
        jobs.ingest_batch(spark, batch, 0, f"{out}/clean", f"{out}/quarantine")
    assert jobs.clean_table(spark, out).count() == 2
    assert jobs.quarantine_table(spark, out).count() == 1


def test_table_writes_add_runs_and_read_the_newest(spark, tmp_path):
    from panelbrew.sources.sinks import read_latest, write_table
    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    assert read_latest(spark, path).count() == 5


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/venta_historica.parquet")
    sales.repartition(3).write.parquet(f"{tmp_path}/venta_historica.parquet")
    found = streams.streaming_period_mix_summary(spark, str(tmp_path))
    assert found.agg({"cantidad_ventas": "sum"}).first()[0] == sales.count()


def test_ingest_goes_on_after_a_first_batch_without_valid_rows(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/venta_historica.parquet").select(VENTA_HISTORICA.names)
    clean, quarantine = f"{tmp_path}/out/clean", f"{tmp_path}/out/quarantine"
    jobs.ingest_batch(spark, sales.where("id_cliente IS NULL"), 0, clean, quarantine)
    jobs.ingest_batch(spark, sales.where("id_cliente IS NOT NULL"), 1, clean, quarantine)
    assert jobs.clean_table(spark, f"{tmp_path}/out").count() > 0
