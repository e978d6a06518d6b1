"""The corpus pipeline's stages take effect, one after another."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test_stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert before > counts[0] > counts[1] == counts[2] == counts[3] > before // 3
    assert docs.where("text LIKE '%[secret]%'").count() > 0
    assert docs.where("n_chars != char_length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == counts[3]


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    def text(k):  # made up for the test
        return " ".join(f"word{k}x{i}" for i in range(40))

    rows = [(1, text(1)), (1, text(1)), (1, text(1) + " more"), (None, text(1)), (None, text(2)), (None, text(2)),
            (7, text(3)), (5, text(3)), (None, text(4)), (8, text(5)), (8, text(6)), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    firsts = [r for r in kept if r[1] and r[1].startswith(text(1))]
    assert len(firsts) == 1 and firsts[0][0] == 1
    assert sorted((r for r in kept if r not in firsts), key=str) == sorted(
        [(None, text(2)), (5, text(3)), (None, text(4)), (8, text(5)), (8, text(6)), (9, None), (None, None)], key=str)
