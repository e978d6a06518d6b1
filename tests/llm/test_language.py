"""Segmentation sums against an enumeration, and accuracy on held-out documents."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from panelbrew.llm.language import START, UNKNOWN, PieceModel, document_languages, identify, train, vocabulary


def test_score_sums_over_all_segmentations():
    pieces = [START + "a", START, "a", "b", "ab", "ba", "bab"]
    counts = np.arange(1, 15, dtype=float).reshape(7, 2)
    model = PieceModel(pieces, ["x", "y"], counts)
    chance = dict(zip(pieces, model.probabilities))
    word = START + "abab"
    total = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        bounds = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(word)]
        product = np.ones(2)
        for a, b in zip(bounds, bounds[1:]):
            product = product * (chance.get(word[a:b], 0) + (UNKNOWN if b - a == 1 else 0))
        total += product
    assert np.allclose(model.scores([word, START + "zz"])[0], np.log(total))
    expected = model.expected_counts([word], np.array([0]), np.array([3.0]))
    lengths = np.array([len(p) for p in pieces])
    assert math.isclose((expected[:, 0] * lengths).sum(), 3 * len(word), rel_tol=1e-3)


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert found.count() == truth.count()


def test_odd_texts(spark):
    rows = [("en", "the cat and the dog " * 5), ("de", "der hund und die katze " * 5), ("de", None), (None, "x")]
    model = train(spark.createDataFrame(rows, "lang string, text string"), vocabulary())
    texts = ["The dog", "die Katze", None, "", "123 !!", "hund" * 50_000, "漢字", "½ ² ① Ⅷ"]
    docs = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "id int, text string, score string")
    found = {r.id: r for r in identify(docs, model, "id").collect()}
    assert [found[k].lang_pred for k in range(6)] == ["en", "de", "und", "und", "und", "de"]
    assert found[7].lang_pred == "und"  # numerals, no letters
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = train(spark.createDataFrame([], "lang string, text string"), vocabulary())
    assert {r.lang_pred for r in identify(docs, nothing, "id").collect()} == {"und"}
