"""Fingerprints agree as often as the generalised Jaccard similarity says."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from panelbrew.llm.fingerprints import fingerprint, likeness, signatures


def generalised_jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_estimates_generalised_jaccard():
    rng = random.Random(1)
    pairs = []
    for _ in range(40):
        words = rng.choices([f"w{k}" for k in range(60)], k=rng.randint(5, 300))
        other = [w if rng.random() < 0.6 else f"v{rng.randint(0, 20)}" for w in words] + words[:rng.randint(0, 50)]
        pairs.append((" ".join(words), " ".join(other)))
    a, b = (signatures(pa.array([p[k] for p in pairs]), width=1, samples=2000) for k in (0, 1))
    errors = (a == b).mean(axis=1) - [generalised_jaccard(*p) for p in pairs]
    assert np.abs(errors).max() < 0.05
    assert abs(errors.mean()) < 0.01


def test_equal_empty_and_odd_texts(spark):
    texts = ["a b c d", "a  b\nc d", None, "", " ", "a", "b", "x" * 3_000_000, "word " * 200_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    rows = rows.select("id", fingerprint("text").alias("print"))
    prints = {r.id: r.print for r in rows.collect()}
    assert prints[0] == prints[1] != prints[5] != prints[6]
    assert prints[2] == prints[3] == prints[4]
    got = spark.createDataFrame([(prints[0], prints[1]), (prints[5], prints[6]), (None, prints[0])], "a string, b string")
    assert [r[0] for r in got.coalesce(1).select(likeness("a", "b")).collect()] == [1.0, 0.0, None]
