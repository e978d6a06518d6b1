"""Repeat removal against a plain search of all earlier documents' windows."""

from __future__ import annotations

import hashlib
import random
import re

from panelbrew.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, slab string, n_words string"


def expected(rows, width):
    seen, out = {}, []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if doc_id is not None:
                seen[window] = min(doc_id, seen.get(window, doc_id))
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - width + 1):
            if doc_id is not None and seen[tuple(words[k:k + width])] < doc_id:
                gone.update(range(k, k + width))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}é" for k in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 30))] for _ in range(6)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages)[rng.randint(0, 3):] if rng.random() < 0.5 else rng.choices(vocabulary, k=9)
        rows.append((doc_id, "".join(w + rng.choice([" ", "\n", "\t  "]) for w in words)))
    rows += [(3, rows[5][1]), (7, rows[7][1]), (None, rows[8][1]), (61, None), (62, ""), (63, "x" * 5000)]
    return rows


def test_removes_what_a_plain_search_finds(spark):
    for width in (13, 6):
        rows = corpus(width)
        docs = spark.createDataFrame([(i, t, "s", "n") for i, t in rows], SCHEMA).repartition(5)
        got = remove_repeats(docs, width)
        assert got.columns == ["doc_id", "text", "slab", "n_words", "n_removed", "kept_sha256"]
        found = got.collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found), key=str) == expected(rows, width)
        for r in found:
            kept = " ".join(WORD.findall(r.text or ""))
            assert hashlib.sha256(kept.encode()).hexdigest() == r.kept_sha256


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
