"""Every token has one place, and sequences are nearly full."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from panelbrew.llm.bpe import tokenizer_file
from panelbrew.llm.packing import _best_fit, configurations, pack, pack_documents, planned


def held(plan):
    total = Counter()
    for content, times in plan:
        for length in content:
            total[length] += times
    return total


def test_configurations_hold_the_histogram_and_little_air():
    rng = np.random.default_rng(1)
    for count, tokens in ((0, 64), (3, 64), (500, 64), (200_000, 256), (50_000_000, 128)):
        shares = rng.dirichlet(np.full(tokens, 0.7))
        histogram = np.r_[0, np.round(count * shares)].astype(np.int64)
        plan = configurations(histogram, tokens)
        assert held(plan) == Counter({k: int(n) for k, n in enumerate(histogram) if n})
        assert all(sum(content) <= tokens for content, _ in plan)
        greedy = sum(times for _, times in _best_fit(histogram.copy(), tokens))
        assert sum(times for _, times in plan) <= 1.01 * greedy + 2


def test_the_program_beats_best_fit_on_few_lengths():
    histogram = np.zeros(257, np.int64)
    histogram[[100, 90, 78, 88, 66, 129, 127]] = [5000, 4000, 9000, 3000, 7000, 2000, 2000]
    greedy = sum(times for _, times in _best_fit(histogram.copy(), 256))
    assert sum(times for _, times in configurations(histogram, 256)) < 0.95 * greedy


def test_the_program_places_most_tokens_of_many_rare_lengths():
    lengths = np.minimum(np.random.default_rng(2).lognormal(5, 1, 6000).astype(int) + 1, 512)
    histogram = np.bincount(lengths, minlength=513)
    plan, left = planned(histogram, 512)
    assert held(plan.items()) + Counter({k: int(n) for k, n in enumerate(left) if n}) == held([(lengths.tolist(), 1)])
    assert (left * np.arange(513)).sum() < 0.2 * lengths.sum()
    greedy = sum(times for _, times in _best_fit(histogram.copy(), 512))
    assert sum(times for _, times in configurations(histogram, 512)) <= 1.002 * greedy


def test_documents_are_whole_and_in_place(spark):
    texts = [None, "", "short text", "word " * 90, "a b c " * 40, "short text"] + [f"n{k} " * (k % 37) for k in range(200)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, offset int")
    library = Tokenizer.from_file(tokenizer_file())
    got = pack_documents(docs.repartition(3), tokens=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for number, r in enumerate(sorted(by_doc[k], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert r.length == 64 or number == 0
            at += r.length
        assert at == len(ids)
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64


def test_one_length_on_most_rows_and_no_rows(spark):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, id % 7 + 1, 5) as length")
    got = pack(rows, 16).collect()
    assert len({(r.sequence_id, r.offset) for r in got}) == 6000
    assert pack(rows.limit(0), 16).collect() == []
