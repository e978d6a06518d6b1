"""Alignments and pair counts against loops over single tokens, and the hash behind the counts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelbrew.llm import alignment
from panelbrew.llm.alignment import TokenAlignment, aligned_documents
from panelbrew.llm.perfect_hash import PerfectHash


def plain_groups(text: str | None, first: Tokenizer, second, letters: dict[str, int]):
    """Groups of ids from walking both token rows side by side."""
    marked = (" " + (text or "")).encode()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
    if not text or b"".join(x for _, x in a) != marked or b"".join(x for _, x in b) != marked:
        return []
    groups, at, bt, i, j = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at <= bt and i < len(a):
            groups[-1][0].append(a[i][0])
            at, i = at + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            bt, j = bt + len(b[j][1]), j + 1
        if at == bt:
            groups.append(([], []))
    return groups[:-1]


def plain_result(texts: dict[int, str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    groups = {k: plain_groups(t, first, second, letters) for k, t in texts.items()}
    links = {k: [(a, b) for x, y in g for a in x for b in y] for k, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    out = {}
    for k, g in groups.items():
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        out[k] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links[k]),
                  sum(counts[p] == highest[p[0]] for p in links[k]), sum(counts[p] for p in links[k]),
                  hashlib.sha256(written.encode()).hexdigest() if g else "")
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_documents_align_as_token_by_token(spark, folder, request, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 50_000)
    monkeypatch.setattr(alignment, "BUCKETS", 8)
    monkeypatch.setattr(alignment, "PART_PAIRS", 1000)  # several parts, so that vectors are added up
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    base = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, base).collect()}
    assert found == plain_result(texts)


def test_odd_texts(spark):
    texts = [None, "", " ", "  two  blanks ", "\n\t", "<|endoftext|> is text", "</s> <unk>", "a▁b", "日本語のテキスト、です。", "👩‍👩‍👧 x",
             "\x00", "x" * 30_000, "ﬁ é é", "the the the", "the the the", "long text of many words, " * 20_000]
    rows = [(k, t, "z", 1) for k, t in enumerate(texts)]
    aligned = TokenAlignment(spark.createDataFrame(rows, "doc_id long, text string, pair string, chunk int"))
    found = {r.key: r for r in aligned.documents().collect()}
    expected = plain_result(dict(enumerate(texts)))
    for k, r in found.items():
        digest = hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else ""
        assert (*tuple(r)[1:7], digest) == expected[k], texts[k]
    assert len(found) == len(texts)
    assert found[0].n_a == found[1].n_a == found[7].n_a == 0
    counts = aligned.pair_counts().collect()
    assert len(counts) == len({(r.first_id, r.second_id) for r in counts}) and max(r.documents for r in counts) >= 4


def test_empty_table_and_rows_without_key(spark):
    schema = "doc_id long, text string"
    nothing = TokenAlignment(spark.createDataFrame([], schema))
    assert nothing.documents().count() == 0 and nothing.pair_counts().count() == 0
    found = TokenAlignment(spark.createDataFrame([(None, "same text")] * 3, schema)).documents().collect()
    assert [(r.key, r.count_sum) for r in found] == [(None, 3 * r.n_links) for r in found] and len(found) == 3


def test_perfect_hash_gives_every_number_its_own_place():
    numbers = np.random.default_rng(1).choice(1 << 40, 50_000, replace=False)
    found = PerfectHash.of(numbers)
    assert sorted(found.places(numbers)) == list(range(len(numbers)))
    assert np.array_equal(PerfectHash(found.levels).places(numbers), found.places(numbers))
    assert sum(map(len, found.levels)) * 8 < 5 * len(numbers)
    assert len(PerfectHash.of(numbers[:0]).places(numbers[:0])) == 0
