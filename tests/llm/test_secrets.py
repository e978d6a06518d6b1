"""Fixed patterns, tagging beyond them, exact decoding, and masking. All secrets are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from panelbrew.llm.secrets import Field, _features, mask, pattern_spans, scan, train


def made_up(rng, size=40):
    return "".join(rng.choices("0123456789abcdef", k=size))


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(4)
    texts = []
    for k in range(600):
        plain = [rng.choice(["the", "house", "stands", "in", "17", "Paris,", "and", "reads"]) for _ in range(40)]
        if k % 3 == 0:
            plain.insert(rng.randrange(40), f'{rng.choice(["token", "api_key"])} = "{made_up(rng)}"')
        texts.append((k, " ".join(plain)))
    return train(spark.createDataFrame(texts, "doc_id long, text string"))


def test_patterns():
    assert pattern_spans('API_KEY : "abc123x"') == [(0, 0, 18)]
    assert pattern_spans("secret: token : abcdefgh") == []  # the first match takes the second name and is too short
    assert pattern_spans("éAKIA" + "Z9" * 8 + "x") == [(1, 1, 21)]
    assert pattern_spans("AKIA" + "Z" * 15) == []
    assert pattern_spans("g" + "a1" * 12 + "G") == [(1, 2, 25)]
    assert pattern_spans("paſſword=abcdefgh") == []


def test_field_tags_secrets_under_other_names(spark, field):
    rng = random.Random(9)
    # too short for the hexadecimal pattern, and no listed name
    secret = made_up(rng, 23)
    text = f'the house é stands credential = "{secret}" and reads 17 in Paris,'
    docs = spark.createDataFrame([(1, text, 5), (2, "the house stands in Paris, and reads 17", 5), (3, None, 5), (4, "", 5)],
                                 "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in scan(docs, field).collect()}
    start = text.index(secret)
    assert found[1].spans == f"tagged:{start}:{start + 23}"
    assert [found[k].spans for k in (2, 3, 4)] == ["", "", ""]
    masked = {r.doc_id: r for r in mask(docs, field).collect()}
    assert masked[1].text == text.replace(secret, "[secret]")
    assert (masked[3].text, masked[4].text, masked[1].spans) == (None, "", 5)


def test_what_a_pattern_leaves_of_a_tagged_secret_is_masked(spark):
    text = "é the password=hunter2!x$9, works"
    features, *_ = _features(pa.array([text]))
    field = Field()
    field.weights[features[3, 2], 1] = 9  # tags tokens of the password's size and shape
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert scan(docs, field).first().spans == "assign:6:22,tagged:22:26"
    assert mask(docs, field).first().text == "é the [secret], works"


def test_decoding_is_exact():
    rng = np.random.default_rng(3)
    for _ in range(60):
        field = Field()
        field.weights = rng.normal(0, 2, field.weights.shape) + [2, 0, 0]
        field.steps = rng.normal(0, 1, (3, 3))
        rows = np.array([0, 4, 4, 9])
        features = rng.integers(0, 1000, (9, 2))
        score = field.weights[features].sum(axis=1)
        got = field.tag(features, rows)
        for a, b in zip(rows, rows[1:]):
            def worth(path):
                return sum(score[a + k, y] for k, y in enumerate(path)) + sum(field.steps[x, y] for x, y in zip(path, path[1:]))
            if b > a:
                assert np.isclose(worth(got[a:b]), max(map(worth, itertools.product(range(3), repeat=b - a))), atol=1e-4)
