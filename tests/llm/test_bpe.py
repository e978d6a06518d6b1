"""Encoding equals the tokenizers library's, whatever the text's length and shape."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelbrew.llm.bpe import BLOCK, load, token_digests, tokenizer_file


@pytest.fixture(scope="module")
def bpe():
    with open(tokenizer_file(), encoding="utf-8") as file:
        return load(file.read())


def test_pieces_join_exactly(bpe):
    rng = random.Random(5)
    for _ in range(400):
        piece = "".join(rng.choice("abcdetioné漢") for _ in range(rng.randint(0, 300))).encode()
        whole = bpe.base._encode_single_piece(piece) if piece else []
        assert bpe.encode_piece(piece, leaf=rng.randint(1, 40)).tolist() == whole


def test_long_texts_match_the_library(spark, bpe):
    library = Tokenizer.from_file(tokenizer_file())
    texts = [" " * (3 * BLOCK) + "x", "ab" * (2 * BLOCK), "word and\n" * BLOCK, "漢字かな" * BLOCK,
             "aé" * BLOCK + "<|endoftext|>  \n" * 9000, "x<|endoftext|> 's 'sup\r\n\r\n  it's", "", None]
    got = token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in got.collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
