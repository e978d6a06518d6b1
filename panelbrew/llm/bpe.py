"""Byte-level BPE encoding and decoding of texts of any length.

The vocabulary file is that of the ``tokenizers`` library, and ids equal that library's.
Text is cut where its split pattern always cuts. What the pattern leaves in one piece, such
as a megabyte without a blank, is encoded as a tree: halves are encoded in parallel and
joined by encoding a window around the seam again, twice as wide each time, until its first
and last token are the ones already there. A token sequence is the BPE encoding of its text
exactly if each neighbouring pair encodes to itself, so such a join is exact.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space after a letter or digit: the pattern cuts there whatever follows.
SURE_CUT = re.compile(r"(?<=[0-9A-Za-z])(?=[ \n])")
# Characters encoded at once, and bytes of a leaf of the tree.
BLOCK = 1 << 16
LEAF = 1 << 13


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """Encoder and decoder for one vocabulary definition (the text of its JSON file)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        added = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in parsed["model"]["vocab"].items() if token not in added}
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.added_ids = added
        self.base = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of added tokens become those tokens."""
        if len(text) <= BLOCK:
            return np.asarray(self.base.encode_to_numpy(text, allowed_special="all"), np.uint32)
        out = []
        for part in self.added.split(text) if self.added else [text]:
            if part in self.added_ids:
                out.append(np.array([self.added_ids[part]], np.uint32))
            else:
                out += self._blocks(part)
        return np.concatenate(out)

    def encode_ordinary(self, text: str) -> np.ndarray:
        """Ids of a whole text in which strings of added tokens are text like any other."""
        return np.concatenate([np.zeros(0, np.uint32), *self._blocks(text)])

    def _blocks(self, text: str) -> Iterator[np.ndarray]:
        low = 0
        while low < len(text):
            high = len(text)
            if high - low > BLOCK:
                cut = SURE_CUT.search(text, low + BLOCK)
                high = cut.start() if cut else high
            if high - low <= 2 * BLOCK:
                yield np.asarray(self.base.encode_to_numpy(text[low:high], disallowed_special=()), np.uint32)
            else:
                block = text[low:high]
                for _, (a, b) in self.splitter.pre_tokenize_str(block):
                    yield self.encode_piece(block[a:b].encode())
            low = high

    def encode_piece(self, piece: bytes, leaf: int = LEAF) -> np.ndarray:
        """Ids of a piece that the split pattern leaves whole, by concatenation of a tree."""
        def single(data: bytes) -> list[int]:
            return self.base._encode_single_piece(data) if data else []

        if len(piece) <= leaf:
            return np.array(single(piece), np.uint32)
        with ThreadPoolExecutor() as pool:
            level = list(pool.map(single, (piece[k:k + leaf] for k in range(0, len(piece), leaf))))
            while len(level) > 1:
                pairs = [level[k:k + 2] for k in range(0, len(level), 2)]
                level = list(pool.map(lambda pair: self._join(*pair) if len(pair) == 2 else pair[0], pairs))
        return np.array(level[0], np.uint32)

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            seam = self.base._encode_single_piece(self.base.decode_bytes(a + b))
            if (width >= len(left) or seam[0] == a[0]) and (width >= len(right) or seam[-1] == b[-1]):
                return left[:-width] + seam + right[width:]
            width *= 2

    def decode(self, ids: np.ndarray) -> str:
        return self.base.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(definition: str) -> ByteBPE:
    """One encoder per process and vocabulary."""
    return ByteBPE(definition)


def shared_definition(spark: SparkSession, path: str | None = None):
    """The vocabulary file's text, sent to each executor once; its size is fixed."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids, and return both results' digests.

    One row per document: doc_id, n_tokens, SHA-256 of the ids as little-endian unsigned
    32-bit integers, and SHA-256 of the decoded text. A null text counts as empty. Rows are
    independent: repeated rows give repeated results, and other columns are not read.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition.value)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                                   pa.array(text_sha, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the whole documents table."""
    return token_digests(spark.read.parquet(f"{base_dir}/documents.parquet"))
