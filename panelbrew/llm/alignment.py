"""Alignment of the tokens that two tokenizers make of the same texts.

A text is cut wherever a token of both ends; tokens between two cuts are linked. A pair of ids is
counted once for each document that links it, which shows what one vocabulary's token mostly is
in the other.

Pairs are counted in dense vectors. Each bucket of ids has a minimal perfect hash of the pairs met in
the corpus; tasks add up their counts at the hashed places, and the vectors are summed as a tree. A
second pass aligns the documents again and looks up the counts. Documents come in chunks of a few
megabytes, which send and receive each pair once, however many of their documents hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm.bpe import BLOCK, load, shared_definition, tokenizer_file
from panelbrew.llm.perfect_hash import PerfectHash
from panelbrew.llm.slabs import member
from panelbrew.llm.storage import stored

# No token of either kind holds both a blank and a character before it that is no white space. So texts
# can be encoded in parts, cut at such blanks; both tokenizers see a part after a blank again.
BEFORE_WORD = re.compile(r"(?s)(?<=[\S\x1c-\x1f]) (?=.)")
NOWHERE = re.compile("(?!)")

# Text bytes of a chunk.
CHUNK_BYTES = 8 << 20
# Ids of the second vocabulary take this many bits of a pair.
SECOND_BITS = 15
# Buckets by first id. Vocabularies bound a bucket: 50,000 / 256 ids with at most 32,000 partners each.
BUCKETS = 256
# Pairs of chunks that one task counts, and vectors added up at once.
PART_PAIRS = 4 << 20
FAN_IN = 16

_DESCRIBED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class _Tokenizers:
    """The two encoders and the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.first = load(definition)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_bytes = [self.first.base.decode_single_token_bytes(k) for k in range(self.first.base.n_vocab)]
        pieces = ((k, self.second.id_to_piece(k)) for k in range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
        self.sizes = [np.array([len(x) for x in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        # decimal ids with what may follow them in a list of groups
        self.decimals = np.array([f"{k}{mark}" for k in range(max(map(len, self.sizes))) for mark in ",|;"], object)
        self.widths = np.array([len(x) for x in self.decimals])
        crossed = any(re.search("[^▁]▁", piece) for piece in self.second.id_to_piece(list(range(self.second.get_piece_size()))))
        self.cut = NOWHERE if crossed else BEFORE_WORD

    def _first_ids(self, sizes: np.ndarray, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the first vocabulary and the part of each, from encoding all parts in one text.

        A lone full stop between parts keeps their outer white space apart.
        """
        ids = self.first.encode_ordinary("".join(f" {p} ." for p in parts)).astype(np.int64)
        begin, ends = np.cumsum(sizes + 2) - sizes - 2, np.cumsum(self.sizes[0][ids])
        part = np.searchsorted(begin, ends) - 1
        inside = ends - begin[part] <= sizes[part]
        return ids[inside], part[inside]

    def encode(self, parts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids in either vocabulary, and the part of each. Parts whose bytes a tokenizer changes have none."""
        marked = [(" " + p).encode() for p in parts]
        first, of_first = self._first_ids(np.array([len(m) for m in marked], np.int64), parts)
        found = self.second.encode(parts, num_threads=1)
        second = np.fromiter(chain.from_iterable(found), np.int64)
        of_second = np.repeat(np.arange(len(parts)), [len(ids) for ids in found])
        if b"".join(map(self.second_bytes.__getitem__, second.tolist())) != b"".join(marked):  # the first changes none
            same = np.array([b"".join(map(self.second_bytes.__getitem__, ids)) == m for m, ids in zip(marked, found)])
            first, of_first = first[same[of_first]], of_first[same[of_first]]
            second, of_second = second[same[of_second]], of_second[same[of_second]]
        return [first, second], [of_first, of_second]


@lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> _Tokenizers:
    return _Tokenizers(definition, model)


def _different(numbers: np.ndarray) -> np.ndarray:
    """Each of the numbers, which are not negative, once and in order; faster than ``np.unique`` on many."""
    ordered = np.sort(numbers)
    return ordered[np.diff(ordered, prepend=-1) > 0]


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these beginnings and sizes, one range after another."""
    return np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Aligned:
    """Texts as parts, and the tokens of each different part in groups.

    ``part`` and ``text`` say which parts make up which texts, in order. Texts that are empty or whose
    bytes either tokenizer changes have none. ``ids`` are the tokens of all different parts in either
    vocabulary, ``group`` the group of each, and ``of_group`` the part of each group.
    """

    def __init__(self, texts: pa.ChunkedArray | pa.Array, tokenizers: _Tokenizers):
        split = [tokenizers.cut.split(t) if t else [] for t in texts.to_pylist()]
        text = np.repeat(np.arange(len(texts)), [len(parts) for parts in split])
        coded = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
        different, part = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        self.ids, of = tokenizers.encode(different)
        changed = np.bincount(of[0], minlength=len(different)) == 0
        without = np.zeros(len(texts), bool)
        without[text[changed[part]]] = True
        usable = ~without[text]
        self.part, self.text, self.texts, self.parts = part[usable], text[usable], len(texts), len(different)
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(tokenizers.sizes, self.ids)]
        shared, _ = member(*ends)
        self.group = [np.searchsorted(ends[0][shared], e) for e in ends]
        self.of_group = of[0][shared]
        self.tokens = [np.bincount(g, minlength=len(self.of_group)) for g in self.group]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, pair of ids and number of links, for each different pair of a group."""
        def different(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, times = np.unique(group << 20 | ids, return_counts=True)
            return keys >> 20, keys & ((1 << 20) - 1), times

        (group, first, times), (other, second, others) = map(different, self.group, self.ids)
        partners = np.bincount(other, minlength=len(self.of_group))
        own = np.repeat(np.arange(len(group)), partners[group])
        at = _ranges((np.cumsum(partners) - partners)[group], partners[group])
        return self.of_group[group][own], first[own] << SECOND_BITS | second[at], times[own] * others[at]

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Each pair, and how many texts link it."""
        low = (1 << 32) - 1
        part, pair, _ = self.links()
        pairs = _different(part << 32 | pair)
        begin = np.searchsorted(pairs, np.arange(self.parts + 1) << 32)
        used = _different(self.text << 32 | self.part)
        sizes = np.diff(begin)[used & low]
        linked = _different(np.repeat(used >> 32, sizes) << 32 | pairs[_ranges(begin[used & low], sizes)] & low)
        return np.unique(linked & low, return_counts=True)

    def per_text(self, of: np.ndarray, values: np.ndarray | int) -> np.ndarray:
        """Sum over each text's parts, where ``values`` belong to the parts ``of``."""
        parts, texts = np.zeros(self.parts, np.int64), np.zeros(self.texts, np.int64)
        np.add.at(parts, of, values)
        np.add.at(texts, self.text, parts[self.part])
        return texts

    def written(self, tokenizers: _Tokenizers) -> list[str]:
        """Each text's groups: ``a1,a2|b1;a3|b2,b3`` with the ids of both vocabularies in order."""
        (first, second), groups = self.tokens, len(self.of_group)
        codes = np.empty(first.sum() + second.sum(), np.int64)
        for before, mark, ids, group in zip((np.cumsum(second) - second, np.cumsum(first)), (1, 2), self.ids, self.group):
            codes[np.arange(len(ids)) + before[group]] = 3 * ids + mark * (np.diff(group, append=groups) > 0)
        written, widths = "".join(tokenizers.decimals[codes]), np.cumsum(np.r_[0, tokenizers.widths[codes]])
        ends = widths[np.cumsum(np.bincount(self.of_group, first + second, self.parts).astype(np.int64))]
        parts = np.array([written[a:b] for a, b in zip(np.r_[0, ends], ends)], object)[self.part]
        ends = np.cumsum(np.bincount(self.text, minlength=self.texts))
        return ["".join(parts[a:b])[:-1] for a, b in zip(np.r_[0, ends], ends)]


def _chunked(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, text, chunk``, stored; a chunk holds neighbouring rows with about CHUNK_BYTES of text."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = before + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            yield pa.record_batch([*batch.columns, first + ends // CHUNK_BYTES], names=[*batch.schema.names, "chunk"])
            before = int(ends[-1]) if len(ends) else before

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return stored(rows.mapInArrow(number, f"key {rows.schema['key'].dataType.simpleString()}, text string, chunk long"), "aligned_texts")


class _Bucket:
    """The pairs of a bucket by their hashed places, and whatever is known of each."""

    def __init__(self, row: pa.Table):
        self.hash = PerfectHash(row["levels"][0].as_py())
        self.pairs = np.frombuffer(row["pairs"][0].as_py(), np.int64)

    def places(self, pairs: np.ndarray) -> np.ndarray:
        at = self.hash.places(pairs)
        if not np.array_equal(self.pairs[at], pairs):
            raise ValueError("a pair of tokens is missing from the hash")
        return at


def _hashed(pairs: pa.Table) -> pa.Table:
    """One row for a bucket's different pairs: their hash, and the pairs in its order."""
    numbers = pairs["pair"].to_numpy()
    found = PerfectHash.of(numbers)
    ordered = np.empty_like(numbers)
    ordered[found.places(numbers)] = numbers
    return pa.table({"bucket": pairs["bucket"][:1], "levels": pa.array([found.levels], pa.list_(pa.binary())), "pairs": [ordered.tobytes()]})


def _count(met: pa.Table, bucket: pa.Table) -> pa.Table:
    known = _Bucket(bucket)
    counts = np.zeros(len(known.pairs), np.int64)
    np.add.at(counts, known.places(met["pair"].to_numpy()), met["documents"].to_numpy())
    return pa.table({"bucket": met["bucket"][:1], "part": met["part"][:1], "counts": [counts.tobytes()]})


def _add(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors["counts"])
    return pa.table({"bucket": vectors["bucket"][:1], "part": vectors["part"][:1], "counts": [total.tobytes()]})


def _look_up(met: pa.Table, bucket: pa.Table) -> pa.Table:
    known = _Bucket(bucket)
    counts = np.frombuffer(bucket["counts"][0].as_py(), np.int64)
    first = known.pairs >> SECOND_BITS
    highest = np.zeros(int(first.max()) + 1, np.int64)
    np.maximum.at(highest, first, counts)
    at = known.places(met["pair"].to_numpy())
    return pa.table({"chunk": met["chunk"], "pair": met["pair"], "count": counts[at], "best": counts[at] == highest[first[at]]})


class TokenAlignment:
    """Alignment of the ``text`` of ``docs`` by a byte-level BPE file and a SentencePiece model.

    The first encodes each text after a space, which the second adds by itself. A null or empty text,
    and one whose bytes either tokenizer changes, has no tokens and counts nowhere. Rows may repeat and
    keys be null: each row is a document. Other columns are not read.
    """

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text", first: str | None = None, second: str | None = None):
        spark = docs.sparkSession
        definition = shared_definition(spark, first)
        with open(second or tokenizer_file(name="piece_bpe_32k.model"), "rb") as file:
            model = spark.sparkContext.broadcast(file.read())  # a vocabulary file, like the first
        self._load = lambda: _tokenizers(definition.value, model.value)
        self._docs = _chunked(docs, key, text)
        self._met = self._pairs_of_chunks()
        self._counted = self._count_pairs()

    def _pairs_of_chunks(self) -> DataFrame:
        """``chunk, pair, documents`` and the pair's bucket, stored."""
        tokenizers = self._load

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pc.unique(batch["chunk"]):
                    pair, documents = Aligned(batch.filter(pc.equal(batch["chunk"], chunk))["text"], tokenizers()).documents()
                    yield pa.record_batch([np.full(len(pair), chunk.as_py()), pair, documents], names=["chunk", "pair", "documents"])

        met = stored(self._docs.select("text", "chunk").mapInArrow(pairs, "chunk long, pair long, documents long")
                     .withColumn("bucket", F.shiftright("pair", SECOND_BITS) % BUCKETS), "token_pairs")
        # so many parts that no bucket and part holds many more than PART_PAIRS
        return met.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(1 + met.count() // (BUCKETS * PART_PAIRS))))

    def _with_buckets(self, buckets: DataFrame):
        """The pairs of each bucket and part, beside that bucket's row."""
        cells = self._met.select(F.col("bucket").alias("of_bucket"), F.col("part").alias("of_part")).distinct()
        beside = cells.join(buckets, F.col("of_bucket") == buckets["bucket"])
        return self._met.groupBy("bucket", "part").cogroup(beside.groupBy("of_bucket", "of_part"))

    def _count_pairs(self) -> DataFrame:
        """One row per bucket: hash, pairs, and in how many documents each is linked."""
        hashed = stored(self._met.select("bucket", "pair").distinct().groupBy("bucket").applyInArrow(
            _hashed, "bucket long, levels array<binary>, pairs binary"), "hashed_pairs")
        vector = "bucket long, part long, counts binary"
        vectors = self._with_buckets(hashed).applyInArrow(_count, vector)
        parts = (self._met.agg(F.max("part")).first()[0] or 0) + 1
        while parts > 1:
            vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("bucket", "part").applyInArrow(_add, vector)
            parts = -(-parts // FAN_IN)
        return stored(hashed.join(vectors.select("bucket", "counts"), "bucket"), "counted_pairs")

    def pair_counts(self) -> DataFrame:
        """``first_id, second_id, documents`` of every linked pair."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pairs, counts in zip(batch["pairs"], batch["counts"]):
                    pair = np.frombuffer(pairs.as_py(), np.int64)
                    yield pa.record_batch([pair >> SECOND_BITS, pair & ((1 << SECOND_BITS) - 1), np.frombuffer(counts.as_py(), np.int64)],
                                          names=["first_id", "second_id", "documents"])

        return self._counted.select("pairs", "counts").mapInArrow(rows, "first_id long, second_id long, documents long")

    def documents(self) -> DataFrame:
        """One row per document: ``key`` and what its alignment looks like.

        ``n_a`` and ``n_b`` tokens in ``n_groups`` groups with ``n_links`` links. ``count_sum`` adds up the
        counts of the links' pairs; ``n_best`` links have the highest count of their first id. ``groups``
        lists the ids as ``a1,a2|b1;a3|b2,b3``.
        """
        tokenizers = self._load
        answers = self._with_buckets(self._counted).applyInArrow(_look_up, "chunk long, pair long, count long, best boolean")

        def describe(docs: pa.Table, answers: pa.Table) -> pa.Table:
            found = Aligned(docs["text"], tokenizers())
            part, pair, times = found.links()
            order = np.argsort(answers["pair"].to_numpy())
            _, at = member(pair, answers["pair"].to_numpy()[order])
            # parts of texts without tokens may have pairs that nothing was found for; they are not used
            count, best = (answers[c].to_numpy()[order][at] if len(order) else 0 for c in ("count", "best"))
            sums = [found.per_text(found.of_group, x) for x in (*found.tokens, 1)] + [
                found.per_text(part, x) for x in (times, times * best, times * count)]
            return pa.table([docs["key"], *sums, pa.array(found.written(tokenizers()), pa.string())],
                            names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

        key = self._docs.schema["key"].dataType.simpleString()
        return self._docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(describe, f"key {key}, {_DESCRIBED}")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two public vocabularies' tokens of every document align, with a digest of the groups."""
    found = TokenAlignment(spark.read.parquet(f"{base_dir}/documents.parquet")).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.encode("groups", "UTF-8"), 256)).otherwise("")
    return found.select(F.col("key").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
