"""Language identification by word-piece unigrams summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass over its
characters, and a text's is the product over its words. The probabilities are fitted by
expectation maximisation: pieces are counted by how likely each segmentation is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm.bpe import tokenizer_file
from panelbrew.llm.storage import stored
from panelbrew.llm.words import mix

# Labelled documents drawn per language, in expectation, and passes of the fit.
TRAIN_DOCUMENTS = 1000
PASSES = 3
# Longer pieces are left out; longer words are scored in parts of this many characters.
PIECE_CHARS = 8
PART_CHARS = 24
# Probability of a character that no piece covers, and the count each piece starts with.
UNKNOWN = 1e-7
SMOOTHING = 0.05
# Words whose scores a task keeps.
CACHE_WORDS = 400_000
UNDETERMINED = "und"

START = "▁"
LETTERS = regex.compile(r"\p{L}+")
_STEP = np.uint64(0xD6E8FEB86659FD93)


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of letters, with or without the mark of a word's start, of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or tokenizer_file(name="piece_bpe_32k.model"))
    pieces = {model.id_to_piece(k).lower() for k in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= PIECE_CHARS and LETTERS.fullmatch(p.removeprefix(START)))


class PieceModel:
    """Piece probabilities per language, and word scores from them."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        hashes = np.array([self._hash(np.array([[ord(c)] for c in p], np.uint64)) for p in pieces]).ravel()
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        counts = np.ones((len(pieces), len(languages))) if counts is None else counts + SMOOTHING
        self.probabilities = counts / counts.sum(axis=0)

    @staticmethod
    def _hash(characters: np.ndarray) -> np.ndarray:
        total = np.zeros(characters.shape[1:], np.uint64)
        for c in characters:
            total = mix(total * _STEP + c)
        return total

    def _arcs(self, characters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, words and pieces of all pieces found in words given as columns of characters."""
        size = len(characters)
        for start in range(size):
            total = np.zeros(characters.shape[1], np.uint64)
            for end in range(start + 1, min(size, start + PIECE_CHARS) + 1):
                total = mix(total * _STEP + characters[end - 1])
                at = np.minimum(np.searchsorted(self.hashes, total), len(self.hashes) - 1)
                found = np.flatnonzero(self.hashes[at] == total)
                yield start, end, found, self.order[at[found]]

    def _by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            text = "".join([words[k] for k in at])
            yield at, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(at), length).T.astype(np.uint64)

    def _forward(self, size: int, words: int, arcs: list) -> np.ndarray:
        sums = np.zeros((size + 1, words, len(self.languages)))
        sums[0] = 1
        arcs = iter(arcs)
        arc = next(arcs, None)
        for start in range(size):
            sums[start + 1] += sums[start] * UNKNOWN
            while arc is not None and arc[0] == start:
                _, end, found, piece = arc
                sums[end, found] += sums[start, found] * self.probabilities[piece]
                arc = next(arcs, None)
        return sums

    def scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word part in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at, characters in self._by_length(words):
            out[at] = np.log(self._forward(*characters.shape, self._arcs(characters))[-1])
        return out

    def expected_counts(self, words: list[str], language: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Pieces used by the words of each language, weighting segmentations by probability."""
        counts = np.zeros((len(self.pieces), len(self.languages)))
        for at, characters in self._by_length(words):
            size, own = len(characters), language[at]
            arcs = list(self._arcs(characters))
            each = np.arange(len(at))
            before = self._forward(*characters.shape, arcs)[:, each, own]
            after = np.zeros_like(before)
            after[size] = 1
            for start in range(size - 1, -1, -1):
                after[start] += after[start + 1] * UNKNOWN
                for _, end, found, piece in (a for a in arcs if a[0] == start):
                    after[start, found] += after[end, found] * self.probabilities[piece, own[found]]
            for start, end, found, piece in arcs:
                use = before[start, found] * self.probabilities[piece, own[found]] * after[end, found]
                np.add.at(counts, (piece, own[found]), times[at[found]] * use / before[size, found])
        return counts


def word_parts(text: str) -> list[str]:
    """Lower-case words of letters, each marked at its start; very long ones in several parts."""
    words = LETTERS.findall(text.lower())
    if words and len(max(words, key=len)) >= PART_CHARS:
        return [(START + w)[k:k + PART_CHARS] for w in words for k in range(0, len(w) + 1, PART_CHARS)]
    return [START + w for w in words]


def train(labelled: DataFrame, pieces: list[str], documents: int = TRAIN_DOCUMENTS) -> PieceModel:
    """Fit piece probabilities to about ``documents`` texts of each ``lang``.

    Rows without text or language are not used. Word counts are gathered by Spark; the model
    has one number per piece and language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    totals = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return PieceModel(pieces, languages)
    sample = labelled.sampleBy("lang", {k: min(1.0, documents / n) for k, n in totals.items()}, seed=1)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found, times = np.unique(np.array(word_parts(text.as_py()), object), return_counts=True)
                yield pa.record_batch([pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found, pa.string()),
                                       pa.array(times, pa.int64())], names=["lang", "word", "times"])

    counted = stored(sample.mapInArrow(parts, "lang string, word string, times long")
                     .groupBy("lang", "word").agg(F.sum("times").alias("times")), "language_words")
    model = PieceModel(pieces, languages)
    for _ in range(PASSES):

        def expect(batches: Iterator[pa.RecordBatch], now: PieceModel = model) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                language = np.searchsorted(now.languages, batch["lang"].to_pylist())
                counts = now.expected_counts(batch["word"].to_pylist(), language, batch["times"].to_numpy())
                piece, lang = np.nonzero(counts)
                yield pa.record_batch([piece, lang, counts[piece, lang]], names=["piece", "lang", "expected"])

        sums = (counted.mapInArrow(expect, "piece long, lang long, expected double")
                .groupBy("piece", "lang").agg(F.sum("expected").alias("expected")).toPandas())
        counts = np.zeros((len(pieces), len(languages)))
        counts[sums["piece"], sums["lang"]] = sums["expected"]
        model = PieceModel(pieces, languages, counts)
    return model


def identify(docs: DataFrame, model: PieceModel, *carried: Column | str) -> DataFrame:
    """Language and its probability for the whole ``text`` of each row, with ``carried`` columns.

    Columns ``lang_pred`` and ``score``. A text that is null or has no letter is ``und`` with
    score 0. Nothing but the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per piece and language
    rows = docs.select(*carried, F.col("text").alias("_text"))
    names = rows.columns[:-1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = [word_parts(t.as_py() or "") for t in part["_text"]]
                if len(known) > CACHE_WORDS:
                    known, scores = {}, scores[:0]
                new = [w for w in set().union(*texts) if w not in known]
                if new:
                    known.update(zip(new, range(len(scores), len(scores) + len(new))))
                    scores = np.concatenate([scores, model.scores(new)])
                languages, sure = [], []
                for words in texts:
                    if not words or not model.languages:
                        languages.append(UNDETERMINED)
                        sure.append(0.0)
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    languages.append(model.languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.record_batch([*(part[n] for n in names), pa.array(languages, pa.string()),
                                       pa.array(sure, pa.float64())], names=[*names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train(docs.where(remainder != 2), vocabulary())
    return identify(docs, model, "doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"))
