"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

Patterns find assignments to telling names, access keys and long hexadecimal strings. The
field then tags every token as the begin of a secret, inside one, or outside. It looks at
the token's shape, the words and characters around it and the kind of file, so it also finds
secrets whose names or formats no pattern lists. It is trained here, on what the patterns
find in a bounded sample, without seeing the patterns themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm.words import WHITE_SPACE, mix, words

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_VALUE = 6
ACCESS_LENGTH = 20
# Names that an assignment starts with; a text without any needs no search for them.
NAMES = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "tagged")

# Documents with and without found secrets that the field learns from, and their length limit.
TRAIN_DOCUMENTS = 1500
TRAIN_CHARS = 50_000
# Tokens on each side of a secret that belong to a training sequence.
CONTEXT = 4
PASSES = 60
PRIOR = 1e-3

OUTSIDE, BEGIN, INSIDE = range(3)
WEIGHTS = 1 << 16
PARTING = WHITE_SPACE + b"\"'`,;:=()<>{}[]|"
_PARTING = PARTING.decode()

# Digits, upper case, lower case, and bytes of characters beyond ASCII.
_CLASSES = np.zeros((4, 256), bool)
for _row, _bytes in enumerate((range(48, 58), range(65, 91), range(97, 123), range(128, 256))):
    _CLASSES[_row, list(_bytes)] = 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the fixed patterns, in order."""
    lowered = text.lower()
    spans = []
    if any(name in lowered for name in NAMES):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every token, the tokens' byte ranges in their rows, and the rows' bounds."""
    found = words(texts, lower=True, parting=PARTING)
    count, row = len(found.hashes), found.row_of_word()
    if not count:
        return np.zeros((0, 9), np.int64), found.starts, found.ends, found.rows
    length = found.ends - found.starts

    def count_of(members: np.ndarray) -> np.ndarray:
        until = np.cumsum(members[found.data], dtype=np.int32)
        return until[found.ends - 1] - until[found.starts] + members[found.data[found.starts]]

    digits, upper, lower, wide = map(count_of, _CLASSES)
    size = np.minimum(length, 63) // 4
    shares = [np.ceil(4 * x / length).astype(np.int64) for x in (digits, upper, lower, wide)]
    shape = shares[0] + 5 * (shares[1] + 5 * (shares[2] + 5 * shares[3]))
    first, last = np.zeros(count, bool), np.zeros(count, bool)
    first[found.rows[:-1][np.diff(found.rows) > 0]] = True
    last[found.rows[1:][np.diff(found.rows) > 0] - 1] = True
    before = np.where(first, 0, np.r_[0, found.hashes[:-1]].astype(np.uint64))
    after = np.where(last, 0, np.r_[found.hashes[1:], 0].astype(np.uint64))
    data = np.r_[found.data, 32, 32]
    # the file: how much of it is digits, and how much is neither letter nor digit
    total = np.maximum(1, np.bincount(row, length, len(texts)))
    numbers = np.ceil(8 * np.bincount(row, digits, len(texts)) / total)[row]
    signs = np.ceil(8 * np.bincount(row, length - digits - upper - lower - wide, len(texts)) / total)[row]
    columns = [size, shape, size * 625 + shape, before, after, data[found.starts - 1], data[found.ends], numbers, signs]
    out = np.stack([(mix(np.asarray(c).astype(np.uint64) * np.uint64(16) + np.uint64(k)) % np.uint64(WEIGHTS))
                    .astype(np.int64) for k, c in enumerate(columns)], axis=1)
    return out, found.starts, found.ends, found.rows


class Field:
    """Linear-chain conditional random field over hashed features and three tags."""

    def __init__(self):
        self.weights = np.zeros((WEIGHTS, 3))
        self.weights[:, OUTSIDE] = 1e-6  # an untrained field tags nothing
        self.steps = np.zeros((3, 3))

    def fit(self, features: np.ndarray, tags: np.ndarray, present: np.ndarray) -> None:
        """Maximise the penalised likelihood of tag sequences (sequence, place) by adaptive steps."""
        size = tags.shape[1]
        weight_scale, step_scale = np.full_like(self.weights, 1e-8), np.full((3, 3), 1e-8)
        truth = np.eye(3)[tags] * present[..., None]
        pairs = present[:, 1:] & present[:, :-1]
        seen = np.einsum("sia,sib->ab", truth[:, :-1] * pairs[..., None], truth[:, 1:])
        for _ in range(PASSES):
            score = self.weights[features].sum(axis=2) * present[..., None]
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for i in range(1, size):
                moved = _log_sum(ahead[:, i - 1, :, None] + self.steps, 1) + score[:, i]
                ahead[:, i] = np.where(present[:, i, None], moved, ahead[:, i - 1])
            for i in range(size - 2, -1, -1):
                moved = _log_sum(self.steps + (score[:, i + 1] + back[:, i + 1])[:, None, :], 2)
                back[:, i] = np.where(present[:, i + 1, None], moved, 0)
            total = _log_sum(ahead[:, -1], 1)
            chance = np.exp(ahead + back - total[:, None, None]) * present[..., None]
            both = np.exp(ahead[:, :-1, :, None] + self.steps + (score + back)[:, 1:, None, :] - total[:, None, None, None])
            gradient = np.zeros_like(self.weights)
            wrong = (truth - chance)[present]
            for column in features[present].T:
                for tag in range(3):
                    gradient[:, tag] += np.bincount(column, wrong[:, tag], WEIGHTS)
            gradient -= PRIOR * self.weights
            change = seen - (both * pairs[..., None, None]).sum(axis=(0, 1)) - PRIOR * self.steps
            weight_scale += gradient ** 2
            step_scale += change ** 2
            self.weights += 0.3 * gradient / np.sqrt(weight_scale)
            self.steps += 0.3 * change / np.sqrt(step_scale)

    def tag(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Most likely tags of every row's tokens (Viterbi).

        A token is outside on every best path if that beats its other tags by more than any
        change of neighbouring steps can return. Only runs between such tokens are searched.
        """
        score = np.zeros((len(features), 3), np.float32)
        weights = self.weights.astype(np.float32)
        for column in features.T:
            score += weights[column]
        around = self.steps[:, :, None] + self.steps[None]  # from a by y to b
        most = max(0.0, float((around - around[:, OUTSIDE:OUTSIDE + 1]).max()),
                   float((self.steps - self.steps[:, OUTSIDE:OUTSIDE + 1]).max()),
                   float((self.steps - self.steps[OUTSIDE]).max()))
        tags = np.zeros(len(features), np.int64)
        unsure = np.flatnonzero(score[:, OUTSIDE] - score[:, 1:].max(axis=1, initial=-np.inf) <= most)
        row = np.searchsorted(rows, unsure, side="right")
        for run in np.split(unsure, np.flatnonzero((np.diff(unsure) > 1) | (np.diff(row) > 0)) + 1):
            if len(run):
                low, high = int(run[0]), int(run[-1]) + 1
                tags[low:high] = self._best_path(score[low:high], low not in rows, high not in rows)
        return tags

    def _best_path(self, score: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
        best = score[0] + (self.steps[OUTSIDE] if after_outside else 0)
        came = []
        for row in score[1:]:
            ways = best[:, None] + self.steps
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        path = [int(np.argmax(best + (self.steps[:, OUTSIDE] if before_outside else 0)))]
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        return path[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis=axis))


def _tagged(texts: pa.Array, patterns: list[list[tuple[int, int, int]]], starts: np.ndarray, ends: np.ndarray,
            rows: np.ndarray) -> np.ndarray:
    """Tags that the pattern spans give to tokens; of an assignment, only the value is secret."""
    tags = np.zeros(len(starts), np.int64)
    base = 0
    for k, (text, spans) in enumerate(zip(texts.to_pylist(), patterns)):
        for start, kind, end in spans:
            if kind == 0:
                start = ASSIGN.match(text, start).start(2)
            low, high = base + len(text[:start].encode()), base + len(text[:end].encode())
            at = np.flatnonzero((starts[rows[k]:rows[k + 1]] < high) & (ends[rows[k]:rows[k + 1]] > low)) + rows[k]
            tags[at] = INSIDE
            tags[at[:1]] = BEGIN
        base += len((text or "").encode())
    return tags


def _sequences(texts: pa.Array, patterns: list[list[tuple[int, int, int]]], seed: int) -> tuple[np.ndarray, ...]:
    """Features, tags and presence of the tokens around secrets, odd tokens and random ones."""
    features, starts, ends, rows = _features(texts)
    tags = _tagged(texts, patterns, starts, ends, rows)
    counts = np.diff(rows)[np.diff(rows) > 0]
    others = rows[:-1][np.diff(rows) > 0] + (np.random.default_rng(seed).random(len(counts)) * counts).astype(np.int64)
    # long tokens that are no secrets teach more than common words
    odd = np.flatnonzero((tags == OUTSIDE) & (ends - starts >= 14))[:len(texts)]
    at = np.concatenate([np.flatnonzero(tags == BEGIN), others, odd])[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
    row = np.searchsorted(rows, at[:, CONTEXT], side="right")[:, None]
    present = (at >= rows[row - 1]) & (at < rows[row])
    order = np.argsort(~present, axis=1, kind="stable")  # sequences start with a present token
    at, present = np.take_along_axis(at, order, 1), np.take_along_axis(present, order, 1)
    at = np.where(present, at, 0)
    return features[at], tags[at], present


def train(docs: DataFrame, documents: int = TRAIN_DOCUMENTS) -> Field:
    """Fit a field to at most ``documents`` texts with secrets and as many others."""
    short = docs.where(F.char_length("text").between(1, TRAIN_CHARS)).select("text")
    hit = F.col("text").rlike(f"(?i){ASSIGN.pattern}|(?-i){ACCESS.pattern}|{HEX.pattern}")
    field, parts, secret = Field(), [], False
    for chosen in (short.where(hit), short.where(~hit)):
        sample = [r.text for r in chosen.limit(documents).toLocalIterator()]
        for low in range(0, len(sample), 100):
            patterns = [pattern_spans(t) for t in sample[low:low + 100]]
            secret |= any(patterns)
            parts.append(_sequences(pa.array(sample[low:low + 100], pa.string()), patterns, low))
    if secret:
        field.fit(*map(np.concatenate, zip(*parts)))
    return field


def _uncovered(low: int, high: int, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of a range that ``spans``, in order, leave out."""
    for start, _, end in spans:
        if start >= high:
            break
        if start > low:
            yield low, start
        low = max(low, end)
    if low < high:
        yield low, high


def find_spans(texts: pa.Array, field: Field) -> list[list[tuple[int, int, int]]]:
    """All spans (start, kind, end) of each text in characters: the patterns', and what the field finds beyond them."""
    out = [pattern_spans(t or "") for t in texts.to_pylist()]
    features, starts, ends, rows = _features(texts)
    tags = field.tag(features, rows)
    marked = np.flatnonzero(tags)
    for k in np.unique(np.searchsorted(rows, marked, side="right") - 1).tolist():
        text = texts[k].as_py()
        own = marked[(marked >= rows[k]) & (marked < rows[k + 1])]
        first = np.flatnonzero((np.diff(own, prepend=-2) > 1) | (tags[own] == BEGIN))
        base = sum(len((t.as_py() or "").encode()) for t in texts[:k])
        place = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # characters up to each byte
        taken = out[k][:]
        for a, b in zip(own[first], own[np.r_[first[1:], len(own)] - 1]):
            low, high = int(place[starts[a] - base]) - 1, int(place[ends[b] - base - 1])
            for begin, end in _uncovered(low, high, taken):
                # like tokens, parts neither start nor end with characters that part tokens
                end = begin + len(text[begin:end].rstrip(_PARTING))
                start = end - len(text[begin:end].lstrip(_PARTING))
                if start < end:
                    out[k].append((start, 3, end))
        out[k].sort()
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, field: Field) -> DataFrame:
    """Spans of secrets in every whole text.

    Returns doc_id, the number of spans of each pattern, the SHA-256 of the patterns' spans
    and all spans as ``kind:start:end`` in characters, end exclusive, joined by commas. A
    null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a fixed number of weights

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                spans = find_spans(part["text"], shared.value)
                base = [[s for s in found if s[1] < 3] for found in spans]
                counts = [pa.array([sum(s[1] == kind for s in found) for found in base], pa.int64()) for kind in range(3)]
                digests = [hashlib.sha256(_joined(found).encode()).hexdigest() for found in base]
                yield pa.record_batch([part["doc_id"], *counts, pa.array(digests, pa.string()),
                                       pa.array(map(_joined, spans), pa.string())],
                                      names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask(docs: DataFrame, field: Field, replacement: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced; all other columns and texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def cover(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, at = [], 0
        for start, _, end in spans:
            if start > at or not out:  # spans that touch are one secret
                out += [text[at:start], replacement]
            at = max(at, end)
        return "".join([*out, text[at:]])

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(texts), 200):
            part = texts.slice(low, 200)
            out += [t and cover(t, s) for t, s in zip(part.to_pylist(), find_spans(part, shared.value))]
        return pa.array(out, pa.string())

    return docs.withColumn("text", masked("text"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return scan(docs, train(docs))
