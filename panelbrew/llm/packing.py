"""Token sequences of fixed length packed from whole documents.

Only the histogram of lengths decides which lengths share a sequence, so the plan is made
from at most as many numbers as a sequence has tokens, whatever the number of documents. A
configuration linear program covers the histogram: multiplicative weights raise the price of
lengths that lag behind, and a knapsack over the prices finds the best configurations. The
solution is rounded to whole sequences, and what rounding leaves is packed best fit, longest
first. Documents then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbrew.llm.bpe import load, shared_definition
from panelbrew.llm.storage import stored

SEQUENCE_TOKENS = 2048
# Ends each document.
END_ID = 0
# Price changes in the first solution and in each later one, the first change for a length that got nothing
# (later ones shrink), and how far below the best a configuration may be worth.
ROUNDS = 80
MORE_ROUNDS = 16
LEARNING_RATE = 0.3
SLACK = 0.003
# The program is solved again while it places this share of the tokens that are left.
GOOD_PART = 0.1

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most ``tokens`` ids that make up each document and its end id.

    Only longer documents are cut; all their pieces but the first are full. A null text is
    empty and has one piece, the end id.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(bpe.encode(text.as_py() or ""), END_ID).astype("<u4")
                ends = range(len(ids) % tokens or tokens, len(ids) + 1, tokens)
                for piece, end in enumerate(ends):
                    start = max(0, end - tokens) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                {k: pd.Series(v, dtype=t) for k, v, t in zip(
                    ("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows) if rows else [()] * 5,
                    ("Int64", "int32", "int64", "int64", "int64"))}), preserve_index=False)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def _knapsack(prices: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every room from 0 to ``tokens``: the value of its best filling, a length in it, and the tokens used.

    ``prices[l]`` is the price of length ``l``, 0 if there is none.
    """
    lengths = np.flatnonzero(prices)
    offered = prices[lengths]
    fitting = np.searchsorted(lengths, np.arange(tokens + 1), side="right")
    value, choice, used = np.zeros(tokens + 1), np.zeros(tokens + 1, np.int64), np.zeros(tokens + 1, np.int64)
    for room in range(1, tokens + 1):
        value[room], used[room] = value[room - 1], used[room - 1]
        if fitting[room]:
            worth = value[room - lengths[:fitting[room]]] + offered[:fitting[room]]
            best = worth.argmax()
            if worth[best] > value[room]:
                value[room], choice[room], used[room] = worth[best], lengths[best], room
    return value, choice, used


def _program(left: np.ndarray, tokens: int, weight: np.ndarray, turns: range) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the configuration program on a histogram; yield configurations and their rounded numbers.

    Each round, every length asks for the best configuration that holds it, and gets it if that is nearly
    the best of all. Lengths that were given too little become dearer, the others cheaper. The solution is
    the mean of the second half of the rounds; its fractions are added up and rounded as they come.
    ``weight``, the price per token of each length, is changed in place, so the next solution starts from it.
    """
    lengths = np.flatnonzero(left)
    demand = left[lengths].astype(float)
    sequences = (demand * lengths).sum() / tokens
    rounded, warm = 0.5, turns[len(turns) // 2]
    for turn in turns:
        prices = np.zeros(tokens + 1)
        prices[lengths] = lengths * weight[lengths]
        value, choice, used = _knapsack(prices, tokens)
        good = np.flatnonzero(prices[lengths] + value[tokens - lengths] >= (1 - SLACK) * value[tokens])
        amount = demand[good] * lengths[good]
        amount *= sequences / amount.sum()
        held, room = [lengths[good]], used[tokens - lengths[good]]
        while room.any():
            held.append(choice[room])
            room = used[room - choice[room]]
        contents = np.array(held)
        supply = np.bincount(contents.ravel(), np.broadcast_to(amount, contents.shape).ravel(), tokens + 1)[lengths]
        weight[lengths] *= np.exp(LEARNING_RATE / np.sqrt(turn + 1) * np.clip(1 - supply / demand, -1, 1))
        if turn >= warm:
            running = rounded + np.cumsum(amount) / (turns.stop - warm)
            times = np.diff(np.floor(running), prepend=0).astype(np.int64)
            rounded = running[-1] % 1
            for k in np.flatnonzero(times):
                yield contents[contents[:, k] > 0, k], int(times[k])


def planned(histogram: np.ndarray, tokens: int) -> tuple[dict[tuple[int, ...], int], np.ndarray]:
    """Sequences that the program fills, and the pieces that its rounding leaves.

    The program is solved again on what is left for as long as that places a good part of it.
    """
    left, plan = histogram.astype(np.int64), defaultdict(int)
    length, weight, turns = np.arange(tokens + 1), np.ones(tokens + 1), range(ROUNDS)
    while left.any():
        before = (left * length).sum()
        for content, times in _program(left.copy(), tokens, weight, turns):
            each, copies = np.unique(content, return_counts=True)
            times = min(times, int((left[each] // copies).min()))
            if times:
                plan[tuple(np.repeat(each, copies)[::-1].tolist())] += times
                left[each] -= times * copies
        turns = range(turns.stop, turns.stop + MORE_ROUNDS)
        if (left * length).sum() > (1 - GOOD_PART) * before:
            break
    return plan, left


def configurations(histogram: np.ndarray, tokens: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Configurations (lengths in one sequence) and how many sequences use each.

    ``histogram[l]`` counts the pieces of length ``l``; together the configurations hold
    exactly those. Should rounding cost more sequences than plain best fit needs, that is the plan.
    """
    plan, left = planned(histogram, tokens)
    plans = _best_fit(left, tokens, plan), _best_fit(histogram.astype(np.int64), tokens)
    return min(plans, key=lambda found: sum(times for _, times in found))


def _best_fit(left: np.ndarray, tokens: int, begun: dict[tuple[int, ...], int] | None = None) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, on counts, into sequences already begun and new ones.

    Sequences with equal contents are handled at once.
    """
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for content, times in (begun or {}).items():
        rooms[tokens - sum(content)].append((content, times))
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in sorted(r for r in rooms if r >= length):
            while count and rooms[room]:
                content, times = rooms[room].pop()
                fit = min(room // length, -(-count // times))
                used = min(times, count // fit)
                rooms[room - fit * length].append((content + (length,) * fit, used))
                if times > used:
                    rooms[room].append((content, times - used))
                count -= used * fit
        fit = tokens // length
        if count >= fit:
            rooms[tokens - fit * length].append(((length,) * fit, count // fit))
        if count % fit:
            rooms[tokens - count % fit * length].append(((length,) * (count % fit), 1))
    return [entry for entries in rooms.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences and where in them."""
    rows, sequence = [], 0
    for content, times in plan:
        offset = 0
        for length in content:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "times", "sequence", "offset"], dtype="int64")
    places = places.sort_values("length", kind="stable")
    places["rank"] = places.groupby("length")["times"].cumsum() - places["times"]
    return places


def pack(parts: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored rows with a ``length`` from 1 to ``tokens``.

    Rows of one sequence lie side by side from offset 0 on. Equal rows are placed like any
    others; an empty table stays empty. ``parts`` is read several times.
    """
    spark = parts.sparkSession
    given = [F.col(f"`{c}`") for c in parts.columns if c not in ("sequence_id", "offset")]
    rows = parts.select(F.struct(*given).alias("row"), F.col("length").cast("long").alias("length"),
                        F.monotonically_increasing_id().alias("tie"))
    found = rows.groupBy("length").count().toPandas()
    histogram = np.zeros(tokens + 1, np.int64)
    histogram[found["length"]] = found["count"]
    places = _places(configurations(histogram, tokens))
    # a frequent length is ranked in several cells
    cell_rows = max(1000, histogram.sum() // (3 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    cells = np.maximum(1, -(-histogram // cell_rows))
    first = np.cumsum(cells) - cells

    @F.pandas_udf("long")
    def cell_of(length: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(first[length.to_numpy()] + tie.to_numpy() % cells[length.to_numpy()])

    celled = rows.withColumn("cell", cell_of("length", "tie"))
    counts = celled.groupBy("cell").count().toPandas()
    before = np.zeros(int(cells.sum()) + 1, np.int64)
    before[counts["cell"].to_numpy() + 1] = counts["count"]
    before = np.cumsum(before)
    wide = np.int64(1) << 44
    keys = (places["length"] * wide + places["rank"]).to_numpy()
    sequence, offset, start = (places[c].to_numpy() for c in ("sequence", "offset", "rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, cell: pd.Series, number: pd.Series) -> pd.DataFrame:
        length = length.to_numpy()
        rank = before[cell.to_numpy()] - before[first[length]] + number.to_numpy() - 1
        at = np.searchsorted(keys, length * wide + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank - start[at], "offset": offset[at]})

    number = F.row_number().over(Window.partitionBy("cell").orderBy("tie"))
    return (celled.withColumn("number", number).withColumn("place", place("length", "cell", "number"))
            .select("row.*", "place.*"))


def pack_documents(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with the sequence and offset of each."""
    return pack(stored(pieces(docs, tokens, tokenizer), "pieces"), tokens)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
