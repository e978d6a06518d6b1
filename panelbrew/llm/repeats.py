"""Removal of passages that an earlier document already holds.

Fixed blocks are the anchors. Every document is an index of its non-overlapping blocks of 7
words, and every rolling window of 7 words probes that index. A repeat of 13 words or more
holds a whole block wherever it starts, so a passage without a hit is unique. Around hits,
windows of 13 words are compared with those of earlier documents; overlapping repeated
windows join into maximal repeats, and their words go.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm import slabs
from panelbrew.llm.ranges import range_of, sampled_boundaries
from panelbrew.llm.words import Words, windows, words

# Shortest repeat that is removed, in words. A window this long holds a block of half its
# length at any offset.
REPEAT_WORDS = 13

_HASHES = pa.schema([("slab", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()), ("anchors", pa.binary())])
_SENT = "slab int, part int, hashes binary, anchors binary"


def _distinct(hashes: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, each with whether any of its flags is set."""
    order = np.argsort(hashes)
    hashes, flags = hashes[order], flags[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], np.logical_or.reduceat(flags, first) if len(first) else flags


def _blocks(found: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block-length windows of all words, which are full, and which are index blocks."""
    hashes, full = windows(found, width)
    place = np.arange(len(hashes)) - np.repeat(found.rows[:-1], np.diff(found.rows))
    return hashes, full, full & (place % width == 0)


def _send(slab: int, hashes: np.ndarray, flags: np.ndarray, bits: int) -> pa.Table:
    return slabs.table(_HASHES, [(slab, part, slabs.pack(hashes[at]), np.packbits(flags[at]).tobytes())
                                 for part, at in slabs.by_part(hashes, bits)])


def _meet(requests: pa.Table, chosen) -> pa.Table:
    """Return to each slab those of its hashes that ``chosen(slabs, anchors, groups)`` marks."""
    senders = requests["slab"].to_numpy()
    lists = [slabs.unpack(x.as_py()) for x in requests["hashes"]]
    flags = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(h)).astype(bool)
             for x, h in zip(requests["anchors"], lists)]
    sizes = [len(x) for x in lists]
    hashes, sender = np.concatenate(lists), np.repeat(senders, sizes)
    order = np.lexsort((sender, hashes))
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    marked = np.zeros(len(hashes), bool)
    marked[order] = chosen(sender[order], np.concatenate(flags)[order], first, np.diff(np.r_[first, len(ordered)]))
    part = requests["part"][0].as_py()
    kept = [h[m] for h, m in zip(lists, np.split(marked, np.cumsum(sizes)[:-1]))]
    return slabs.table(_HASHES, [(s, part, slabs.pack(h), b"") for s, h in zip(senders.tolist(), kept) if len(h)])


def _anchored(sender, anchors, first, counts):
    """Hashes that several slabs hold, one of them as a block of its index."""
    return np.repeat((counts > 1) & np.logical_or.reduceat(anchors, first), counts)


def _earlier(sender, anchors, first, counts):
    """Hashes that a slab of smaller documents holds too."""
    return sender != np.repeat(sender[first], counts)


def _answers(table: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(slabs.unpack(x.as_py()) for x in table["hashes"])]))


def _in_several(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per window: whether another id has it too, and whether a smaller one has."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(h)])
    smaller = d > np.repeat(d[first], counts)
    several, before = np.zeros(len(h), bool), np.zeros(len(h), bool)
    before[order] = smaller
    several[order] = np.repeat(np.logical_or.reduceat(smaller, first), counts) if len(first) else smaller
    return several, before


def _without(found: Words, low: int, high: int, gone: np.ndarray) -> str:
    """Text of one row without its gone words and the white space after them."""
    turns = np.flatnonzero(np.diff(gone, prepend=True, append=True)) + low
    ends = np.r_[found.starts, found.ends[-1:]]
    return b"".join([found.data[found.starts[i]:found.ends[j - 1] if j == high else ends[j]].tobytes()
                     for i, j in zip(turns[::2], turns[1::2])]).rstrip().decode()


def remove_repeats(docs: DataFrame, repeat_words: int = REPEAT_WORDS) -> DataFrame:
    """Drop each word in a window of ``repeat_words`` words that also starts in an earlier document.

    Earlier means a smaller ``doc_id``; rows with one id don't count against each other.
    Windows are judged on the given texts, so the result does not depend on an order of
    work. Words are runs of characters other than blank and tab to carriage return.
    Returns the columns of ``docs``, with the removed words cut out of ``text``, and
    ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by blanks). A null text stays null and has no words; a row
    without doc_id is kept whole and no other row is compared with it.
    """
    out = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed", "kept_sha256")]
    block = (repeat_words + 1) // 2
    layout = slabs.layout(docs)
    bits = layout.part_bits
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    boundaries = sampled_boundaries(docs, key, F.coalesce(F.octet_length("text"), F.lit(0)) + 1,
                                    layout.slabs)
    grouped = docs.select(range_of(key, boundaries).alias("slab"), F.struct(*(f"`{f.name}`" for f in out)).alias("row"))

    def comparable(rows: pa.Table) -> tuple[pa.Table, Words, np.ndarray, np.ndarray]:
        row = pa.Table.from_struct_array(rows["row"])
        found, ids = words(row["text"]), row["doc_id"].cast(pa.int64())
        lengths = np.diff(found.rows)
        return row, found, np.repeat(ids.is_valid().to_numpy(), lengths), np.repeat(ids.fill_null(0).to_numpy(), lengths)

    def probe(rows: pa.Table) -> pa.Table:
        _, found, known, _ = comparable(rows)
        hashes, full, anchor = _blocks(found, block)
        full &= known
        return _send(rows["slab"][0].as_py(), *_distinct(layout.coarse(hashes[full]), anchor[full]), bits)

    def extend(rows: pa.Table, hits: pa.Table) -> pa.Table:
        _, found, known, owner = comparable(rows)
        hashes, full, _ = _blocks(found, block)
        full &= known
        hit = full & slabs.member(layout.coarse(hashes), _answers(hits))[0]
        hit[full] |= _in_several(hashes[full], owner[full])[0]
        # windows that hold a hit: its start is among the first places of the window
        until = np.r_[0, np.cumsum(hit)]
        start = np.arange(len(hit))
        longer, whole = windows(found, repeat_words)
        whole &= known & (until[np.minimum(start + repeat_words - block + 1, len(hit))] > until[start])
        return _send(rows["slab"][0].as_py(), *_distinct(longer[whole], whole[whole]), bits)

    def remove(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        row, found, known, owner = comparable(rows)
        hashes, whole = windows(found, repeat_words)
        whole &= known
        starts = whole & slabs.member(hashes, _answers(repeated))[0]
        starts[whole] |= _in_several(hashes[whole], owner[whole])[1]
        edge = np.zeros(len(starts) + repeat_words, np.int64)
        edge[:len(starts)] += starts
        edge[repeat_words:] -= starts
        gone = np.cumsum(edge)[:len(starts)] > 0
        removed, digests, texts = [], [], []
        for k, text in enumerate(row["text"]):
            a, b = found.rows[k], found.rows[k + 1]
            kept = np.flatnonzero(~gone[a:b]) + a
            joined = b" ".join([found.data[i:j].tobytes() for i, j in zip(found.starts[kept], found.ends[kept])])
            removed.append(int(b - a - len(kept)))
            digests.append(hashlib.sha256(joined).hexdigest())
            texts.append(_without(found, a, b, gone[a:b]) if removed[-1] else text.as_py())
        row = row.set_column(row.schema.get_field_index("text"), "text", pa.array(texts, row["text"].type))
        for name, values, kind in (("n_words", np.diff(found.rows), pa.int64()), ("n_removed", removed, pa.int64()),
                                   ("kept_sha256", digests, pa.string())):
            row = row.append_column(name, pa.array(values, kind))
        return row

    schema = docs.select(*(f"`{f.name}`" for f in out), F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_sha256")).schema
    slabbed = grouped.groupBy("slab")
    hits = (slabbed.applyInArrow(probe, _SENT).groupBy("part")
            .applyInArrow(lambda x: _meet(x, _anchored), _SENT))
    repeated = (slabbed.cogroup(hits.groupBy("slab")).applyInArrow(extend, _SENT).groupBy("part")
                .applyInArrow(lambda x: _meet(x, _earlier), _SENT))
    return grouped.groupBy("slab").cogroup(repeated.groupBy("slab")).applyInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, how many are repeats from earlier ones, and what stays."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
