"""Exchange of hash sets between groups of documents.

Corpus-wide questions about word windows, such as how many documents hold one, need every
window to meet its equals. Documents are grouped into slabs of a few megabytes. A slab sends
each distinct hash once, however often it occurs there, so a window that a third of all
documents share costs one entry per slab. Hashes travel sorted, as differences, which
takes 2 to 6 bytes each instead of a row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes of a slab, words whose hashes meet in one task, and hashes a message holds at least.
SLAB_BYTES = 8 << 20
PART_WORDS = 4 << 20
MESSAGE_WORDS = 1 << 10
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Layout:
    """Number of slabs, hash bits that name a part, and those that a coarse hash keeps."""

    slabs: int
    part_bits: int
    coarse_bits: int

    def coarse(self, hashes: np.ndarray) -> np.ndarray:
        """Hashes without their low bits, which take half the space; one in 1,000 then meets a stranger."""
        low = np.uint64(64 - self.coarse_bits)
        return (hashes >> low) << low


def layout(docs: DataFrame) -> Layout:
    """Slabs and parts for the text of ``docs``.

    Every slab writes to every part, so their messages number slabs times parts. Both grow
    with the square root of the text once messages would get small.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total_words = total // BYTES_PER_WORD + 1
    busy = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    growth = max(1.0, math.sqrt(MESSAGE_WORDS * total_words / (SLAB_BYTES / BYTES_PER_WORD * PART_WORDS)))
    slabs = max(busy, math.ceil(total / (SLAB_BYTES * growth)))
    parts = max(min(busy, total_words // slabs // MESSAGE_WORDS), total_words / (PART_WORDS * growth), 2)
    return Layout(slabs, math.ceil(math.log2(parts)), min(64, total_words.bit_length() + 10))


def pack(ascending: np.ndarray) -> bytes:
    """Ascending unsigned numbers as differences, like bytes together for the codec to shrink.

    Low bits that no number uses are left out; the first byte says how many.
    """
    steps = np.diff(ascending, prepend=ascending.dtype.type(0))
    used = int(np.bitwise_or.reduce(steps)) if len(steps) else 0
    unused = max((used & -used).bit_length() - 1, 0)
    steps >>= steps.dtype.type(unused)
    return bytes([unused]) + steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpack(data: bytes, dtype=np.uint64) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    steps = np.ascontiguousarray(planes.T).view(dtype).ravel()
    return np.cumsum(steps << np.dtype(dtype).type(data[0]), dtype=dtype)


def by_part(hashes: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Where each part of ascending hashes lies; the highest ``bits`` bits name the part."""
    parts = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(parts, prepend=-1))
    return [(int(parts[a]), slice(int(a), int(b))) for a, b in zip(first, np.r_[first[1:], len(parts)])]


def member(values: np.ndarray, ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in ``ascending``, and where."""
    if not len(ascending):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values, at


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    """A table from row tuples; an empty list gives an empty table."""
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
