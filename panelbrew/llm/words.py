"""Word and word-window hashes of whole Arrow columns.

Every word of a column is hashed in a few NumPy passes over the column's bytes, so long
texts cost no more per word than short ones and no Python object is made per word. Equal
words have equal hashes in every task; different words share a 64-bit hash with the
chance of two random numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes hashed at a time; working memory is about 40 times this.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_POWERS = np.cumprod(np.full(BLOCK_BYTES + 1, _BASE | np.uint64(1), np.uint64))


@dataclass
class Words:
    """Words of a column in order: their hashes, byte ranges and where each row's begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row's; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, parting: np.ndarray, offsets: np.ndarray, low: int) -> int:
    """Where a block from ``low`` ends so that no word is cut, unless one fills it."""
    high = low + BLOCK_BYTES
    if high >= len(data):
        return len(data)
    row = int(offsets[np.searchsorted(offsets, high, side="right") - 1])
    blanks = np.flatnonzero(parting[data[max(low, row):high]])
    if len(blanks):
        return max(low, row) + int(blanks[-1]) + 1
    if row > low:
        return row
    following = int(offsets[np.searchsorted(offsets, high)])
    blanks = np.flatnonzero(parting[data[high:following]])
    return high + int(blanks[0]) if len(blanks) else following


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False, parting: bytes = WHITE_SPACE) -> Words:
    """The words of every row: longest runs of bytes other than ``parting``.

    ``lower`` hashes A-Z as a-z and leaves all other characters as they are.
    """
    data, offsets = text_bytes(column)
    parts = np.zeros(256, bool)
    parts[list(parting)] = True
    letter = _LETTER.copy()
    if lower:
        letter[65:91] = letter[97:123]
    hashes, starts, ends = [], [], []
    low = 0
    while low < len(data):
        high = _cut(data, parts, offsets, low)
        block = data[low:high]
        if len(block) > BLOCK_BYTES:  # one word longer than a block
            text = block.tobytes()
            hashes.append(np.array([xxhash.xxh64_intdigest(text.lower() if lower else text)], np.uint64))
            starts.append(np.array([low]))
            ends.append(np.array([high]))
        else:
            inside = ~parts[block]
            edge = np.zeros(len(block) + 1, bool)
            first, last = np.searchsorted(offsets, [low, high])
            edge[offsets[first:last] - low] = True
            edge[-1] = True
            begin = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
            end = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(letter[block] * _POWERS[:len(block)], out=sums[1:])
            hashes.append(mix((sums[end] - sums[begin]) * _POWERS[BLOCK_BYTES - begin]))
            starts.append(begin + low)
            ends.append(end + low)
        low = high
    begin = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(data, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), begin,
                 np.concatenate(ends) if ends else np.zeros(0, np.int64), np.searchsorted(begin, offsets))


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words from each word on, and whether its row has so many.

    Both arrays have one entry per word; entries without a full window hold no meaning.
    """
    count = len(found.hashes)
    out = np.zeros(count, np.uint64)
    if count >= width:
        total = np.zeros(count - width + 1, np.uint64)
        for k in range(width):
            total = total * _STEP + found.hashes[k:count - width + 1 + k]
        out[:count - width + 1] = mix(total)
    last = np.repeat(found.rows[1:], np.diff(found.rows))
    return out, np.arange(count) + width <= last


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``width``-word windows as (row, hash) in order of the rows.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    hashes, full = windows(found, width)
    row = found.row_of_word()
    counts = np.diff(found.rows)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if not len(short):
        return row[full], hashes[full]
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        at = np.minimum(found.rows[short] + k, len(found.hashes) - 1)
        whole = np.where(more, whole * _STEP + found.hashes[at], whole)
    rows = np.concatenate([row[full], short])
    order = np.argsort(rows, kind="stable")
    # the length keeps a short sequence apart from longer ones
    return rows[order], np.concatenate([hashes[full], mix(whole + counts[short].astype(np.uint64))])[order]
