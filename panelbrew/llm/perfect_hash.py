"""Minimal perfect hashing: n different numbers get the places 0 to n - 1."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from panelbrew.llm.words import mix

_LEVEL = 0x9E3779B97F4A7C15


class PerfectHash:
    """Places by levels of bits: a number belongs to the first level where no other shares its bit.

    About four bits are kept per number. A number that was not among those hashed may get the
    place of another, so whoever looks numbers up compares the one stored at the place.
    """

    def __init__(self, levels: list[bytes]):
        self.levels = levels
        self._bits = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in levels]
        sizes = np.cumsum([0, *(int(bits.sum()) for bits in self._bits)])
        self._places = [first + np.cumsum(bits) - 1 for first, bits in zip(sizes, self._bits)]

    @staticmethod
    def _at(numbers: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(numbers.astype(np.uint64) + np.uint64((level + 1) * _LEVEL & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, numbers: np.ndarray) -> PerfectHash:
        """The hash of ``numbers``, which are not negative and all different."""
        levels = []
        while len(numbers):
            size = 8 * (len(numbers) // 4 + 1)
            at = cls._at(numbers, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            numbers = numbers[~alone[at]]
        return cls(levels)

    def _found(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = np.arange(len(numbers))
        for level, (bits, places) in enumerate(zip(self._bits, self._places)):
            at = self._at(numbers[left], level, len(bits))
            hit = bits[at]
            yield left[hit], places[at[hit]]
            left = left[~hit]

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number; -1 for some, but not all, numbers that were not hashed."""
        out = np.full(len(numbers), -1)
        for which, place in self._found(numbers):
            out[which] = place
        return out
