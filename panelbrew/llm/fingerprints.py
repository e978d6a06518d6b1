"""Document fingerprints by consistent weighted sampling.

A document is a set of terms, its word windows, weighted by how often they occur. For each
sample and term, two gamma variates and a uniform one are drawn from the term's hash, so
every document draws the same; the term with the smallest value is the sample. Two documents
agree on a sample with a chance equal to their generalised Jaccard similarity: the summed
smaller weights over the summed larger ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelbrew.llm.words import shingles, words

SAMPLES = 64
WIDTH = 2
# Terms and rows handled at once; the arrays of a block stay in the processor's cache.
BLOCK_TERMS = 1 << 15
BLOCK_ROWS = 1 << 15

# Quantiles of the gamma distribution with shape 2 and scale 1, by 16 bits of a hash.
_AXIS = np.geomspace(1e-4, 40, 1 << 18)
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _AXIS) * np.exp(-_AXIS), _AXIS).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA.astype(np.float64)).astype(np.float32)


def _draws(terms: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma, log gamma and uniform variates of each term for one sample."""
    bits = (terms ^ np.uint32((sample + 1) * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    bits = (bits ^ (bits >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    bits ^= bits >> np.uint32(16)
    uniform = ((bits * np.uint32(0x27D4EB2F)) >> np.uint32(8)).astype(np.float32) * np.float32(2 ** -24)
    return _GAMMA[bits & np.uint32(0xFFFF)], _LOG_GAMMA[bits >> np.uint32(16)], uniform


def sample_terms(terms: np.ndarray, weights: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """16-bit codes of the drawn (term, weight level), one row per group that starts at ``first``."""
    out = np.empty((len(first), samples), np.uint16)
    heavy = np.flatnonzero(weights > 1)
    levels, which = np.unique(weights[heavy], return_inverse=True)
    logs = np.array([math.log(w) for w in levels.tolist()], np.float32)[which] if len(heavy) else np.zeros(0, np.float32)
    for k in range(samples):
        gamma, log_gamma, uniform = _draws(terms, k)
        value = log_gamma - gamma * (1 - uniform)
        if len(heavy):
            g, u = gamma[heavy], uniform[heavy]
            value[heavy] = log_gamma[heavy] - g * (np.floor(logs / g + u) - u + 1)
        code = np.minimum.reduceat(value, first).view(np.uint32) * np.uint32(0x9E3779B1)
        out[:, k] = code >> np.uint32(16)
    return out


def signatures(text: pa.Array, width: int = WIDTH, samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit codes per text; a text without words has only zeros."""
    out = np.zeros((len(text), samples), np.uint16)
    for low in range(0, len(text), BLOCK_ROWS):
        row, hashes = shingles(words(text[low:low + BLOCK_ROWS]), width)
        keys = np.sort((row.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        weights, keys = np.diff(np.r_[new, len(keys)]), keys[new]
        rows, terms = (keys >> np.uint64(48)).astype(np.int64), keys.astype(np.uint32)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        a = 0
        while a < len(starts):  # whole documents, together about a block
            b = max(a + 1, int(np.searchsorted(starts, starts[a] + BLOCK_TERMS)))
            at = slice(starts[a], starts[b] if b < len(starts) else len(terms))
            out[low + rows[starts[a:b]]] = sample_terms(terms[at], weights[at], starts[a:b] - starts[a], samples)
            a = b
    return out


def fingerprint(text: Column, width: int = WIDTH, samples: int = SAMPLES) -> Column:
    """Fingerprint of each whole text, four hexadecimal digits per sample.

    Terms are windows of ``width`` words as written; a shorter text is one term. Equal word
    sequences have equal fingerprints. Null, empty and blank texts share one fingerprint.
    """

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([codes.tobytes().hex() for codes in signatures(texts, width, samples)], pa.string())

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of samples on which two fingerprints agree; null if either is null."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        def share(x: str, y: str) -> float:
            return float(np.mean(np.frombuffer(bytes.fromhex(x), np.uint16) == np.frombuffer(bytes.fromhex(y), np.uint16)))

        return pa.array([None if x is None or y is None else share(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())],
                        pa.float64())

    return compare(one, other)
