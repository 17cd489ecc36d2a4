"""64-bit codes of words and of runs of words, computed for many texts at once.

Texts are joined into one byte array, and every word's code comes out of a few
vectorised passes over it.  Words are runs of bytes other than ASCII white
space, unchanged.  Equal word runs have equal codes; different ones differ but
for a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

U64 = np.uint64
_STEP, _A, _B = U64(0x9E3779B97F4A7C15), U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code."""
    x = (x ^ (x >> U64(30))) * _A
    x = (x ^ (x >> U64(27))) * _B
    return x ^ (x >> U64(31))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Code of two codes in this order."""
    return mix(left * _STEP + right)


@dataclass
class Words:
    """Words of several texts in order: codes, the text of each, and words per text."""

    codes: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts


def words_of(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    text = np.searchsorted(bounds, starts, side="right").astype(np.int32)
    counts = np.bincount(text, minlength=len(texts))
    if not len(starts):
        return Words(np.empty(0, U64), text, counts)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    weights = mix(np.arange(1, sizes.max() + 1, dtype=U64)) | U64(1)
    values = mix(data[inside].astype(U64) + _STEP) * weights[place]
    return Words(mix(np.add.reduceat(values, first) + sizes.astype(U64)), text, counts)


def run_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of every ``size`` consecutive codes.

    Runs double in length; two overlapping runs make up the last step.
    """
    if len(codes) < size:
        return codes[:0]
    have = 1
    while have * 2 <= size:
        codes, have = pair(codes[:-have], codes[have:]), have * 2
    return pair(codes[:-(size - have)], codes[size - have:]) if have < size else codes


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    have = 1
    while have * 2 <= size:
        values, have = pick(values[:-have], values[have:]), have * 2
    return pick(values[:-(size - have)], values[size - have:]) if have < size else values
