"""Words of Arrow text columns as numpy arrays, hashed without a Python loop.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes are 64-bit: a polynomial over random
byte codes, then mixed. Two different values among n share a hash with a
chance of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


BYTE_POWERS, WORD_POWERS = Powers(_BASE), Powers(_WORD_BASE)


@dataclass
class Words:
    """Words of consecutive texts: where each text's words begin, and each word's bytes and hash."""

    first: np.ndarray  # index of each text's first word, and the number of words
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a text column; a null text is empty."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def prefix_hashes(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hashes`` turns two of them into the hash of the bytes between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * BYTE_POWERS.upto(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * BYTE_POWERS.upto(len(sums))[1][start]


def _block(offsets: np.ndarray, data: np.ndarray, fold: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = prefix_hashes(data, FOLDED_CODES if fold else BYTE_CODES)
    return Words(np.searchsorted(start, offsets), start, end, mix(span_hashes(sums, start, end)), data)


def blocks(texts: pa.Array | pa.ChunkedArray, fold: bool) -> Iterator[tuple[int, Words]]:
    """(index of the first text, words) for runs of whole texts of about ``BLOCK_BYTES``; ``fold`` lower-cases A-Z."""
    offsets, data = text_bytes(texts)
    at, last = 0, len(offsets) - 1
    while at < last:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, _block(offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]], fold)
        at = to


def fits(words: Words, size: int) -> np.ndarray:
    """Whether ``size`` words of one text begin at each word."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    return left >= size


def windows(words: Words, size: int, begin: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, Rabin-Karp hash) of every run of ``size`` words within one text.

    ``begin`` limits the runs to those that begin at true values.
    """
    n = len(words.hashes)
    up, down = WORD_POWERS.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:n], out=sums[1:])
    at = np.flatnonzero(fits(words, size) if begin is None else fits(words, size) & begin)
    return at, mix((sums[at + size] - sums[at]) * down[at])
