"""Simple-8b: as many small integers as fit into each 64-bit word.

A word's top four bits select how many values it holds, and so how wide each is.
Values are cut into blocks of ``BLOCK``, and each block starts a new word, so
blocks decode on their own. Values of more than 60 bits are escaped: the word then
holds an index into a list of whole values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 256
#: Values per word for each selector; selector 0 is the escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0
_TOP = np.uint64(60)


@dataclass(frozen=True)
class Packed:
    size: int
    words: np.ndarray
    offsets: np.ndarray  # first word of each block, and the number of words
    escapes: np.ndarray


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For each position of padded blocks, the selector that packs most values from there on."""
    best = np.zeros((len(widths), BLOCK), np.int8)
    widest = np.zeros((len(widths), BLOCK), widths.dtype)
    for n in range(1, COUNTS[-1] + 1):
        widest = np.maximum(widest, widths[:, n - 1 : n - 1 + BLOCK])
        fits = widest <= 60 // n
        if not fits.any():
            break
        if n in COUNTS[1:]:
            best[fits] = int(np.flatnonzero(COUNTS == n)[-1])
    return best


def pack(values: np.ndarray) -> Packed:
    """Pack non-negative integers of up to 64 bits."""
    values = values.astype(np.uint64)
    n_blocks = -(-len(values) // BLOCK)
    padded = np.zeros((n_blocks, BLOCK + COUNTS[-1]), np.uint64)
    full = np.zeros(n_blocks * BLOCK, np.uint64)
    full[: len(values)] = values
    padded[:, :BLOCK] = full.reshape(-1, BLOCK)
    widths = np.zeros(padded.shape, np.int8)
    rest = padded.copy()
    for step in (32, 16, 8, 4, 2, 1):
        high = rest >= np.uint64(1 << step)
        widths += (high * step).astype(np.int8)
        rest = np.where(high, rest >> np.uint64(step), rest)
    widths += rest > 0
    best = _selectors(widths)
    lengths = np.full(n_blocks, BLOCK)
    if n_blocks:
        lengths[-1] = len(values) - BLOCK * (n_blocks - 1)
    blocks, at, starts = np.arange(n_blocks), np.zeros(n_blocks, np.int64), []
    while len(blocks):  # all blocks advance by one word a turn
        starts.append((blocks, at))
        at = at + COUNTS[best[blocks, at]]
        open_ = at < lengths[blocks]
        blocks, at = blocks[open_], at[open_]
    block = np.concatenate([b for b, _ in starts]) if starts else np.zeros(0, np.int64)
    at = np.concatenate([a for _, a in starts]) if starts else np.zeros(0, np.int64)
    order = np.lexsort((at, block))
    block, at = block[order], at[order]
    selector = best[block, at]
    words = selector.astype(np.uint64) << _TOP
    for k in range(1, len(COUNTS)):
        mine, n = np.flatnonzero(selector == k), int(COUNTS[k])
        for j in range(n if len(mine) else 0):
            words[mine] |= padded[block[mine], at[mine] + j] << np.uint64(j * (60 // n))
    escaped = np.flatnonzero(selector == ESCAPE)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return Packed(len(values), words, np.searchsorted(block, np.arange(n_blocks + 1)), padded[block[escaped], at[escaped]])


def unpack(packed: Packed) -> np.ndarray:
    """The packed values as unsigned 64-bit integers."""
    words = packed.words
    selector = (words >> _TOP).astype(np.int64)
    counts = COUNTS[selector]
    before = np.concatenate([[0], np.cumsum(counts)])
    block = np.repeat(np.arange(len(packed.offsets) - 1), np.diff(packed.offsets))
    start = block * BLOCK + before[:-1] - before[packed.offsets[block]]
    values = np.zeros(packed.size, np.uint64)
    end = np.minimum((block + 1) * BLOCK, packed.size)
    for k in range(1, len(COUNTS)):
        mine, n = np.flatnonzero(selector == k), int(COUNTS[k])
        width = 60 // n
        for j in range(n if len(mine) else 0):
            inside = mine[start[mine] + j < end[mine]]
            values[start[inside] + j] = words[inside] >> np.uint64(j * width) & np.uint64((1 << width) - 1)
    escaped = np.flatnonzero(selector == ESCAPE)
    values[start[escaped]] = packed.escapes[words[escaped].astype(np.int64)]
    return values
