"""All segmentations of words into the pieces of an existing subword vocabulary.

A unit is a space and the word after it. Its lattice has a node before each byte
and after the last, and an edge for each piece that fits between two nodes. Bytes
of a character that has no piece of its own get one edge each. Lattices of many
units are built and summed at once, in arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfwise.llm.words import BYTE_CODES, mix, prefix_hashes, span_hashes

SLOT_BITS = 20
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a space for the space mark), their log-probabilities, and how to find them by hash."""

    pieces: list[bytes]
    scores: np.ndarray
    bytes_: np.ndarray  # the piece for each byte, -1 where there is none
    hashes: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    longest: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model. Merge ranks, which are no probabilities, become a Zipf law over the ranks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    bytes_ = np.full(256, -1)
    plain, pieces = [], []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            bytes_[int(piece[3:5], 16)] = i
            piece = bytes([int(piece[3:5], 16)])
        else:
            piece = piece.replace(SPACE_MARK, " ").encode()
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain.append(i)
        pieces.append(piece)
    if scores[plain].min() < -1000:
        scores[plain] = -np.log(10 - scores[plain])
        scores[bytes_[bytes_ >= 0]] = scores[plain].min()
    scores -= np.log(np.exp(scores[plain]).sum())
    hashes = mix(np.array([span_hashes(prefix_hashes(np.frombuffer(pieces[i], np.uint8), BYTE_CODES), np.array([0]), np.array([len(pieces[i])]))[0] for i in plain], np.uint64))
    order = np.argsort(hashes)
    slots = (hashes[order] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return Vocabulary(pieces, scores, bytes_, hashes[order], np.array(plain)[order], np.searchsorted(slots, np.arange((1 << SLOT_BITS) + 1)).astype(np.int32), max(len(pieces[i]) for i in plain))


@dataclass(frozen=True)
class Lattices:
    """Edges of many units by nodes; a unit's nodes follow each other, and ``first`` has the first of each and the end."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    unit: np.ndarray  # of each edge


def _find(vocabulary: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of ``hashes`` are pieces, their ids)."""
    slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    at, last = vocabulary.first[slot], vocabulary.first[slot + 1]
    some = np.flatnonzero(at < last)
    found, ids = [], []
    while len(some):
        hit = vocabulary.hashes[at[some]] == hashes[some]
        found.append(some[hit])
        ids.append(vocabulary.ids[at[some[hit]]])
        at[some] += 1
        some = some[~hit & (at[some] < last[some])]
    return (np.concatenate(found), np.concatenate(ids)) if found else (np.zeros(0, int), np.zeros(0, int))


def build(vocabulary: Vocabulary, offsets: np.ndarray, data: np.ndarray) -> Lattices:
    """Lattices of the units whose bytes lie between ``offsets`` in ``data``."""
    unit = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[unit + 1] - np.arange(len(data))
    sums = prefix_hashes(data, BYTE_CODES)
    starts, lengths, pieces = [], [], []
    leads = (data & 0xC0) != 0x80
    char = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    alone = np.zeros(len(data), bool)
    at = np.flatnonzero(leads)
    for n in range(1, vocabulary.longest + 1):
        at = at[left[at] >= n]
        if not len(at):
            break
        hit, ids = _find(vocabulary, mix(span_hashes(sums, at, at + n)))
        starts.append(at[hit])
        lengths.append(np.full(len(hit), n))
        pieces.append(ids)
        alone[at[hit][char[at[hit]] == n]] = True
    lead = np.maximum.accumulate(np.where(leads, np.arange(len(data)), 0))
    spelled = np.flatnonzero(~alone[lead])
    starts.append(spelled)
    lengths.append(np.ones(len(spelled), int))
    pieces.append(vocabulary.bytes_[data[spelled]])
    start, length, piece = np.concatenate(starts), np.concatenate(lengths), np.concatenate(pieces)
    unit = unit[start]
    start = start + unit
    return Lattices(offsets + np.arange(len(offsets)), start, start + length, piece, unit)


def _sums(lattices: Lattices, weights: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Log-sum over all paths to each node, nodes at the same depth at once."""
    total = np.full(int(lattices.first[-1]), -np.inf)
    total[begin] = 0.0
    order = np.argsort(depth * len(total) + target)
    source, target, weights, depth = source[order], target[order], weights[order], depth[order]
    cuts = np.flatnonzero(np.diff(depth, prepend=-1, append=-1)) if len(depth) else []
    for a, b in zip(cuts, cuts[1:]):
        values, to = total[source[a:b]] + weights[a:b], target[a:b]
        group = np.flatnonzero(np.diff(to, prepend=-1))
        top = np.maximum.reduceat(values, group)
        top = np.where(np.isfinite(top), top, 0.0)
        with np.errstate(divide="ignore"):
            total[to[group]] = top + np.log(np.add.reduceat(np.exp(values - np.repeat(top, np.diff(group, append=b - a))), group))
    return total


def forward(lattices: Lattices, scores: np.ndarray) -> np.ndarray:
    """Log-probability of all ways from a unit's begin to each node."""
    return _sums(lattices, scores[lattices.piece], lattices.start, lattices.end, lattices.end - lattices.first[lattices.unit], lattices.first[:-1])


def backward(lattices: Lattices, scores: np.ndarray) -> np.ndarray:
    """Log-probability of all ways from each node to the unit's end."""
    return _sums(lattices, scores[lattices.piece], lattices.end, lattices.start, lattices.first[lattices.unit + 1] - lattices.start, lattices.first[1:] - 1)
