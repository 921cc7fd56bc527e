"""Encode texts as distinct sampled segmentations into subword pieces, and decode them.

Sampling is without replacement, by the Gumbel top-k rule: give every
segmentation of a text its log-probability plus Gumbel noise, and take the
highest. They are far too many to list, so the search goes top down. The best of
a set of segmentations that agree up to some piece has a known distribution, and
so has the best of those that leave a found path at each of its nodes. Always
following the best open branch yields the next segmentation, in falling order.
Noise is drawn from the row's key, so a row gets the same samples on every run.

A text is cut before each space, and a lattice spans each distinct unit; pieces
never cross units. ``log_inclusion`` is the log-probability that the segmentation
is among the samples, given the first value that isn't.

A null or empty text has one sample without pieces. A text with fewer
segmentations than asked for gets them all. Equal keys and texts get equal
samples. Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm.lattice import Vocabulary, backward, build, load_vocabulary
from shelfwise.llm.words import BYTE_CODES, mix, prefix_hashes, span_hashes

SAMPLES = 2
BATCH_BYTES = 1 << 16
DECODED_ROWS = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Noise:
    """Uniform numbers from keys; each draw from the same keys gives new ones."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = mix(keys.astype(np.uint64) + _STEP)

    def draw(self, of: np.ndarray | slice = slice(None)) -> np.ndarray:
        self.keys[of] = mix(self.keys[of] + _STEP)
        return ((self.keys[of] >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def spread(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each key, ``sizes`` keys of its own."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return mix(np.repeat(keys, sizes) + place.astype(np.uint64) * _STEP)


def bounded_gumbel(location: np.ndarray, bound: float, uniform: np.ndarray) -> np.ndarray:
    """The best Gumbel value of sets with log-mass ``location``, given that all lie below ``bound``."""
    with np.errstate(divide="ignore"):
        return location - np.log(np.exp(location - bound) - np.log(uniform))


class Units:
    """Distinct units of some texts: conditional probabilities of the edges at each node."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray) -> None:
        """``data``: texts, each after a space."""
        begin = np.flatnonzero(data == 32)
        end = np.append(begin[1:], len(data))
        keys = mix(span_hashes(prefix_hashes(data, BYTE_CODES), begin, end))
        _, first, self.unit = np.unique(keys, return_index=True, return_inverse=True)
        self.begin = begin
        sizes = end[first] - begin[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        lattices = build(vocabulary, offsets, data[np.arange(offsets[-1]) + np.repeat(begin[first] - offsets[:-1], sizes)])
        order = np.argsort(lattices.start, kind="stable")
        start, self.end, self.piece = lattices.start[order], lattices.end[order], lattices.piece[order]
        after = backward(lattices, vocabulary.scores)
        with np.errstate(invalid="ignore"):
            self.share = np.nan_to_num(np.exp(vocabulary.scores[self.piece] + after[self.end] - after[start]))
        self.scores = vocabulary.scores[self.piece] + after[self.end] - after[start]
        self.first, self.last = lattices.first[:-1], lattices.first[1:] - 1
        self.edges = np.searchsorted(start, np.arange(lattices.first[-1] + 1))
        self.sums = np.concatenate([[0.0], np.cumsum(self.share)])

    def walk(self, unit: np.ndarray, node: np.ndarray, noise: Noise) -> tuple[np.ndarray, np.ndarray]:
        """Sample paths from ``node`` to the end of each unit: (which one, edge) in the order of the paths."""
        walker, edges, which = np.flatnonzero(node < self.last[unit]), [], []
        node = node.copy()
        while len(walker):
            low, high = self.edges[node[walker]], self.edges[node[walker] + 1]
            at = self.sums[low] + noise.draw(walker) * (self.sums[high] - self.sums[low])
            edge = np.clip(np.searchsorted(self.sums, at, "right") - 1, low, high - 1)
            edges.append(edge)
            which.append(walker)
            node[walker] = self.end[edge]
            walker = walker[node[walker] < self.last[unit[walker]]]
        if not edges:
            return np.zeros(0, int), np.zeros(0, int)
        which, edges = np.concatenate(which), np.concatenate(edges)
        order = np.argsort(which, kind="stable")
        return which[order], edges[order]


class Search:
    """Found segmentations of one text and the open branches that leave them."""

    def __init__(self, key: np.uint64) -> None:
        self.noise = Noise(np.array([key]))
        self.best = -np.log(-np.log(self.noise.draw()[0]))
        self.paths: list[np.ndarray] = []
        self.units_of: list[np.ndarray] = []
        self.logs: list[float] = []
        self.open: list[np.ndarray] = []
        self.taken: list[tuple[int, list[int]]] = []

    def found(self, units: Units, path: np.ndarray, unit_of: np.ndarray, branch: int, taken: list[int]) -> None:
        """Add a path that left its parent at step ``branch``, where edges ``taken`` are used up."""
        before = np.concatenate([[0.0], np.cumsum(units.scores[path])])
        rest = 1.0 - units.share[path]
        if taken:
            rest[branch] = 1.0 - units.share[taken].sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            location = np.where(rest > 1e-12, before[:-1] + np.log(np.maximum(rest, 1e-300)), -np.inf)
        values = bounded_gumbel(location, self.best, Noise(spread(self.noise.keys, np.array([len(path)]))).draw())
        values[:branch] = -np.inf
        self.noise.draw()
        self.paths.append(path)
        self.units_of.append(unit_of)
        self.logs.append(float(before[-1]))
        self.open.append(values)
        self.taken.append((branch, taken))

    def next(self, units: Units) -> tuple[int, int, int, list[int]] | None:
        """Take the best open branch: (path, step, its new edge, edges used up there); none if all are found."""
        tops = [(x.max(), i) for i, x in enumerate(self.open) if len(x)]
        if not tops or max(tops)[0] == -np.inf:
            return None
        self.best, parent = max(tops)
        step = int(self.open[parent].argmax())
        self.open[parent][step] = -np.inf
        branch, taken = self.taken[parent]
        taken = taken if taken and step == branch else [int(self.paths[parent][step])]
        node = np.searchsorted(units.edges, taken[0], "right") - 1
        edges = np.setdiff1d(np.arange(units.edges[node], units.edges[node + 1]), taken)
        sums = np.cumsum(units.share[edges])
        edge = int(edges[min(np.searchsorted(sums, self.noise.draw()[0] * sums[-1], "right"), len(edges) - 1)])
        return parent, step, edge, [*taken, edge]


def sample_segmentations(vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Per text, its samples in falling order: (pieces, log-probability, log-inclusion)."""
    full = [i for i, x in enumerate(texts) if x]
    out: list[list] = [[] if x else [(np.zeros(0, np.int32), 0.0, 0.0)] for x in texts]
    if not full:
        return out
    encoded = [b" " + texts[i].encode() for i in full]
    units = Units(vocabulary, np.frombuffer(b"".join(encoded), np.uint8))
    cuts = np.searchsorted(units.begin, np.cumsum([0, *map(len, encoded)]))
    searches = [Search(keys[i]) for i in full]
    todo = [(k, np.zeros(0, int), np.zeros(0, int), cuts[k], -1, 0, []) for k in range(len(full))]
    for turn in range(samples):
        # Each entry: text, its fixed edges and their units, first unit to walk, node to walk from, branch, used edges.
        sizes = np.array([cuts[k + 1] - first for k, _, _, first, *_ in todo])
        place = np.concatenate([np.arange(first, cuts[k + 1]) for k, _, _, first, *_ in todo])
        unit = units.unit[place]
        node = units.first[unit].copy()
        heads = np.cumsum(sizes) - sizes
        for head, (_, _, _, _, at, _, _) in zip(heads, todo):
            node[head] = at if at >= 0 else node[head]
        seeds = np.concatenate([searches[k].noise.keys for k, *_ in todo])
        which, edges = units.walk(unit, node, Noise(spread(seeds, sizes)))
        ends = np.searchsorted(which, np.append(heads, len(place)))
        for j, (k, fixed, fixed_units, _, _, branch, taken) in enumerate(todo):
            new = slice(ends[j], ends[j + 1])
            searches[k].found(units, np.concatenate([fixed, edges[new]]), np.concatenate([fixed_units, place[which[new]]]), branch, taken)
        if turn == samples - 1:
            break
        todo = []
        for k, search in enumerate(searches):
            if len(search.paths) == turn + 1 and (found := search.next(units)):
                parent, step, edge, taken = found
                at = search.units_of[parent][step]
                todo.append((k, np.append(search.paths[parent][:step], edge), search.units_of[parent][: step + 1], at, units.end[edge], step, taken))
        if not todo:
            break
    for i, search in zip(full, searches):
        limit = max((x.max() for x in search.open if len(x)), default=-np.inf)
        for path, log in zip(search.paths, search.logs):
            chance = np.exp(min(log - limit, 700.0))
            out[i].append((units.piece[path].astype(np.int32), log, float(np.log(-np.expm1(-chance))) if chance > 1e-9 else log - limit))
    return out


def decode(vocabulary: Vocabulary, pieces: np.ndarray) -> str:
    """The text that ``pieces`` spell."""
    return b"".join(vocabulary.pieces[i] for i in pieces)[1:].decode()


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, samples: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        ends, at = np.cumsum(sizes), 0
        while at < len(sizes):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + BATCH_BYTES, "right")))
            found = sample_segmentations(vocabulary, batch["text"][at:to].to_pylist(), batch["key"][at:to].to_numpy().view(np.uint64), samples)
            rows = [(at + i, k, *x) for i, own in enumerate(found) for k, x in enumerate(own)]
            pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x[2]) for x in rows)]), pa.int32()), pa.array(np.concatenate([x[2] for x in rows]), pa.int32()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array([x[0] for x in rows])), "sample": pa.array([x[1] for x in rows], pa.int32()), "pieces": pieces,
                "log_probability": pa.array([x[3] for x in rows], pa.float64()), "log_inclusion": pa.array([x[4] for x in rows], pa.float64()),
            })
            at = to


def _decoded(batches: Iterator[pa.RecordBatch], spelled: pa.Array) -> Iterator[pa.RecordBatch]:
    """Add ``text``, joined from the pieces as ``spelled``, to each batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_ROWS):
            rows = batch.slice(at, DECODED_ROWS)
            ends = np.cumsum([0, *pc.list_value_length(rows["pieces"]).to_pylist()])
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelled.take(rows["pieces"].flatten()))
            yield rows.append_column("text", pc.utf8_slice_codeunits(pc.binary_join(parts, pa.scalar(b"", pa.binary())).cast(pa.string()), 1))


def with_segmentations(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES, decode: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) and sample: doc_id, sample (from 0), pieces, log_probability and log_inclusion.

    ``decode`` adds the ``text`` that the pieces spell.
    """
    spelled = pa.array(vocabulary.pieces, pa.binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(batches, vocabulary, samples)
        return _decoded(found, spelled) if decode else found

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return keyed.mapInArrow(encode, "doc_id long, sample int, pieces array<int>, log_probability double, log_inclusion double" + ", text string" * decode)


def with_decoded_text(segmentations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``segmentations`` with ``text``, what the ``pieces`` of each row spell."""
    spelled = pa.array(vocabulary.pieces, pa.binary())
    return segmentations.mapInArrow(lambda batches: _decoded(batches, spelled), StructType([*segmentations.schema.fields, StructField("text", StringType())]))


def document_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Two distinct sampled segmentations of every document into the pieces of a public vocabulary, and the text that they decode to."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_segmentations(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary, decode=True)
