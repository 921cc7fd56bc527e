"""Score documents by the likelihood of their words over all subword segmentations.

The pieces are those of an existing vocabulary; their scores weight the
segmentations. A forward recursion in log space sums every segmentation of a word,
so no single one is chosen. The vocabulary's scores are first re-estimated on the
training documents: each piece gets its expected count over all segmentations
(``ROUNDS`` times). A document's score is the sum over its words and its end.

Beside it stands a baseline of whole words with one added to each count. Counts
cover all training documents. Words are told apart by 64-bit hashes.

A null or empty text is its end alone. Rows that repeat count each time. Extra
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tallies
from shelfwise.llm.lattice import Vocabulary, backward, build, forward, load_vocabulary
from shelfwise.llm.words import blocks, text_bytes
from shelfwise.session import checkpoint_dir

ROUNDS = 2
#: Added to each piece's expected count.
SMOOTHING = 0.1
#: Bytes of words whose lattices are built at once, or a single longer word.
RUN_BYTES = 1 << 18
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a space and a word for each span."""
    offsets = np.concatenate([[0], np.cumsum(end - start + 1)])
    out = np.full(offsets[-1], 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[offsets[:-1]] = False
    at = np.arange(len(out)) - np.repeat(offsets[:-1] + 1 - start, end - start + 1)
    out[inside] = _FOLD[data[at[inside]]]
    return offsets, out


def _distinct(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of all words, words per text, distinct hashes, counts, offsets and bytes of the distinct ones)."""
    hashes, sizes, seen, parts = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, np.uint64)], []
    for _, words in blocks(texts, fold=True):
        keys, first = np.unique(words.hashes, return_index=True)
        hashes.append(words.hashes)
        sizes.append(np.diff(words.first))
        seen.append(keys)
        parts.append(_spelled(words.data, words.start[first], words.end[first]))
    data = np.concatenate([np.zeros(0, np.uint8), *(x for _, x in parts)])
    lengths = np.concatenate([np.zeros(0, int), *(np.diff(x) for x, _ in parts)])
    begin = np.concatenate([[0], np.cumsum(lengths)])
    keys, first = np.unique(np.concatenate(seen), return_index=True)
    offsets = np.concatenate([[0], np.cumsum(lengths[first])])
    spelled = data[np.arange(offsets[-1]) + np.repeat(begin[first] - offsets[:-1], lengths[first])]
    every = np.concatenate(hashes)
    return every, np.concatenate(sizes), keys, np.bincount(np.searchsorted(keys, every), minlength=len(keys)), offsets, spelled


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units of each batch and how often they occur; the empty unit counts its texts."""
    for batch in batches:
        _, _, _, counts, offsets, data = _distinct(batch["text"])
        offsets = np.append(offsets, offsets[-1]).astype(np.int64)
        units = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        yield pa.RecordBatch.from_pydict({"unit": units.cast(pa.string()), "count": pa.array(np.append(counts, batch.num_rows).astype(np.int64))})


def fit_scores(training: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """(log-probability of each piece and, last, of a document's end, number of words and ends) in ``training``.

    Each distinct word of the training documents is counted once and has one lattice a round, however often it occurs.
    """
    n = len(vocabulary.pieces)
    scores, tokens = np.append(vocabulary.scores, 0.0), 0
    units = training.select("text").mapInArrow(_counted, "unit string, count long").groupBy("unit").agg(F.sum("count").alias("count")).checkpoint()
    for _ in range(ROUNDS):
        def expected(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n + 2)
            for batch in batches:
                offsets, data = text_bytes(batch["unit"])
                counts = batch["count"].to_numpy()
                lattices = build(vocabulary, offsets, data)
                before, after = forward(lattices, scores), backward(lattices, scores)
                share = np.exp(before[lattices.start] + scores[lattices.piece] + after[lattices.end] - after[lattices.first[lattices.unit]])
                sums[:n] += np.bincount(lattices.piece, share * counts[lattices.unit], n)
                sums[n:] += counts[np.diff(offsets) == 0].sum(), counts.sum()
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(some), "count": pa.array(sums[some])})

        rows = units.mapInArrow(expected, "piece long, count double").groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
        counts = np.full(n + 2, SMOOTHING)
        counts[rows["piece"].to_numpy()] += rows["count"].to_numpy()
        scores, tokens = np.log(counts[:-1] / counts[:-1].sum()), int(counts[-1])
    return scores, tokens


def marginals(vocabulary: Vocabulary, scores: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The log-probability of each unit between ``offsets`` in ``data``, over all its segmentations."""
    found, at = [np.zeros(0)], 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        lattices = build(vocabulary, offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]])
        found.append(forward(lattices, scores)[lattices.first[1:] - 1])
        at = to
    return np.concatenate(found)


def _word_totals(bucket: pa.Table) -> pa.Table:
    """For each chunk of a bucket, its words' counts in the corpus, and how many counted words no earlier chunk holds."""
    bucket = bucket.sort_by("chunk")
    parts = [tallies.unpacked(x) for x in bucket["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.int64) for x in bucket["counts"].to_pylist()])
    keys, first, place = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, place, counts)
    cuts = np.cumsum([0, *map(len, parts)])
    new = np.histogram(first[sums > 0], cuts)[0]
    return pa.table({"chunk": bucket["chunk"], "keys": bucket["keys"], "totals": pa.array([sums[place[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()), "new": pa.array(new, pa.int64())})


def score_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, training): doc_id, n_tokens, n_known, train_tokens, and in log10 base_score and score."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "training")
    scores, tokens = fit_scores(docs.where("training"), vocabulary)
    chunks = tallies.in_chunks(docs, F.octet_length("text"), "doc_id", "text")
    buckets = chunks.buckets

    def send(rows: pa.Table) -> pa.Table:
        hashes, sizes, keys, _, _, _ = _distinct(rows["text"])
        learned = np.repeat(rows["training"].to_numpy().astype(bool), sizes)
        counts = np.bincount(np.searchsorted(keys, hashes[learned]), minlength=len(keys))
        return tallies.by_bucket(rows["chunk"][0].as_py(), keys, buckets, counts=counts.astype(np.int64))

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, sizes, keys, _, offsets, data = _distinct(rows["text"])
        found = np.concatenate([np.zeros(0, np.uint64), *(tallies.unpacked(x) for x in totals["keys"].to_pylist())])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, np.int64) for x in totals["totals"].to_pylist())])[np.argsort(found)]
        words = marginals(vocabulary, scores, offsets, data)
        place, text = np.searchsorted(keys, hashes), np.repeat(np.arange(len(sizes)), sizes)
        per_text = lambda values: np.bincount(text, values[place], len(sizes)) if len(place) else np.zeros(len(sizes))
        new = np.zeros(len(sizes), np.int64)
        new[:1] = sum(totals["new"].to_pylist())
        return pa.table({
            "doc_id": rows["doc_id"], "training": rows["training"], "n_words": pa.array(sizes.astype(np.int64)), "n_known_words": pa.array(per_text((counts > 0).astype(float)).astype(np.int64)),
            "log_counts": pa.array(per_text(np.log10(counts + 1.0))), "score": pa.array((per_text(words) + scores[-1]) / np.log(10)), "new_words": pa.array(new),
        })

    totals = chunks.rows.groupBy("chunk").applyInArrow(send, "bucket int, chunk long, keys binary, counts binary").groupBy("bucket").applyInArrow(_word_totals, "chunk long, keys binary, totals binary, new long")
    scored = (chunks.rows.groupBy("chunk").cogroup(totals.groupBy("chunk"))
              .applyInArrow(score, "doc_id long, training boolean, n_words long, n_known_words long, log_counts double, score double, new_words long").checkpoint())
    ends, distinct = scored.agg(F.count_if("training"), F.sum("new_words")).first()
    distinct = (distinct or 0) + (ends > 0)
    n_tokens = F.col("n_words") + 1
    return scored.select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("n_known_words") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score")


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("training", ~held_out)
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return score_documents(docs, vocabulary).withColumn("held_out", held_out)
