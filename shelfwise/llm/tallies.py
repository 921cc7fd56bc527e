"""Find keys that repeat anywhere in a corpus, and tell each part of it which of its keys do.

Texts are dealt into chunks of bounded size. Every chunk sends its distinct
64-bit keys once, packed by key range into buckets of bounded size; a bucket
sorts what it got and answers each chunk. A key that occurs a million times in
one chunk is one entry there, so a hot key costs one entry per chunk at most.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
BUCKET_KEYS = 1 << 21
#: Marks of a repeated key: this chunk is the first that holds it, or another one is.
FIRST, LATER = 1, 2


@dataclass(frozen=True)
class Chunks:
    """Rows with a column ``chunk``, and how many chunks and key buckets suit their size."""

    rows: DataFrame
    buckets: int


def in_chunks(rows: DataFrame, size: Column, *keys: str) -> Chunks:
    """Deal rows by the hash of ``keys`` into chunks of about ``CHUNK_BYTES``, ``size`` being a row's bytes."""
    total = rows.select(F.sum(size)).first()[0] or 0
    chunks = 1 + total // CHUNK_BYTES
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64(*keys), F.lit(chunks)))
    return Chunks(dealt.repartition("chunk"), int(1 + total // (6 * BUCKET_KEYS)))


def packed(values: np.ndarray) -> bytes:
    """Bytes of 64-bit values, all first bytes before all second ones, which compresses sorted values."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def by_bucket(chunk: int, keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket that has some of the sorted ``keys``; further columns are cut alike."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    data = {"bucket": pa.array(full, pa.int32()), "chunk": pa.array([chunk] * len(full), pa.int64()), "keys": pa.array([packed(keys[cuts[b] : cuts[b + 1]]) for b in full], pa.binary())}
    return pa.table(data | {name: pa.array([v[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()) for name, v in columns.items()})


def _repeated(bucket: pa.Table) -> pa.Table:
    bucket = bucket.sort_by("chunk")
    parts = [unpacked(x) for x in bucket["keys"].to_pylist()]
    twice = np.concatenate([np.frombuffer(x, bool) for x in bucket["twice"].to_pylist()])
    keys, cuts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    order = np.argsort(keys, kind="stable")  # of equal keys, the first chunk's comes first
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    later = np.concatenate([[False], same])
    marks = np.zeros(len(keys), np.uint8)
    marks[order] = np.where(later, LATER, np.where(np.concatenate([same, [False]]) | twice[order], FIRST, 0))
    found = [np.flatnonzero(marks[a:b]) + a for a, b in zip(cuts, cuts[1:])]
    kept = [i for i, x in enumerate(found) if len(x)]
    return pa.table({"chunk": bucket["chunk"].take(pa.array(kept, pa.int64())), "keys": pa.array([packed(keys[found[i]]) for i in kept], pa.binary()), "marks": pa.array([marks[found[i]].tobytes() for i in kept], pa.binary())})


def repeated_keys(sent: DataFrame) -> DataFrame:
    """For each chunk, those of its keys that occur twice or more in the corpus, marked ``FIRST`` or ``LATER``."""
    return sent.groupBy("bucket").applyInArrow(_repeated, "chunk long, keys binary, marks binary")


def distinct_keys(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """What a chunk sends: its distinct keys and whether each occurs twice in it."""
    keys, counts = np.unique(keys, return_counts=True)
    return by_bucket(chunk, keys, buckets, twice=counts > 1)


SENT = "bucket int, chunk long, keys binary, twice binary"


def send_keys(chunks: Chunks, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    buckets = chunks.buckets
    return chunks.rows.groupBy("chunk").applyInArrow(lambda rows: distinct_keys(rows["chunk"][0].as_py(), keys_of(rows), buckets), SENT)


def answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(sorted repeated keys, marks) from the rows that ``repeated_keys`` returned to one chunk."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    keys = np.concatenate([unpacked(x) for x in table["keys"].to_pylist()])
    marks = np.concatenate([np.frombuffer(x, np.uint8) for x in table["marks"].to_pylist()])
    order = np.argsort(keys)
    return keys[order], marks[order]


def look_up(sorted_keys: np.ndarray, marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The mark of each of ``keys``; 0 where it isn't among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.uint8)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, marks[at], 0).astype(np.uint8)
