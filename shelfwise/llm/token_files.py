"""Encode documents to token ids, and keep them in compact files that read back in order.

A file is Parquet whose rows are segments: ids of consecutive documents in
Simple-8b words, with the offset of each block, and the id and length of each
document. Documents are in ascending order of doc_id over all files, so a
document's place in the whole stream of ids follows from the segments before it.

A null or empty text is the end id alone. Rows with equal doc_id follow each
other, rows without one come first. Extra columns are ignored, and an empty table
gives files without segments.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.simple8b import Packed, pack, unpack
from shelfwise.session import new_run_dir

END_ID = 2
SEGMENT_ROWS = 500
KEPT_PIECES = 500_000
#: Spaces that the tokenizer may join with white space beside them.
_JOINED = re.compile(r"\s | \s|^ | $")
_SEGMENT = "part int, number int, doc_ids array<long>, lengths array<int>, n_ids long, words binary, offsets binary, escapes binary"


class Encoder:
    """Byte-level BPE with its results for space-separated pieces kept.

    The tokenizer never joins text across a lone space, so a text's ids are those
    of its pieces, and each distinct piece is encoded once. New pieces are encoded
    as one text; the bytes that each id stands for tell where a piece ends.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(x) for x in vocabulary]  # one character stands for one byte
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of ``pieces``, each with a space before it."""
        ids = self._ids(["".join(" " + x for x in pieces)])[0]
        ends, piece_ends = np.cumsum(self.bytes_of[ids]), np.cumsum([len(x.encode()) + 1 for x in pieces])
        last = np.searchsorted(ends, piece_ends)
        if not np.array_equal(ends[np.minimum(last, len(ends) - 1)], piece_ends):
            raise ValueError("the tokenizer joins text across spaces")
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.first = np.concatenate([self.first, len(self.ids) + last + 1])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        if len(self.known) > KEPT_PIECES:
            self.forget()
        openings, pieces, cuts = [], [], [0]
        for text in texts:
            opening, *rest = [text] if _JOINED.search(text) else text.split(" ")
            openings.append(opening)
            pieces += rest
            cuts.append(len(pieces))
        if new := [x for x in set(pieces) if x not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.first[at + 1] - self.first[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.first[at] - before[:-1], sizes)]
        return [np.concatenate([x, ids[a:b]]) for x, a, b in zip(self._ids(openings), before[cuts[:-1]], before[cuts[1:]])]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text), each followed by ``end_id``, and write them to the new folder ``path``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, part = Encoder(definition.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_ROWS):
                rows = batch.slice(at, SEGMENT_ROWS)
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(x or "" for x in rows["text"].to_pylist())]
                packed = pack(np.concatenate(ids))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int32())), "n_ids": pa.array([packed.size], pa.int64()), "words": pa.array([packed.words.tobytes()]),
                    "offsets": pa.array([packed.offsets.astype(np.int32).tobytes()]), "escapes": pa.array([packed.escapes.tobytes()]),
                })
                number += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(segments, _SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            packed = Packed(row["n_ids"], np.frombuffer(row["words"], np.uint64), np.frombuffer(row["offsets"], np.int32), np.frombuffer(row["escapes"], np.uint64))
            ids, cuts = unpack(packed).astype("<u4"), np.cumsum([0, *row["lengths"]])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + cuts[:-1], pa.int64()),
                "n_tokens": pa.array(np.diff(cuts), pa.int64()), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, and ids as little-endian unsigned 32-bit integers."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before"))
    places = segments.select("part", "number", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")).alias("within"))
    placed = segments.join(places.join(before, "part"), ["part", "number"]).withColumn("start", F.col("before") + F.col("within"))
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, length and CRC-32."""
    path = new_run_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
