"""Remove every word of a window of consecutive words that also starts anywhere else in the corpus.

Each window of ``size`` words gets a Rabin-Karp hash. Spark counts the hashes;
repeated windows merge into maximal intervals, and their words go. Windows are
judged on the input, so all copies of a passage go, the first included.

Null and empty texts have no words and keep an empty text. A text shorter than
a window loses nothing. Equal rows are each other's copies. Extra columns of the
input are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tallies
from shelfwise.llm.words import Words, blocks, windows

WINDOW_WORDS = 35


def covered(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that begins at one of ``starts``."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + size, 1)
    return np.cumsum(change)[:-1] > 0


def intervals(mask: np.ndarray) -> tuple[list[int], list[int]]:
    """(starts, ends) of the runs of true values."""
    edges = np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, removed intervals of word positions, kept text.

    Kept words are joined by one space. Intervals are half open and maximal.
    """
    texts = docs.select("doc_id", "text")
    chunks = tallies.in_chunks(texts, F.octet_length("text"), "doc_id", "text")

    def keys_of(rows: pa.Table) -> np.ndarray:
        return np.concatenate([windows(words, size)[1] for _, words in blocks(rows["text"], fold=False)])

    def cut(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        keys, marks = tallies.answers(repeated)
        out: dict[str, list] = {"n_words": [], "starts": [], "ends": [], "kept": []}
        for at, words in blocks(rows["text"], fold=False):
            starts, hashes = windows(words, size)
            gone = covered(words, starts[tallies.look_up(keys, marks, hashes) > 0], size)
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                split = (rows["text"][at + i].as_py() or "").encode().split()
                begin, end = intervals(gone[a:b]) if gone[a:b].any() else ([], [])
                out["n_words"].append(len(split))
                out["starts"].append(begin)
                out["ends"].append(end)
                out["kept"].append(b" ".join(compress(split, ~gone[a:b]) if begin else split).decode())
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(out["n_words"], pa.int64()), "starts": pa.array(out["starts"], pa.list_(pa.int32())), "ends": pa.array(out["ends"], pa.list_(pa.int32())), "kept": pa.array(out["kept"], pa.string())})

    repeated = tallies.repeated_keys(tallies.send_keys(chunks, keys_of))
    return chunks.rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(cut, "doc_id long, n_words long, starts array<int>, ends array<int>, kept string")


def repeated_window_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words removed with repeated 35-word windows, and the SHA-256 of what stays."""
    found = remove_repeated_windows(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
