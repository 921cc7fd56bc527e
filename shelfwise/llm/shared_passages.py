"""Find passages that occur more than once in a corpus with a sparse suffix array, and keep one copy.

Of all suffixes only those stay that begin at a minimiser: a word whose next
``GRAM`` words hash lowest among ``SPREAD`` neighbours. The choice depends on
the words alone, so two copies of a passage keep the same suffixes. Spark deals
the suffixes of the whole corpus into parts, equal ones into the same, and sorts them
by their first ``SUFFIX_WORDS`` words; each is compared with its neighbours, word for
word. Where neighbours agree, the match
is extended to the left and right, up to the whole passage: a suffix can share more
words before it with one further off than with its neighbour, so the extension
looks up every passage around it among all others, by hash. Every passage of
``PASSAGE_WORDS`` or more words with a second copy is found, whole.

Null and empty texts, and those shorter than a passage, hold none and stay as
they are. A very long text is read whole, in one task. Equal rows are copies: one
keeps its text. Extra columns stay, whatever their names, except ``starts``,
``ends``, ``n_removed`` and ``chunk``, which the result replaces. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shelfwise.llm import tallies
from shelfwise.llm.repeated_windows import covered, intervals
from shelfwise.llm.words import Words, blocks, fits, windows

PASSAGE_WORDS = 50
GRAM, SPREAD = 8, 32
#: Words that a passage still has from its first minimiser on.
SUFFIX_WORDS = PASSAGE_WORDS - SPREAD + 1


def sliding(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """``of`` over each value and the ``size - 1`` after it; ``size`` is a power of 2."""
    step = 1
    while step < size:
        values = np.concatenate([of(values[:-step], values[step:]), values[-step:]]) if len(values) > step else values
        step *= 2
    return values


def minimisers(words: Words) -> np.ndarray:
    """Which words begin a retained suffix."""
    grams = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    at, hashes = windows(words, GRAM)
    grams[at] = hashes
    least = np.where(fits(words, GRAM + SPREAD - 1), sliding(grams, SPREAD, np.minimum), 0)
    return (sliding(least[::-1], SPREAD, np.maximum)[::-1] == grams) & fits(words, GRAM)


def _retained(rows: pa.Table) -> pa.Table:
    """The distinct retained suffixes of a chunk: hash, first words joined by one space, whether it occurs twice there."""
    hashes, heads = [np.zeros(0, np.uint64)], []
    for _, words in blocks(rows["text"], fold=False):
        at, found = windows(words, SUFFIX_WORDS, minimisers(words))
        hashes.append(found)
        text = words.data.tobytes()
        heads += [b" ".join(text[a:b].split()) for a, b in zip(words.start[at].tolist(), words.end[at + SUFFIX_WORDS - 1].tolist())]
    suffixes, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
    chunk = pa.repeat(rows["chunk"][0], len(suffixes))
    return pa.table({"chunk": chunk, "suffix": suffixes.view(np.int64), "head": pa.array([heads[i] for i in first.tolist()], pa.binary()), "twice": counts > 1})


def _like_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those that occur twice in their chunk or whose head equals that of the one before or after."""
    last, like_last = None, False
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        same = np.asarray(pc.equal(rows["head"][1:], rows["head"][:-1]), bool)
        like = np.asarray(rows["twice"], bool) | np.concatenate([[like_last], same]) | np.concatenate([same, [False]])
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(like[:-1])).select(["chunk", "suffix"]).to_batches()
        last, like_last = rows.slice(len(rows) - 1).to_batches()[0], bool(like[-1])
    if like_last:
        yield last.select(["chunk", "suffix"])


def repeated_suffixes(rows: DataFrame) -> DataFrame:
    """(chunk, suffix) of the retained suffixes of ``rows`` (chunk, text) that agree with a neighbour in sorted order.

    Equal suffixes have equal hashes, so each part of the hash range is sorted on its
    own. A suffix that very many texts share is one row for each chunk.
    """
    suffixes = rows.groupBy("chunk").applyInArrow(_retained, "chunk long, suffix long, head binary, twice boolean")
    return suffixes.repartition("suffix").sortWithinPartitions("head").mapInArrow(_like_neighbours, "chunk long, suffix long")


def _extensions(rows: pa.Table, repeated: pa.Table) -> np.ndarray:
    """Hashes of the passages that end or begin within reach of a repeated suffix."""
    keys = np.unique(repeated["suffix"].to_numpy()).view(np.uint64)
    out = [np.zeros(0, np.uint64)]
    for _, words in blocks(rows["text"], fold=False) if len(keys) else ():
        at, hashes = windows(words, SUFFIX_WORDS, minimisers(words))
        found = at[np.isin(hashes, keys)]
        near = np.zeros(len(words.hashes), bool)
        for back in range(SPREAD):
            near[np.maximum(found - back, 0)] = True
        out.append(windows(words, PASSAGE_WORDS, near)[1])
    return np.concatenate(out)


def _later_copies(hashes: np.ndarray, marks: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which repeated passages have a copy before them; ``seen`` holds this chunk's earlier ones."""
    later = marks == tallies.LATER
    for i in np.flatnonzero(marks == tallies.FIRST):
        key = int(hashes[i])
        later[i] = key in seen
        seen.add(key)
    return later


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of passages cut out of ``text``, and where its repeated passages were.

    ``starts`` and ``ends`` are half-open intervals of word positions in the
    given text, first copies included; ``n_removed`` counts the words cut.
    """
    docs = docs.drop("starts", "ends", "n_removed", "chunk")
    chunks = tallies.in_chunks(docs, F.octet_length("text"), "doc_id", "text")
    buckets = chunks.buckets

    def send(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        chunk = (rows if rows.num_rows else repeated)["chunk"][0].as_py()
        return tallies.distinct_keys(chunk, _extensions(rows, repeated), buckets)

    def cut(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        keys, marks = tallies.answers(repeated)
        texts, starts, ends, removed, seen = rows["text"].to_pylist(), [[]] * len(rows), [[]] * len(rows), [0] * len(rows), set()
        for first, words in blocks(rows["text"], fold=False) if len(keys) else ():
            at, hashes = windows(words, PASSAGE_WORDS)
            found = tallies.look_up(keys, marks, hashes)
            at, hashes, found = at[found > 0], hashes[found > 0], found[found > 0]
            shared = covered(words, at, PASSAGE_WORDS)
            gone = covered(words, at[_later_copies(hashes, found, seen)], PASSAGE_WORDS)
            for i in np.unique(np.searchsorted(words.first, at, "right") - 1).tolist():
                a, b = words.first[i], words.first[i + 1]
                starts[first + i], ends[first + i] = intervals(shared[a:b])
                removed[first + i] = int(gone[a:b].sum())
                texts[first + i] = _without(words, a, b, gone) if removed[first + i] else texts[first + i]
        ints = pa.list_(pa.int32())
        out = {name: rows[name] for name in rows.column_names if name != "chunk"} | {"text": pa.array(texts, pa.string())}
        return pa.table(out | {"starts": pa.array(starts, ints), "ends": pa.array(ends, ints), "n_removed": pa.array(removed, pa.int64())})

    sent = chunks.rows.groupBy("chunk").cogroup(repeated_suffixes(chunks.rows).groupBy("chunk")).applyInArrow(send, tallies.SENT)
    passages = tallies.repeated_keys(sent)
    positions = ArrayType(IntegerType())
    schema = StructType([*docs.schema.fields, StructField("starts", positions), StructField("ends", positions), StructField("n_removed", LongType())])
    return chunks.rows.groupBy("chunk").cogroup(passages.groupBy("chunk")).applyInArrow(cut, schema)


def _without(words: Words, first: int, last: int, gone: np.ndarray) -> str:
    """The text of words ``first`` to ``last`` without those that are ``gone`` and the space after them."""
    starts, ends = intervals(~gone[first:last])
    limits = np.append(words.start, len(words.data))
    kept = (bytes(words.data[limits[first + a] : limits[first + b] if first + b < last else words.end[last - 1]]) for a, b in zip(starts, ends))
    return b"".join(kept).decode()


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of 50 or more words with a second copy, where it is, and their text with one copy kept."""
    found = remove_shared_passages(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.where(F.size("starts") > 0)
