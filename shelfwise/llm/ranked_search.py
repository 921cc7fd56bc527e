"""Find the documents that score highest for each query, exactly, with ball trees.

A score is an inner product: a document has a value for each of its terms, which grows with
the term's rarity and its share of the document, and a query counts its terms. Only terms
of the queries matter, so documents become short sparse vectors of integers.

Each task arranges its vectors in trees of balls. A ball's centre and radius bound the score
that any document inside can have: the query's product with the centre, plus the query's length
times the radius. As a query has few of all terms, each ball has a radius for every ``GROUP``
terms, and only the groups that hold terms of the query add to the bound. The search opens the ball with the highest bound first and ends when no bound
reaches the lowest of the best scores so far, those from the task's earlier trees included.
Bounds are rounded up by more than the error of their floating-point sums, and scores are sums
of 64-bit integers, so no document is lost. Tasks pass on their best ``k`` documents for each query.

Queries are taken in blocks of about ``BLOCK_BYTES`` of text at most, and documents are read once for
each block. Terms are told apart by 64-bit hashes; one term of a corpus
with a billion distinct ones is taken for a query's with a chance of about 1 in 10 million.

Queries that repeat id and text are one; a query without terms, or with terms that no document has,
gets no rows. Null and empty texts have no terms. Documents that repeat are ranked each on their own,
ties in ascending doc_id, null first. Extra columns are ignored, and an empty table on either side
gives an empty result. Texts may have any length; memory follows the longest one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfwise.llm.terms import only_terms
from shelfwise.llm.words import blocks
from shelfwise.operators.dedup import top_k_per_group
from shelfwise.session import checkpoint_dir

BEST = 20
BLOCK_BYTES = 128 << 10
TREE_ROWS = 8192
LEAF_ROWS = 64
GROUP = 4
#: Stands for a null doc_id, which comes first.
_NO_ID = np.iinfo(np.int64).min

#: What the search returns for ``benchmark`` items over ``documents``.
BEST_DOCUMENTS_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), sizes AS (SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


class Queries:
    """A block of queries as counts over their distinct terms."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        hashes = [words.hashes[a:b] for _, words in blocks(only_terms(texts), fold=True) for a, b in zip(words.first, words.first[1:])]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.of = [np.unique(np.searchsorted(self.terms, x), return_counts=True) for x in hashes]


class Vectors:
    """Sparse rows of integers, none empty: ``terms`` and ``values`` of row i begin at ``first[i]``."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.first, self.terms, self.values = ids, first, terms, values

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return Vectors(self.ids[rows], first, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.first[:-1])


class BallTree:
    """Balls of documents, each but the smallest divided in two."""

    def __init__(self, vectors: Vectors, n_terms: int) -> None:
        self.centres: list[np.ndarray] = []
        self.radii: list[np.ndarray] = []
        self.inside: list[tuple[int, int] | Vectors] = []
        self.n_terms = n_terms
        self._grow(vectors)
        self.centre, self.radius = np.array(self.centres), np.array(self.radii)

    def _grow(self, vectors: Vectors) -> int:
        centre = np.bincount(vectors.terms, vectors.values, self.n_terms) / len(vectors.ids)
        ball = len(self.radii)
        self.centres.append(centre)
        self.radii.append(self._radii(vectors, centre))
        self.inside.append(vectors)
        if len(vectors.ids) > LEAF_ROWS:
            squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.first[:-1])
            far = self._dense(vectors, int((squares - 2 * vectors.dot(centre)).argmax()))
            other = self._dense(vectors, int((squares - 2 * vectors.dot(far)).argmax()))
            order = np.argsort(vectors.dot(far - other), kind="stable")
            half = len(order) // 2
            self.inside[ball] = self._grow(vectors.take(order[:half])), self._grow(vectors.take(order[half:]))
        return ball

    def _radii(self, vectors: Vectors, centre: np.ndarray) -> np.ndarray:
        """The greatest distance from the centre in each group of terms."""
        at = centre[vectors.terms]
        group = vectors.terms // GROUP
        runs = np.diff(group, prepend=-1) != 0  # a row's terms ascend, so those of a group follow each other
        runs[vectors.first[:-1]] = True
        runs = np.flatnonzero(runs)
        squares = np.add.reduceat((vectors.values - at) ** 2 - at**2, runs)
        most = np.zeros(-(-self.n_terms // GROUP))
        np.maximum.at(most, group[runs], squares)
        around = np.bincount(np.arange(self.n_terms) // GROUP, centre**2)
        return np.sqrt(most + around + 1e-14 * float(vectors.values.max()) ** 2)

    def _dense(self, vectors: Vectors, row: int) -> np.ndarray:
        at = slice(vectors.first[row], vectors.first[row + 1])
        return np.bincount(vectors.terms[at], vectors.values[at], self.n_terms)

    def search(self, terms: np.ndarray, counts: np.ndarray, best: Best) -> int:
        """Add to ``best`` what this tree has for a query; returns how many documents were scored."""
        groups, of = np.unique(terms // GROUP, return_inverse=True)
        bounds = self.centre[:, terms] @ counts + self.radius[:, groups] @ np.sqrt(np.bincount(of, counts**2))
        bounds = bounds * (1 + 1e-9) + 1
        query = np.zeros(self.n_terms, np.int64)
        query[terms] = counts
        open_, scored = [(-bounds[0], 0)], 0
        while open_ and -open_[0][0] >= best.least:
            inside = self.inside[heappop(open_)[1]]
            if isinstance(inside, Vectors):
                best.add(inside.dot(query), inside.ids)
                scored += len(inside.ids)
            else:
                for ball in inside:
                    heappush(open_, (-bounds[ball], ball))
        return scored


class Best:
    """The ``k`` highest scores above 0 so far, ties in ascending id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        found = scores >= self.least
        if found.any():
            scores, ids = np.concatenate([self.scores, scores[found]]), np.concatenate([self.ids, ids[found]])
            order = np.lexsort([ids, -scores])[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))


def _counted_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: doc_id, its number of terms, and which of ``terms`` it has how often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in blocks(only_terms(batch["text"]), fold=True):
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                asked = terms[place] == words.hashes
                keys, counts = np.unique(words.text_of_word()[asked] * len(terms) + place[asked], return_counts=True)
                n = len(words.first) - 1
                first = np.searchsorted(keys, np.arange(n + 1) * len(terms))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][at : at + n], pa.array(np.diff(words.first)), _lists(keys % len(terms), first), _lists(counts, first)], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<int>")


def _totals(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term, then how many have any term, and the number of all terms."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            n = batch["n"].to_numpy()
            total += np.append(np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms), [(n > 0).sum(), n.sum()])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "total"])

    rows = counted.mapInArrow(sums, "term long, total long").groupBy("term").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(n_terms + 2, np.int64)
    out[rows["term"].to_numpy()] = rows["total"].to_numpy()
    return out


def _best_of_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """``item`` (a row of ``queries``), doc_id and score of at least the ``k`` best documents for each item."""
    asked = Queries(queries["text"])
    n_terms = max(len(asked.terms), 1)
    counted = _counted_terms(docs, asked.terms if len(asked.terms) else np.zeros(1, np.uint64)).checkpoint()
    *having, n_docs, all_terms = _totals(counted, n_terms).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in having], np.int64)

    def vectors(batch: pa.RecordBatch) -> Vectors:
        sizes = batch["terms"].value_lengths().to_numpy()
        terms, counts = (batch[x].flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
        length = 75 + 25 * batch["n"].to_numpy() * n_docs // max(all_terms, 1)
        values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes)))
        full = np.flatnonzero(sizes)
        return Vectors(batch["doc_id"].fill_null(_NO_ID).to_numpy()[full], np.append(np.cumsum(sizes)[full] - sizes[full], len(terms)), terms, values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked.of]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                found = vectors(batch.slice(at, TREE_ROWS))
                if len(found.ids):
                    tree = BallTree(found, n_terms)
                    for (terms, counts), own in zip(asked.of, best):
                        tree.search(terms, counts, own)
        ids = np.concatenate([x.ids for x in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(x.ids) for x in best]), pa.int32()), pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([x.scores for x in best]))], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item int, doc_id long, score long")


def _in_blocks(queries: DataFrame) -> Iterator[pa.Table]:
    """Distinct queries, so many at a time as have about ``BLOCK_BYTES`` of text."""
    distinct = queries.select("item_id", "text").distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks_ = 1 + 2 * size // BLOCK_BYTES if size > BLOCK_BYTES else 1
    for block in range(blocks_):
        yield distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks_)) == block).toArrow()


def best_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest scores above 0 for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Texts under one item_id are ranked each on their own.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    schema = StructType([queries.schema["item_id"], StructField("item", IntegerType())])
    found = [spark.createDataFrame([], StructType([queries.schema["item_id"], StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())]))]
    for block in _in_blocks(queries):
        if block.num_rows:
            items = spark.createDataFrame(pa.table({"item_id": block["item_id"], "item": pa.array(range(block.num_rows), pa.int32())}), schema)
            best = top_k_per_group(_best_of_block(docs, block, k), ["item"], [F.desc("score"), F.asc("doc_id")], k, salt_col="doc_id")
            found.append(best.join(F.broadcast(items), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return best_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
