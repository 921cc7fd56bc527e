"""Identify the language of documents by the nearest of several centroids per language.

A text becomes a vector of hashed two- and three-byte n-gram counts, weighted by
inverse document frequency and scaled to length 1. Each language's vectors are
clustered into ``CENTROIDS`` centroids. A text gets the language of the centroid
with the highest cosine, and is rejected where that cosine lies far below what
labelled texts of its length reach.

The model is fitted on a sample of at most ``SAMPLE_ROWS`` labelled rows, spread
evenly over languages and chosen by the hash of their id. Prediction reads whole
texts and nothing but texts.

A null text, and one without a letter, is ``und``, with score 0, and rejected.
Without labelled rows every text is. Labelled rows without text or id are not
learned from; equal rows get equal results. Extra columns stay, except those that
the result names. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import text_bytes

SAMPLE_ROWS = 6_000
DIMENSIONS = 4096
CENTROIDS = 4
UNKNOWN = "und"
#: A text is rejected below this share of the cosine that the lowest hundredth of labelled texts of its length reach.
REJECT_BELOW = 0.25

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    weights: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray  # lowest accepted cosine by the binary logarithm of a text's bytes


def _counts(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    offsets, data = text_bytes(texts)
    for a, b in zip(offsets, offsets[1:]):
        x = _FOLDED[np.concatenate([[32], data[a:b], [32]])]
        pairs = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(5) + x[2:] * np.uint32(0xC2B2AE35)
        grams = np.concatenate([pairs, triples])
        yield np.bincount((grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20), minlength=DIMENSIONS)


def _vectors(texts: pa.Array | pa.ChunkedArray, weights: np.ndarray) -> np.ndarray:
    out = np.array([np.log1p(x) for x in _counts(texts)], np.float32).reshape(-1, DIMENSIONS) * weights
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """Unit centroids of a language; each new one starts at the vector farthest from those before it."""
    centres = vectors.mean(0, keepdims=True)
    for _ in range(min(CENTROIDS, len(vectors)) - 1):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.array([vectors[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres.astype(np.float32)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from rows with doc_id, text and lang."""
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    parts = 1 << 30
    kept = F.lit(False)
    for lang, count in counts.items():
        share = min(1.0, 0.9 * SAMPLE_ROWS / len(counts) / count)
        kept = kept | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(share * parts)))
    sample = labelled.where(kept).select("doc_id", "text", "lang").limit(SAMPLE_ROWS).toArrow().sort_by("doc_id")
    langs = np.array(sample["lang"].to_pylist())
    present = np.zeros(DIMENSIONS)
    for x in _counts(sample["text"]):
        present += x > 0
    weights = np.log((1 + len(langs)) / (1 + present)).astype(np.float32) + 0.1
    vectors = _vectors(sample["text"], weights)
    centroids = {lang: _clusters(vectors[langs == lang]) for lang in sorted(set(langs.tolist()))}
    model = np.vstack([np.zeros((0, DIMENSIONS), np.float32), *centroids.values()])
    floors = np.zeros(64)
    if len(langs):
        best, sizes = (vectors @ model.T).max(1), np.log2(1 + np.diff(text_bytes(sample["text"])[0])).astype(int)
        for k in range(64):
            near = best[sizes == k]
            floors[k] = REJECT_BELOW * np.quantile(near, 0.01) if len(near) >= 10 else floors[k - 1] if k else 0.0
    return LanguageModel([lang for lang, x in centroids.items() for _ in x], weights, model, floors)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``."""
    docs = docs.drop("lang_pred", "score", "rejected", "has_letter")
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                known = rows["has_letter"].to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                cosines = _vectors(rows["text"], model.weights) @ model.centroids.T if model.languages else np.zeros((rows.num_rows, 1))
                best = cosines.argmax(1)
                score = np.where(known, np.clip(cosines.max(1), 0, 1), 0.0)
                sizes = np.log2(1 + np.diff(text_bytes(rows["text"])[0])).astype(int)
                yield pa.RecordBatch.from_arrays(
                    [*(rows[name] for name in names), pa.array([model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()), pa.array(score.astype(np.float64)), pa.array(~known | (score < model.floors[sizes]))],
                    names=[*names, "lang_pred", "score", "rejected"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}).schema
    return docs.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)


def held_out() -> Column:
    """Whether a document is kept from learning, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its predicted language and how sure that is; learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
