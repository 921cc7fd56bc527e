"""Prepare a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables) and returns a DataFrame. ``run`` writes what
a stage returns and reads it back as the next stage's documents. All stages but
the last return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import contaminated_documents
from shelfwise.llm.languages import fit_languages, with_language
from shelfwise.llm.lattice import load_vocabulary
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.segmentations import with_segmentations
from shelfwise.llm.shared_passages import remove_shared_passages
from shelfwise.session import new_run_dir

#: Documents whose shingles are at least so similar are near copies.
NEAR_PERCENT = 80


def _apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with the ``needed`` columns as they are and the others as one, ``others``, that no stage's own columns meet."""
    # A struct needs a field; doc_id is always among the needed columns, so its name is free.
    return docs.select(*needed, F.struct(F.lit(0).alias("doc_id"), *[c for c in docs.columns if c not in needed]).alias("others"))


def _together(docs: DataFrame, columns: list[str], *needed: str) -> DataFrame:
    """The ``columns`` that ``_apart`` was given."""
    return docs.select(*[F.col(c) if c in needed else F.col("others")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no known language: those without letters, and those far from all labelled ones."""
    found = with_language(_apart(docs, "doc_id", "text"), fit_languages(docs.select("doc_id", "text", "lang")))
    return _together(found.where(~F.col("rejected")), docs.columns, "doc_id", "text")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = near_duplicate_groups(docs, NEAR_PERCENT).where("kept").select(F.col("doc_id").alias("kept_id"))
    rows = _apart(docs, "doc_id", "text")
    return _together(rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi"), docs.columns, "doc_id", "text")


def one_copy_of_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut later copies of long passages out of texts; drop documents of which nothing stays."""
    needed = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    cut = remove_shared_passages(_apart(docs, *needed)).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in needed:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return _together(cut, docs.columns, *needed)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contaminated_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def sampled_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode each document as distinct sampled segmentations."""
    return with_segmentations(docs, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("shared_passages", one_copy_of_passages),
    ("decontamination", without_benchmarks),
    ("segmentations", sampled_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
