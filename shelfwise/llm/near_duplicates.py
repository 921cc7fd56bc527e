"""Group documents whose sets of five-word shingles are almost equal.

Each set gets a fast similarity sketch. In round after round every shingle is
hashed to a bin, and a bin keeps the lowest value of its first round; rounds past
the number of bins visit one bin each, so every coordinate fills, and the share
of equal coordinates concentrates around the Jaccard similarity. Bands of
coordinates propose candidates; full sets decide.

There are as many bands of 5 coordinates as it takes for a pair at the least similarity
to share one but for a chance of 3e-7: 26 for 85 %, 38 for 80 %. Equal sets are one class from the start, and no group is
compared pair by pair: a shingle that no other candidate has bounds what its
document can be similar to, members of a band are compared with one hub, and those
that stay outside the hub's component only with members that differ from the hub in
some of the same shingles.

A text with fewer than five words is one shingle. Null and empty texts and rows
without doc_id link with nothing. Rows that repeat a doc_id are one document.
Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import tallies
from shelfwise.llm.words import Words, blocks, mix, windows
from shelfwise.operators.components import components_of_links
from shelfwise.session import checkpoint_dir

SHINGLE_WORDS = 5
BAND_SIZE = 5
#: Chance that a pair at the least similarity shares no band.
MISSED = 3e-7
PERCENT = 85
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Per text, its distinct shingle hashes in ascending order."""
    at, hashes = windows(words, SHINGLE_WORDS)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    lengths = np.diff(words.first)
    for n in range(1, SHINGLE_WORDS):
        texts = np.flatnonzero(lengths == n)
        whole = np.zeros(len(words.hashes), bool)
        whole[words.first[texts]] = True
        for text, value in zip(texts.tolist(), windows(words, n, whole)[1] if len(texts) else ()):
            sets[text] = np.array([value])
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A row of ``bins`` coordinates for each set; sets must not be empty."""
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    out = np.full((len(sets), bins), _EMPTY)
    flat, turns = out.ravel(), np.arange(1, 2 * bins + 1, dtype=np.uint64) * _STEP
    for turn in range(2 * bins):
        hashed = mix(items + turns[turn])
        at = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(flat, owner * bins + at, np.uint64(turn) << np.uint64(54) | mix(hashed) >> np.uint64(10))
        open_ = (out == _EMPTY).any(1)
        if not open_.any():
            break
        stays = open_[owner]
        items, owner = items[stays], owner[stays]
    return out


def bands_for(percent: int) -> int:
    """How many bands pairs that are ``percent`` similar need."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_SIZE)))


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, coordinates.shape[1] // BAND_SIZE + 1, dtype=np.uint64), (len(coordinates), 1))
    for k in range(BAND_SIZE):
        keys = mix(keys * _STEP + coordinates[:, k::BAND_SIZE])
    return keys


def _lists(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values.view(np.int64)))


def _sketched(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in blocks(batch["text"], fold=True):
            sets = shingle_sets(words)
            full = [x for x in sets if len(x)]
            keys = iter(band_keys(sketches(full, bands * BAND_SIZE)) if full else ())
            marks = np.array([[x.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(x))] for x in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][at : at + len(sets)], "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "sum": pa.array(marks[:, 0]), "xor": pa.array(marks[:, 1]), "bands": _lists([next(keys) if len(x) else np.zeros(0, np.uint64) for x in sets]),
            })


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in blocks(batch["text"], fold=True):
            sets = shingle_sets(words)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][at : at + len(sets)], "shingles": _lists(sets)})


def _list_values(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = rows["shingles"].combine_chunks()
    return lists.offsets.to_numpy() - lists.offsets[0].as_py() if len(lists) else np.zeros(1, int), lists.flatten().to_numpy().view(np.uint64)


def _with_shared(rows: pa.Table, repeated: pa.Table) -> pa.Table:
    cuts, values = _list_values(rows)
    found = np.concatenate([[0], np.cumsum(tallies.look_up(*tallies.answers(repeated), values) > 0)])
    return pa.table({"doc_id": rows["doc_id"], "shingles": rows["shingles"], "shared": pa.array(found[cuts[1:]] - found[cuts[:-1]], pa.int64())})


def _possible(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets can be similar enough, by their sizes and how many shingles they share with any other."""
    common = F.least(F.col(f"{a}.shared"), F.col(f"{b}.shared"))
    return 100 * common >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - common)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def _stray_pairs(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of a stray and a document outside its component that have a hub in common and may be similar enough.

    What a set has and its hub lacks, or the other way round, are its edits. Two sets differ by the edits
    that they don't share, and a stray has too many to be linked with the hub. So it must share some with each
    set that it is linked with, and how many follows from the sizes. Edits are ranked, frequent ones last: the
    first that two sets share must leave enough of them to come.
    """
    hub, own = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in ("hub", "doc_id"))
    grouped = (labelled.join(labelled.where("stray").select("hub").distinct(), "hub", "left_semi").where("doc_id <> hub")
               .select("hub", "doc_id", "component", "n", "shared", "stray").distinct())
    edits = (grouped.join(hub, "hub").join(own, "doc_id")
             .withColumn("edits", F.concat(F.array_except("set_hub", "set_doc_id"), F.array_except("set_doc_id", "set_hub")))
             .select(*grouped.columns, F.size("set_hub").alias("n_hub"), F.size("edits").alias("n_edits"), F.explode("edits").alias("edit")))
    held = edits.groupBy("hub", "edit").agg(F.count("edit").alias("held")).where("held > 1")
    left = F.row_number().over(Window.partitionBy("hub", "doc_id").orderBy(F.desc("held"), F.desc("edit")))
    ranked = edits.join(held, ["hub", "edit"]).withColumn("left", left).checkpoint()

    most, least = 100 + percent, 100 - percent
    enough = 2 * most * F.col("left") > most * F.col("n_edits") + least * (F.col("n_hub") - F.col("n"))  # for any stray
    x, y = ranked.where("stray").alias("x"), ranked.where(enough).alias("y")
    needed = most * (F.col("x.n_edits") + F.col("y.n_edits")) - least * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.edit") == F.col("y.edit")) & (F.col("x.component") != F.col("y.component"))
                   & _possible("x", "y", percent) & (2 * most * F.least("x.left", "y.left") >= needed))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (least doc_id linked to it, through others too) and kept.

    Documents are linked if their sets of shingles are at least ``percent`` similar.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    same, n_bands = ["n_shingles", "sum", "xor"], bands_for(percent)
    sketched = texts.mapInArrow(lambda batches: _sketched(batches, n_bands), "doc_id long, n_shingles long, sum long, xor long, bands array<long>").checkpoint()
    classes = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands")).checkpoint())

    banded = classes.select(F.col("class_id").alias("doc_id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("band")
    banded = banded.join(met, "band").checkpoint()
    candidates = texts.join(banded.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = candidates.mapInArrow(_with_sets, "doc_id long, shingles array<long>").checkpoint()
    chunks = tallies.in_chunks(sets, 8 * F.size("shingles"), "doc_id")
    repeated = tallies.repeated_keys(tallies.send_keys(chunks, lambda rows: _list_values(rows)[1]))
    sets = (chunks.rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(_with_shared, "doc_id long, shingles array<long>, shared long")
            .where(100 * F.col("shared") >= percent * F.size("shingles")).checkpoint())

    members = banded.join(sets.select("doc_id", "shared"), "doc_id").checkpoint()
    hubs = members.groupBy("band").agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "doc_id", "n", "shared")).alias("hub")).select("band", "hub.*")
    near = (members.alias("x").join(hubs.alias("y"), "band").where((F.col("x.doc_id") != F.col("y.doc_id")) & _possible("x", "y", percent))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    links = _links(near, sets, percent).checkpoint()

    labels = components_of_links(links)
    labelled = (members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
                .join(hubs.select("band", F.col("doc_id").alias("hub")), "band").join(labels.toDF("hub", "hub_component"), "hub", "left")
                .withColumn("stray", F.col("component") != F.coalesce("hub_component", "hub")).checkpoint())
    components = components_of_links(links.union(_links(_stray_pairs(labelled, sets, percent), sets, percent))).toDF("class_id", "component_id")

    return (sketched.join(classes.select(*same, "class_id"), same, "left").join(components, "class_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "class_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the group of near copies that it belongs to and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
