"""Fingerprint texts by what follows their common words, and compare fingerprints.

Each common word ("the", "und", "de") is an anchor. The anchor and the next
``CHAIN`` content words after it, other common words skipped, form a signature. Running
text is full of anchors, while menus, lists and adverts have few, so a fingerprint
shows what a page says more than what surrounds it. It is the set of a text's
signatures, as 32-bit hashes in ascending order; two different ones share a hash with a
chance of 1 in 4 billion.

Sets are compared by Jaccard similarity. Lengths fall into partitions of which each
reaches up to ``1 / least`` times as far as the one before. Sets that are not in the same
or in neighbouring partitions can't be ``least`` similar, nor can sets whose lengths
alone rule it out, and neither are compared.

A word with no common word among the ``GAP`` words before it is an anchor too, so that short
texts, lists and texts in other languages have signatures. A chain at the end of a text is
shorter. Words are terms, A-Z lower-cased. A null or empty text, or one without terms, has an
empty set; two empty sets are equal. Rows that repeat count on their own. Texts may have any
length; memory follows the longest one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.terms import only_terms
from shelfwise.llm.words import FOLDED_CODES, Words, blocks, mix, prefix_hashes, span_hashes

CHAIN = 3
GAP = 8
#: Rows whose texts are taken apart at once.
SLICE_ROWS = 200
#: Likenesses below are reported as 0.
LEAST = 0.02
#: The most frequent function words of some languages.
COMMON_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er so dass",
    "en": "the of and to a in is that it for was on with as be by this are at from or an have not which but",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas ne ce il plus avec",
    "it": "di e il la che in a per un del è non una i le con si da della dei sono al come",
    "pt": "de a o que e do da em um para com não uma os no se na por mais as dos como mas ao",
}
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return mix(span_hashes(prefix_hashes(data, FOLDED_CODES), np.array([0]), np.array([len(data)])))[0]


ANCHORS = np.unique(np.array([_hash(x) for words in COMMON_WORDS.values() for x in words.split()], np.uint64))


def signature_sets(words: Words) -> list[np.ndarray]:
    """Per text, its distinct signatures in ascending order."""
    text, texts = words.text_of_word(), len(words.first) - 1
    common, place = np.isin(words.hashes, ANCHORS), np.arange(len(text))
    last = np.maximum.accumulate(np.append(-1, np.where(common, place, -1)))[:-1]  # the last common word before each word
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common | (last < np.maximum(words.first[text], place - GAP)))
    after = np.searchsorted(content, anchors, "right")
    values = words.hashes[anchors]
    owner, padded = np.append(text[content], -1), np.append(words.hashes[content], np.uint64(0))
    for k in range(CHAIN):
        at = np.minimum(after + k, len(content))
        values = mix(values * _STEP + np.where(owner[at] == text[anchors], padded[at], np.uint64(0)))
    keyed = np.unique(text[anchors].astype(np.uint64) << np.uint64(32) | values >> np.uint64(32))
    cuts = np.searchsorted(keyed, np.arange(texts + 1, dtype=np.uint64) << np.uint64(32))
    return [keyed[a:b].astype(np.uint32) for a, b in zip(cuts, cuts[1:])]


def with_fingerprints(rows: DataFrame, **texts: str) -> DataFrame:
    """``rows`` with a fingerprint in place of each text: ``name="column"`` turns that column into ``name``.

    A fingerprint has ``code``, a string to store and look up, and its ``signatures``. A new name replaces a column of that name.
    """
    kept = [x for x in rows.schema.fields if x.name not in texts and x.name not in texts.values()]
    new = StructType.fromDDL(", ".join(f"`{name}` struct<code: string, signatures: array<int>>" for name in texts))

    def fingerprint(column: pa.Array) -> pa.Array:
        sets = [x for _, words in blocks(only_terms(column), fold=True) for x in signature_sets(words)]
        values = np.concatenate([np.zeros(0, np.uint32), *sets])
        signatures = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(values.view(np.int32)))
        codes = pa.array([base64.b64encode(x.astype(">u4").tobytes()).decode() for x in sets], pa.string())
        return pa.StructArray.from_arrays([codes, signatures], ["code", "signatures"])

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*(part[x.name] for x in kept), *(fingerprint(part[x]) for x in texts.values())], [*(x.name for x in kept), *texts])

    return rows.mapInArrow(fingerprinted, StructType([*kept, *new.fields]))


def length_partition(size: Column, least: float) -> Column:
    """Which of the partitions of growing lengths holds sets of this ``size``."""
    return F.floor(F.log(size) / F.log(F.lit(1 / least)))


def likeness(a: str, b: str, least: float = LEAST) -> Column:
    """Jaccard similarity of two fingerprint columns; 0 where it is below ``least``."""
    n, m = F.size(f"{a}.signatures"), F.size(f"{b}.signatures")
    near = (F.abs(length_partition(n, least) - length_partition(m, least)) <= 1) & (F.least(n, m) >= least * F.greatest(n, m))
    common = F.size(F.array_intersect(f"{a}.signatures", f"{b}.signatures"))
    share = common / (n + m - common)
    return (F.when(F.col(f"{a}.code") == F.col(f"{b}.code"), 1.0).when((n == 0) | (m == 0) | ~near, 0.0)
            .otherwise(F.when(share >= least, share).otherwise(0.0)))
