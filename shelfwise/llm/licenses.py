"""Find licence notices in texts by patience alignment with templates.

Where enough words of a template lie close together, the words are aligned with
it: words that occur once on both sides are anchors, the longest run of anchors in
the same order stays, and the gaps between them are aligned in the same way. The
share of the template's words that found a partner is the coverage, so notices
with words changed, added or left out are still found.

Null and empty texts have no notices; a very long text is searched whole, in one task.
Each copy of a notice is reported. Where several templates, or one from several words
on, match the same words, the match with the most partners is, less the template's words
without one. That tells versions apart: a text with three conditions is not taken for the
licence that has two of them, nor the other way round. Extra columns are ignored, and an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.license_texts import TEMPLATES

COVERAGE = 0.8
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (sorted by the first number) whose second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[i] = last[pile - 1] if pile else -1
        tops[pile : pile + 1] = [b]
        last[pile : pile + 1] = [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list[str], b: list[str], a_at: int = 0, b_at: int = 0) -> list[tuple[int, int]]:
    """Positions of partners in ``a`` and ``b``, in order."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    out = [(a_at + i, b_at + i) for i in range(head)]
    a, b, a_at, b_at = a[head:], b[head:], a_at + head, b_at + head
    ones = Counter(a), Counter(b)
    place = {word: i for i, word in enumerate(b)}
    anchors = _longest_rising([(i, place[word]) for i, word in enumerate(a) if ones[0][word] == ones[1][word] == 1])
    i = j = 0
    for x, y in anchors:
        out += [*align(a[i:x], b[j:y], a_at + i, b_at + j), (a_at + x, b_at + y)]
        i, j = x + 1, y + 1
    if anchors:
        return out + align(a[i:], b[j:], a_at + i, b_at + j)
    tail = 0
    while tail < min(len(a), len(b)) and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    return out + [(a_at + len(a) - k, b_at + len(b) - k) for k in range(tail, 0, -1)]


def find_notices(text: str, templates: list[tuple[str, list[str], set[str]]]) -> list[tuple[str, int, int, float]]:
    """(licence, first word, word after the last, coverage) of each notice in ``text``, in order."""
    words = words_of(text)
    present, found = set(words), []
    for name, template, wanted in templates:
        need = -int(-COVERAGE * len(template) // 1)
        if len(wanted - present) > len(template) - need or sum(word in present for word in template) < need:
            continue
        reach = len(template) + len(template) // 4 + 1
        near = [i for i, word in enumerate(words) if word in wanted]
        for k in range(len(near) - need + 1):
            if near[k + need - 1] - near[k] < reach:
                pairs = align(words[near[k] : near[k] + reach], template, near[k])
                if len(pairs) >= need:
                    a, b = pairs[0][0], pairs[-1][0] + 1
                    found.append((2 * len(pairs) - len(template), len(pairs) / len(template), a - b, -a, name))
    out: list[tuple[str, int, int, float]] = []
    taken = bytearray(len(words))
    for _, coverage, less, a, name in sorted(found, reverse=True):
        a, b = -a, -a - less
        if not any(taken[a:b]):
            taken[a:b] = b"\1" * (b - a)
            out.append((name, a, b, coverage))
    return sorted(out, key=lambda x: x[1])


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """(doc_id, license, first_word, end_word, coverage) for each notice in ``docs`` (doc_id, text)."""
    split = [(name, words_of(text), set(words_of(text))) for name, text in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *x) for i, text in enumerate(batch["text"]) for x in find_notices(text.as_py() or "", split)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())), *(pa.array(x, kind) for x, kind in zip(columns[1:], (pa.string(), pa.int64(), pa.int64(), pa.float64())))],
                names=["doc_id", "license", "first_word", "end_word", "coverage"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, first_word long, end_word long, coverage double")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
