"""Judge documents by a table of thresholds, compiled into Spark columns.

``MEASURES`` and ``THRESHOLDS`` are data: each threshold names a measure, a
bound, and which side of it fails. ``with_quality`` turns them into projections
over the whole text; no user function runs, nothing is shuffled.

A null text has no words and fails like an empty one. Ratios of a text without
words are 0. Rows are judged one by one, so equal rows get equal results. Extra
columns stay; one named like a measure is replaced. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on with as be at by this from are or an but not "
    "le la les de des du un une et est en que qui dans pour pas il elle ce au aux sur avec plus par "
    "der die das und ist von zu den dem mit sich auf für nicht ein eine im als auch es werden wird "
    "el los las una y que se del lo con no por su para más o como pero sus al son"
).split()

#: Measure, "min" or "max", bound: a document fails where the measure lies beyond the bound.
THRESHOLDS = (
    ("n_words", "min", 50),
    ("n_words", "max", 1_000_000),
    ("repeat_share", "max", 0.5),
    ("mean_word_chars", "min", 2.0),
    ("mean_word_chars", "max", 20.0),
    ("symbols_per_word", "max", 0.1),
    ("stop_word_share", "min", 0.05),
    ("dup_line_share", "max", 0.5),
)
BASE_RULES = ("n_words min", "repeat_share max")


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _codes(words: Column, n: Column, room: Column) -> Column:
    """For each three-word window, its hash (one of ``room``) times ``n`` plus its position, sorted: equal windows are neighbours."""
    def code(_: Column, i: Column) -> Column:
        window = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.coalesce(F.pmod(window, room) * n + i, F.lit(0).cast("long"))

    return F.when(n > 2, F.sort_array(F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0)).cast("int")), code)))


def _repeated_words(words: Column, n: Column, codes: Column) -> Column:
    """Words covered by three-word windows that occur twice or more."""
    def same(low: Column, high: Column) -> Column:
        at, to = (F.pmod(x, n).cast("int") for x in (low, high))
        equal = high - low < n  # hardly ever true for different hashes, so the words are seldom compared
        for k in range(3):
            equal = equal & (F.get(words, at + k) == F.get(words, to + k))
        return F.coalesce(equal, F.lit(False))

    found = F.filter(codes, lambda c, i: same(F.get(codes, i - 1), c) | same(c, F.get(codes, i + 1)))
    starts = F.sort_array(F.transform(found, lambda c: F.pmod(c, n)))
    zero = F.lit(0).cast("long")
    seen = F.struct(zero.alias("words"), zero.alias("to"))
    covered = F.aggregate(starts, seen, lambda s, at: F.struct((s["words"] + at + 3 - F.greatest(s["to"], at)).alias("words"), (at + 3).alias("to")), lambda s: s["words"])
    return F.coalesce(covered, zero)


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with every measure, ``failed`` (names of the rules it breaks), ``base_failed`` and ``kept``."""
    text = F.coalesce("text", F.lit(""))
    spaces = " \t\n\x0b\f\r"
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, spaces, "")) > 0)
    long = lambda c: c.cast("long")
    words, n = F.col("words"), F.col("n_words")
    measured = (
        docs.withColumns({"words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "lines": lines})
        .withColumns({
            "n_words": long(F.size("words")), "word_chars": long(F.length(F.translate(text, spaces, ""))),
            "n_symbols": long(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))),
            "n_lines": long(F.size("lines")), "n_dup_lines": long(F.size("lines") - F.size(F.array_distinct("lines"))),
            "n_stop_words": long(F.size(F.filter("words", lambda w: w.isin(STOP_WORDS + [x.capitalize() for x in STOP_WORDS])))),
        })
        .withColumn("room", F.floor(F.lit(2.0**62) / F.greatest(n, F.lit(1))))
        .withColumn("codes", _codes(words, n, F.col("room")))
        .withColumn("n_repeat_words", _repeated_words(words, n, F.col("codes"))).drop("words", "lines", "room", "codes")
        .withColumns({
            "repeat_share": _share("n_repeat_words", "n_words"), "mean_word_chars": _share("word_chars", "n_words"), "symbols_per_word": _share("n_symbols", "n_words"),
            "stop_word_share": _share("n_stop_words", "n_words"), "dup_line_share": _share("n_dup_lines", "n_lines"),
        })
    )
    broken = {f"{name} {side}": (F.col(name) < bound if side == "min" else F.col(name) > bound) for name, side, bound in THRESHOLDS}
    failed = F.array_compact(F.array(*(F.when(fails, F.lit(rule)) for rule, fails in broken.items())))
    return (measured.withColumn("failed", failed)
            .withColumn("base_failed", F.arrays_overlap("failed", F.array(*map(F.lit, BASE_RULES))))
            .withColumn("kept", F.size("failed") == 0))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its measures, the rules that it breaks, and whether it is kept."""
    return with_quality(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).drop("text")
