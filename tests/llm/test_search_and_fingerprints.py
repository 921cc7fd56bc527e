"""Ranked search, fingerprints and dataset manifests against plain Python and SQL, odd rows included."""

import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfwise.compare import differences, duckdb_rows
from shelfwise.llm import ranked_search, spot_signatures
from shelfwise.llm.merkle import folded_root, proof_digest, record_digest, with_proofs
from shelfwise.llm.ranked_search import BEST_DOCUMENTS_SQL, BallTree, Best, Vectors, benchmark_search, best_documents
from shelfwise.llm.spot_signatures import ANCHORS, CHAIN, COMMON_WORDS, GAP, likeness, with_fingerprints

WORDS = ["the", "of", "und", "de", "la", "Haus", "été", "maison", "tree", "42", "river", "stone", "blue", "quick", "naïve"]


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Random words, copies, odd characters, and null, empty and long texts, all made up for the test."""
    pick = random.Random(seed)
    texts = ["".join(w + pick.choice([" ", " ", " ", ", ", "\n", "! "]) for w in pick.choices(WORDS, k=pick.randrange(1, 60))) for _ in range(n)]
    return texts + texts[:5] + [None, "", " \n", "$%&", "the", "THE", "x" * 5000, " ".join(pick.choices(WORDS, k=20_000))]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- search ----------------------------------------------------------------------------
def test_search_equals_sql_on_a_whole_table(spark, tiny):
    cols, rows = duckdb_rows(BEST_DOCUMENTS_SQL, tiny)
    assert rows and not differences(benchmark_search(spark, tiny), rows, cols, ordered=False)


def test_search_of_odd_rows(spark, monkeypatch):
    """Many small trees, blocks of few queries, null ids, repeated queries, and clashing columns."""
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 300)
    docs = [(i, x, "x", 1) for i, x in enumerate(made_up_texts(400, 1))]
    items = [(i, x, 2) for i, x in enumerate(["the blue river stone", "Maison ÉTÉ maison", "unheard", "", None, "42 42 the", "quick naïve tree Haus"] * 2)] + [(0, "the blue river stone", 3), (None, "stone", 4)]
    con = duckdb.connect()
    con.register("documents", pa.table({"doc_id": [r[0] for r in docs], "text": [r[1] for r in docs]}))
    con.register("benchmark", pa.table({"item_id": [r[0] for r in items], "text": [r[1] for r in items]}))
    want = sorted(map(str, con.sql(BEST_DOCUMENTS_SQL).fetchall()))
    queries = spark.createDataFrame(items, "item_id long, text string, score int")
    frame = spark.createDataFrame(docs, "doc_id long, text string, item string, rank int")
    assert sorted(str(tuple(r)) for r in best_documents(frame, queries).collect()) == want
    assert best_documents(frame.limit(0), queries).count() == 0
    assert best_documents(frame, queries.limit(0)).count() == 0
    without_id = spark.createDataFrame([(None, "stone"), (3, "stone"), (1, "stone")], "doc_id long, text string")
    assert [r["doc_id"] for r in best_documents(without_id, queries.where("item_id is null")).orderBy("rank").collect()] == [None, 1, 3]


def test_ball_tree_leaves_out_far_documents_and_loses_none():
    pick = np.random.default_rng(3)
    terms = np.sort(np.array([pick.choice(np.arange(g * 50, g * 50 + 50), 10, replace=False) for g in np.repeat(np.arange(20), 200)]), axis=1)
    values = pick.integers(1, 1_000_000, terms.shape) * 1000
    rows = Vectors(np.arange(len(terms)), np.arange(len(terms) + 1) * 10, terms.ravel(), values.ravel())
    tree = BallTree(rows, 1000)
    scored = 0
    for g in range(20):
        asked, best = np.arange(g * 50, g * 50 + 5), Best(20)
        scored += tree.search(asked, np.ones(5, np.int64), best)
        scores = np.where(np.isin(terms, asked), values, 0).sum(1)
        want = np.lexsort([np.arange(len(scores)), -scores])[:20]
        assert best.ids.tolist() == want.tolist() and best.scores.tolist() == scores[want].tolist()
    assert scored < 0.5 * 20 * len(terms)


# -- fingerprints ----------------------------------------------------------------------
def spots(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    common = {x for words_ in COMMON_WORDS.values() for x in words_.split()}
    found = set()
    for i, word in enumerate(words):
        if word in common or not common & set(words[max(0, i - GAP) : i]):
            found.add((word, *[x for x in words[i + 1 :] if x not in common][:CHAIN]))
    return found


def test_fingerprints_equal_plain_sets(spark):
    texts = made_up_texts(60, 2)
    rows = [(i, x, y, 7) for i, (x, y) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    frame = with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string, code int"), a="text", b="other")
    found = {r["doc_id"]: r for r in frame.select("*", likeness("a", "b").alias("like")).collect()}
    for i, x, y, _ in rows:
        one, two, row = spots(x), spots(y), found[i]
        assert len(row["a"]["signatures"]) == len(one) and row["code"] == 7
        want = 1.0 if one == two else len(one & two) / len(one | two)
        assert row["like"] == pytest.approx(want if want >= spot_signatures.LEAST else 0.0)
        assert (row["a"]["code"] == row["b"]["code"]) == (one == two)
    assert len(ANCHORS) == len({x for words in COMMON_WORDS.values() for x in words.split()})
    assert with_fingerprints(spark.createDataFrame([], "doc_id long, text string"), a="text").count() == 0


# -- manifests ---------------------------------------------------------------------------
def plain_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = at // 16 * 16
        out.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
        at //= 16
    return out


def test_manifest_equals_plain_trees(spark):
    """Groups of 1 to 600 records, a null group beside an empty name, repeated rows, null orders and clashing columns."""
    groups = [None] * 17 + [""] * 16 + ["=a"] + ["b"] * 600 + ["é"] * 33 + ["z"] * 257 + [f"one{i}" for i in range(20)]
    rows = [(i, g, f"text {i}" if i % 9 else None, "r", i) for i, g in enumerate(groups)] + [(700, "z", "twice", "r", 0)] * 2 + [(None, "z", "x", "r", 1)]
    random.Random(5).shuffle(rows)
    frame = spark.createDataFrame(rows, "id long, kind string, text string, root string, low int").withColumn("leaf", record_digest("id", "kind", "text"))
    found = with_proofs(frame, "leaf", "kind", "id").select("*", folded_root("leaf").alias("folded"), folded_root(record_digest("id", "kind", "root")).alias("false"), proof_digest().alias("proof"))
    got = sorted(tuple(map(str, (r["id"], r["leaf"], r["subroot"], r["root"], r["proof"], r["folded"], r["low"]))) for r in found.collect())

    framed = lambda *values: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    by: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, framed(*r[:3]))):
        by.setdefault(r[1], []).append(r)
    kinds = sorted(by, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: plain_tree([framed(*r[:3]) for r in by[k]]) for k in kinds}
    top = plain_tree([trees[k][-1][0] for k in kinds])
    want = []
    for j, k in enumerate(kinds):
        for i, r in enumerate(by[k]):
            siblings = plain_siblings(trees[k], i) + plain_siblings(top, j)
            want.append(tuple(map(str, (r[0], trees[k][0][i], trees[k][-1][0], top[-1][0], digest("".join(a + b for a, b in siblings)), top[-1][0], r[4]))))
    alike = lambda found: sorted(x for x in found if x[0] != "700")  # equal records may take each other's place
    assert alike(got) == alike(want) and len(got) == len(want)
    assert found.where("folded <> root").count() == 0


def test_manifest_of_few_records(spark):
    frame = spark.createDataFrame([(1, "a")], "id long, kind string").withColumn("leaf", record_digest("id", "kind"))
    row = with_proofs(frame, "leaf", "kind", "id").first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:11:a") and row["siblings"] == []
    assert with_proofs(frame.limit(0), "leaf", "kind", "id").count() == 0
