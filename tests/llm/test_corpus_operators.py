"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import near_duplicates, segmentations, simple8b
from shelfwise.llm.languages import fit_languages, with_language
from shelfwise.llm.lattice import load_vocabulary
from shelfwise.llm.licenses import license_notices
from shelfwise.llm.likelihood import marginals, score_documents
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.quality_rules import with_quality
from shelfwise.llm.repeated_windows import remove_repeated_windows
from shelfwise.llm.shared_passages import SUFFIX_WORDS, remove_shared_passages, repeated_suffixes
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.session import new_run_dir

SCHEMA = "doc_id long, text string, chunk string, starts int"


def made_up_rows() -> list[tuple]:
    """Random words with near copies, shared passages, repeated rows, and null, empty and very long texts."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["The", "the", "É", "a b"]
    text = lambda n: " ".join(pick.choices(words, k=n))
    base, passage = text(300).split(), text(70)
    texts = [text(pick.randrange(1, 200)) for _ in range(30)] + [None, "", " \n ", "one", "one", "ONE", text(20_000)]
    for k in range(12):
        near = base.copy()
        for _ in range(k):
            near[pick.randrange(300)] = f"new{k}"
        texts.append(" ".join(near))
    texts += [f"{text(40)}\n{passage} {text(30)}" for _ in range(5)]
    texts.append("w1 <|endoftext|> w2<|endoftext|>w3 <|endoftext|>\nw4")  # made up for the test: text that spells the tokenizer's special string
    return [(i, x, "x", 1) for i, x in enumerate(texts)] + [(900, texts[3], None, None), (900, texts[3], None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def split(text):
    return (text or "").encode().split()


def covered(rows, size):
    """Per row, which words lie in a window that also starts elsewhere."""
    seen = Counter(tuple(w[j : j + size]) for w in map(split, (r[1] for r in rows)) for j in range(len(w) - size + 1))
    out = []
    for w in (split(r[1]) for r in rows):
        mask = [False] * len(w)
        for j in range(len(w) - size + 1):
            if seen[tuple(w[j : j + size])] > 1:
                mask[j : j + size] = [True] * size
        out.append(mask)
    return out


def test_repeated_windows_match_a_plain_count(docs, rows):
    want = sorted((r[0], len(m), b" ".join(w for w, gone in zip(split(r[1]), m) if not gone).decode()) for r, m in zip(rows, covered(rows, 35)))
    assert sorted(tuple(r) for r in remove_repeated_windows(docs).select("doc_id", "n_words", "kept").collect()) == want


def test_shared_passages_are_found_whole_and_one_copy_stays(docs, rows):
    found = remove_shared_passages(docs).collect()
    want = sorted((r[0], sum(m)) for r, m in zip(rows, covered(rows, 50)))
    assert sorted((r["doc_id"], sum(b - a for a, b in zip(r["starts"], r["ends"]))) for r in found) == want
    assert not any(map(any, covered([(r["doc_id"], r["text"]) for r in found], 50)))
    assert {r["text"] for r in found if not r["starts"]} <= {r[1] for r in rows}


def test_sorted_suffixes_are_compared_word_for_word(spark):
    pick = random.Random(3)
    words = [[f"v{pick.randrange(10**6)}" for _ in range(60)] for _ in range(40)]
    texts = [(0, " ".join(w)) for w in words] + [(1, "\n ".join(words[5])), (1, "  ".join(["else", *words[9]]))]
    rows = spark.createDataFrame(texts, "chunk long, text string")
    found = repeated_suffixes(rows).groupBy("suffix").agg(F.sort_array(F.collect_list("chunk"))).collect()
    assert len(found) >= 2 and all(chunks == [0, 1] for _, chunks in found)
    assert repeated_suffixes(rows.where(F.size(F.split("text", " ")) < SUFFIX_WORDS)).count() == 0


def test_a_passage_is_found_though_its_sorted_neighbours_differ_before_it(spark):
    pick = random.Random(5)
    some = lambda n: [f"v{pick.randrange(10**6)}" for _ in range(n)]
    left, right = some(30), some(30)
    texts = [some(40) + (left if i in (0, 19) else some(30)) + right + some(40) for i in range(20)]
    found = remove_shared_passages(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["starts"], r["ends"]) for r in found if r["starts"]} == {0: ([40], [100]), 19: ([40], [100])}


def all_pairs_groups(rows, percent):
    """Per doc_id, what near_duplicate_groups should return, from comparing each pair."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = split((text or "").lower())
        sets[doc_id] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (i, len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_match_all_pairs(docs, rows, percent):
    got = {r["doc_id"]: tuple(r) for r in near_duplicate_groups(docs, percent).collect()}
    assert got == all_pairs_groups(rows, percent)


def test_copies_with_edits_of_their_own_are_not_compared_pair_by_pair(spark, monkeypatch):
    pick, compared, links = random.Random(11), [], near_duplicates._links
    base, texts = [f"w{i}" for i in range(150)], []
    for k in range(160):
        near = base.copy()
        for place in pick.sample(range(5, 145), k % 3 + 1):
            near[place] = f"new{k}"
        texts.append(near)
    texts += [[*x[:3], *x[9:]] for x in texts[2:40:9]] + [x[:-8] for x in texts[2:40:9]]  # linked with a text that is far from most
    rows = [(i, " ".join(x)) for i, x in enumerate(texts)]

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return links(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    got = {r["doc_id"]: tuple(r) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()}
    assert got == all_pairs_groups(rows, 80)
    assert compared[1] < len(rows)


def test_corpus_keeps_one_of_two_texts_that_are_81_percent_similar(spark):
    words = [f"w{i}" for i in range(100)]
    near = ["new" if i in (30, 60) else x for i, x in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()] == [1]


def test_quality_measures_match_plain_counts(docs, rows):
    got = {r["doc_id"]: (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) for r in with_quality(docs).collect()}
    for (doc_id, text, *_), mask in zip(rows, ([*map(lambda r: covered([r], 3)[0], rows)])):
        lines = [x for x in (text or "").split("\n") if split(x)]
        assert got[doc_id] == (len(split(text)), sum(mask), len(lines) - len(set(lines)))


def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_run_dir(spark, "tokens")
    write_token_files(docs, file, path)
    got, start, tokenizer = read_token_files(spark, path).orderBy("start").collect(), 0, Tokenizer.from_file(file)
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows)
    texts = dict((r[0], r[1]) for r in rows)
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [0, 3, 16, 60, 64])
def test_packed_integers_round_trip(bits):
    for n in (0, 1, 255, 256, 257, 3000):
        values = np.random.default_rng(n).integers(0, 2**bits - 1, n, np.uint64, endpoint=True)
        assert (simple8b.unpack(simple8b.pack(values)) == values).all()


def test_sampled_segmentations_decode_and_follow_their_probabilities(vocabulary):
    texts = ["the cat", None, "", "Élan\n\nvital  x ☃ 漢字", "hello world " * 40]
    for text, own in zip(texts, segmentations.sample_segmentations(vocabulary, texts, np.arange(5, dtype=np.uint64), 4)):
        assert len({tuple(x[0]) for x in own}) == len(own)
        assert {segmentations.decode(vocabulary, x[0]) if len(x[0]) else "" for x in own} == {text or ""}
    n, chance = 5000, {}
    pairs = segmentations.sample_segmentations(vocabulary, ["the cat"] * n, np.arange(n, dtype=np.uint64), 2)
    firsts, seconds = Counter(), defaultdict(Counter)
    for first, second in pairs:
        chance |= {tuple(first[0]): np.exp(first[1]), tuple(second[0]): np.exp(second[1])}
        firsts[tuple(first[0])] += 1
        seconds[tuple(first[0])][tuple(second[0])] += 1
    top = firsts.most_common(1)[0][0]
    after = seconds[top].most_common(1)[0][0]
    assert abs(firsts[top] / n - chance[top]) < 0.04
    assert abs(seconds[top][after] / firsts[top] - chance[after] / (1 - chance[top])) < 0.05


def test_segmentations_decode_to_their_texts(docs, rows, vocabulary):
    found = segmentations.with_segmentations(docs, vocabulary, decode=True).where("sample = 0")
    again = segmentations.with_decoded_text(segmentations.with_segmentations(docs, vocabulary), vocabulary).where("sample = 0")
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))
    assert sorted((r["doc_id"], r["text"]) for r in found.select("doc_id", "text").collect()) == sorted((r[0], r[1] or "") for r in rows)


def test_likelihood_counts_whole_corpus(docs, rows, vocabulary):
    scored = score_documents(docs.withColumn("training", F.col("doc_id") % 3 != 0), vocabulary).collect()
    counts = Counter(w for r in rows if r[0] % 3 for w in [*map(bytes.lower, split(r[1])), b" end"])
    texts, total = {r[0]: r[1] for r in rows}, sum(counts.values())
    for r in scored:
        tokens = [*((texts[r["doc_id"]] or "").encode().lower().split()), b" end"]
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert r["score"] < 0


def test_marginals_sum_every_segmentation(vocabulary, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.likelihood.RUN_BYTES", 10)
    words = ["the", "a", "segmentation", "été", "zzz", "語x", "x" * 12]
    pieces = {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.ids}

    def ways(rest: str) -> list[float]:
        """The log-probability of each segmentation of ``rest``."""
        if not rest:
            return [0.0]
        heads = [(n, pieces[head]) for n in range(1, len(rest) + 1) if (head := rest[:n].encode()) in pieces]
        if rest[0].encode() not in pieces:
            heads.append((1, sum(vocabulary.scores[vocabulary.bytes_[b]] for b in rest[0].encode())))
        return [score + tail for n, score in heads for tail in ways(rest[n:])]

    units = [(" " + w).encode() for w in words]
    found = marginals(vocabulary, vocabulary.scores, np.cumsum([0, *map(len, units)]), np.frombuffer(b"".join(units), np.uint8))
    assert found == pytest.approx([np.log(np.exp(ways(" " + w)).sum()) for w in words])


def test_languages_are_told_apart_and_strange_texts_rejected(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 4 <> 2"))
    held = with_language(docs.where("doc_id % 4 = 2"), model)
    assert held.where("lang_pred = lang").count() > 0.95 * held.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !!"), (4, "語")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in with_language(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_license_notices_survive_small_changes(spark):
    docs = spark.createDataFrame([(1, "x Released under the MIT License. Released under the MIT License."), (2, "licensed under the new Apache License, version 2.0"), (3, None), (4, "a licence to fish")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"]) for r in license_notices(docs).collect()) == [(1, "MIT"), (1, "MIT"), (2, "Apache-2.0")]


def test_license_notices_are_matched_from_their_own_first_word(spark):
    texts = ["Photo by Jane Doe. Licensed under CC BY 4.0", "See the whole text. Released under the MIT License"]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, "CC-BY-4.0", 4, 9, 1.0), (1, "MIT", 4, 9, 1.0)]


def test_every_stage_keeps_columns_of_any_name_and_odd_rows(spark, tiny, tmp_path):
    """Columns named like those that operators add come out as they went in; null and empty texts go with the first stage."""
    names = ["score", "lang_pred", "rejected", "chunk", "starts", "ends", "n_removed", "words", "kept_id", "others", "has_letter"]
    given = spark.read.parquet(f"{tiny}/documents.parquet").drop("n_chars", "source")
    docs = given.union(spark.sql("SELECT -1L, CAST(NULL AS STRING), 'en' UNION ALL SELECT -2L, '', 'en' UNION ALL SELECT -3L, ' 1 ', NULL")).select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tiny).write.parquet(str(tmp_path / name))
        found = spark.read.parquet(str(tmp_path / name))
        assert found.columns == docs.columns, name
        wrong = " or ".join(f"`{n}` is null or `{n}` <> concat('{n} ', doc_id)" for n in names)
        assert found.where(wrong).count() == 0, name
        assert stage(spark, docs.limit(0), tiny).count() == 0, name
        docs = found
        sizes.append(docs.count())
        assert docs.where("doc_id < 0").count() == 0
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert pieces.select("doc_id").distinct().count() == sizes[-1]


def test_empty_tables_give_empty_results(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    for found in (remove_repeated_windows(none), remove_shared_passages(none), near_duplicate_groups(none), with_quality(none), license_notices(none), segmentations.with_segmentations(none, vocabulary)):
        assert found.count() == 0
