"""Licence notices against longest common word sequences, on made-up texts around real licence texts."""

import random

from shelfwise.llm.license_texts import TEMPLATES
from shelfwise.llm.licenses import COVERAGE, license_notices, words_of


def common_words(a, b):
    """Length of the longest common subsequence, the plain way."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_whole_licences_are_told_apart_as_by_longest_common_sequences(spark):
    pick = random.Random(11)
    filler = lambda n: [f"filler{pick.randrange(10**6)}" for _ in range(n)]
    texts = []
    for _, template in TEMPLATES[:14]:
        for changed in (0, 3):  # made up for the test: licences with a few words altered, added and left out
            words = template.split()
            for i in sorted(pick.sample(range(10, len(words) - 1), changed), reverse=True):
                words[i : i + 1] = filler(pick.randrange(3))
            texts.append(" ".join(filler(30) + words + filler(30)))
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in sorted(found)] == list(range(len(texts)))
    for notice in found:
        words, scores = words_of(texts[notice["doc_id"]]), {}
        for name, template in TEMPLATES:
            wanted = words_of(template)
            common = common_words(words, wanted)
            if common >= COVERAGE * len(wanted):
                scores[name] = max(scores.get(name, (0, 0)), (2 * common - len(wanted), common / len(wanted)))
        assert scores[notice["license"]][0] == max(scores.values())[0]
        assert COVERAGE <= notice["coverage"] <= scores[notice["license"]][1] + 1e-9
        if notice["doc_id"] % 2 == 0:
            assert notice["license"] == TEMPLATES[notice["doc_id"] // 2][0] and notice["coverage"] == 1


def test_a_named_holder_does_not_turn_three_conditions_into_two(spark):
    text = dict(TEMPLATES[:14])["BSD-3-Clause"].replace("the copyright holder nor", "Example Works nor")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [(r["doc_id"], r["license"]) for r in license_notices(docs).collect()] == [(1, "BSD-3-Clause")]
