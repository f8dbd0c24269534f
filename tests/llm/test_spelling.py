"""Spelling variants against a comparison of all pairs."""

import random

import pytest
from llm.rows import ODD, documents

from tradelens.llm.spelling import count_words, nearest_words, roots, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def crowded_words(number):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 7))) for _ in range(number)}
    return {w: rng.randrange(1, 30) for w in sorted(words)} | {"x" * 3000: 9, "x" * 2999: 2, "日本語": 4, "日本": 1}


@pytest.mark.parametrize("block", [400_000, 40])
def test_neighbours_match_all_pairs(spark, block):
    words = crowded_words(500)
    got = {tuple(r) for r in nearest_words(spark.createDataFrame([*words.items()], "word string, n long"), block).collect()}
    want = set()
    for word in words:
        near = [other for other in words if one_edit(word, other)]
        if near:
            best = min(near, key=lambda x: (-words[x], x))
            want.add((word, len(near), best, words[best]))
    assert got == want


def test_counts_whole_runs_of_letters(spark):
    texts = [*ODD, "Straße STRASSE straße", "straße+strasse_Strasse", "ŋstraße×"]
    got = {r.word: r.n for r in count_words(documents(spark, texts), 6, 1).collect()}
    assert {w: got[w] for w in ("straße", "strasse", "straße×", "a" * 200_000)} == {
        "straße": 3, "strasse": 3, "straße×": 1, "a" * 200_000: 1}


def test_roots_follow_long_ways(spark):
    ways = [(f"w{i}", f"w{i + 1}") for i in range(11)] + [("other", "w5")]
    got = dict(map(tuple, roots(spark.createDataFrame(ways, "word string, form string")).collect()))
    assert got == {word: "w11" for word, _ in ways}


def test_no_words_give_no_rows(spark):
    assert spelling_variants(documents(spark, [])).isEmpty()
    assert spelling_variants(documents(spark, [None, "", "1 2 3"])).isEmpty()
