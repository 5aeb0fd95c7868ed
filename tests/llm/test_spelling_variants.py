"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from skywarden.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts: dict[str, int], dominance: int = 5) -> dict:
    near = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= dominance * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [512, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sv, "BLOCK", block)  # small blocks: keys that span several of them
    draw = random.Random(block)
    # Few letters, so that many words are one edit apart, from one letter up; one word is very long.
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))) for _ in range(400)} | {"x" * 5000, "x" * 4999}
    counts = {word: draw.choice([1, 2, 5, 10, 50, 250, 1250]) for word in words}
    got = {r.word: tuple(r)[1:] for r in sv.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == grouped(counts)


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(sv, "PIECE", 4)  # texts longer than a piece are cut between words
    texts = [None, "", " 12 ", "Été été ÉTÉ", "abc-DEF abc", "straße×x", "ß" * 20 + " ñandú"] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")  # `n` clashes with a count
    want = Counter(w for w in ["Été", "été", "ÉtÉ", "abc", "def", "abc", "straße×x", "ß" * 20, "ñandú"] for _ in range(2))
    assert {r.word: r.n for r in sv.count_words(docs, "text").collect()} == want
    assert {r.word for r in sv.spelling_variants(docs, 5, 2).collect()} == {w for w in want if len(w) >= 5}
    assert sv.spelling_variants(docs.limit(0)).count() == 0
