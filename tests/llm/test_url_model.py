"""URL scores against a plain model of the same kind, on addresses made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from skywarden.llm import url_model as um


def plain_scores(taught, asked, grams):
    counts = Counter()
    for address, accepted in taught:
        marked = um.START * um.ORDER + address + um.END
        for i in range(um.ORDER, len(marked)):
            counts.update((marked[i - size:i + 1], accepted) for size in range(um.ORDER + 1))
    kept = sorted({g for g, _ in counts}, key=lambda g: (-counts[g, True] - counts[g, False], len(g), g))[:grams]
    context = Counter()
    for gram in kept:
        for side in (True, False):
            context[gram[:-1], side] += counts[gram, side]

    def chance(gram, side):
        if not gram:
            return 1 / 256
        own = counts[gram, side] if gram in kept_set else 0
        return (own + um.PULL * chance(gram[1:], side)) / (context[gram[:-1], side] + um.PULL)
    kept_set = set(kept)
    out = []
    for address in asked:
        marked = um.START * um.ORDER + address + um.END
        out.append(sum(math.log(chance(marked[i - um.ORDER:i + 1], True) / chance(marked[i - um.ORDER:i + 1], False))
                       for i in range(um.ORDER, len(marked))) / (len(address) + 1))
    return out


@pytest.mark.parametrize("grams, piece", [(1 << 16, 1000), (60, 7)])
def test_scores_equal_a_plain_model(spark, monkeypatch, grams, piece):
    monkeypatch.setattr(um, "PIECE", piece)
    draw = random.Random(grams)
    taught = [("".join(draw.choices(letters, k=draw.randint(0, 20))), ok) for letters, ok in (("abcé/", True), ("bcd/😀", False)) for _ in range(60)]
    asked = ["", "a", "zzz", "abc/abc/é", "dd/😀😀dd", "new/" * 30]
    model = um.fit_url_model(spark.createDataFrame(taught, "address string, accepted boolean"), grams)
    got = um.score_urls(spark.createDataFrame(list(enumerate(asked)), "id long, address string"), model).orderBy("id").collect()
    assert [r.score for r in got] == pytest.approx(plain_scores(taught, asked, grams))


def test_very_long_and_odd_urls(spark):
    urls = ["http://a.org/" + "x/é" * 40000, "http://b.net/" + "y" * 100000, None, "", "http://c.com/de/1", "http://d.org/a\nb"]
    pages = spark.createDataFrame([(i, u, "kept", 0.5) for i, u in enumerate(urls)] * 2, "page_id long, url string, verdict string, id double")
    got = {r.page_id: (r.rule, r.verdict) for r in um.judge_urls(pages).collect()}
    assert got[0] == got[5] == ("org/", "allow") and got[4] == ("com/de/", "block") and got[1][0] is None
    assert um.judge_urls(pages.limit(0)).count() == 0
