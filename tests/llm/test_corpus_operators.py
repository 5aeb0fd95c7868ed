"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skywarden.llm import (language_mixture, language_model, mixing, near_duplicates, neighbour_quality, page_template,
                           phrase_index, quality_rules, sharding, url_model)
from skywarden.llm.components import component_roots
from skywarden.llm.words import SLICE, hashed_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _range string"
draw = random.Random(4)
WORDS = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(400)]
ODD = [None, "", " \n\t ", "one", "É É ß", "a\u00a0b c", "x" * 3000 + " y", "tie tie tie tie tie tie tie tie tie tie tie tie"]


def prose(n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


def rows_of(texts, ids=None):
    # `_range` clashes with a working column's name on purpose.
    return [(ids[i] if ids else i, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", 0, "x")
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    long = prose(60)
    copies = [long, long.upper(), long.replace(long.split()[3], "new", 1), prose(60), prose(60) + "\n" + prose(2000)]
    return [*ODD, *copies, *copies[:2], *(prose(40) for _ in range(30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(rows_of(texts) + rows_of(["repeated row"], [500]) * 3 + rows_of(["no id"], [None]), SCHEMA)
    return frame.cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_words_hash_alike_wherever_they_stand():
    texts = ["Ab cd", None, "x" * (SLICE + 5) + " ab", "", "cd\x0bAB"]
    words, bounds = hashed_words(pa.array(texts))
    assert np.diff(bounds).tolist() == [2, 0, 2, 0, 2]
    assert words[0] == words[3] == words[5] and words[1] == words[4] and len(set(words.tolist())) == 3


def test_near_duplicates_equal_all_pairs(docs, nothing):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text, 5) for r in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates.link_near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.link_near_duplicates(nothing).count() == 0


def test_near_duplicates_beside_a_text_that_shares_more_tables(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    own, words = random.Random(1), [f"w{i}" for i in range(400)]
    passage = own.choices(words, k=85)
    # The first text is nearest to all others, and like none of them.
    texts = [passage + own.choices(words, k=k) for k in [7] + [16] * 20]
    texts.append([*texts[1][:-8], "changed", *texts[1][-7:]])
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == {**{i: i for i in range(21)}, 21: 1}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in component_roots(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_phrases_equal_a_scan_of_every_text(spark, docs, texts, nothing):
    parts = texts[-1].split()
    items = [(1, " ".join(parts[5:30])), (2, "ONE"), (3, None), (4, ""), (5, " - ".join(parts[20:32])), (None, "tie tie"), (6, prose(15))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    find = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    phrases = defaultdict(set)
    for item, text in items:
        own = find(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            phrases[tuple(own[i:i + 10])].add(item)
    for row in phrase_index.find_phrases(docs, bench).collect():
        own, hit, named = find(row.text), set(), set()
        for phrase, ids in phrases.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    named |= ids
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(own), len(hit), sorted(named - {None}))
    assert phrase_index.find_phrases(nothing, bench).count() == 0
    assert phrase_index.find_phrases(docs, bench.limit(0)).where("overlap.n_hit > 0").count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a x b y c"), (2, "c x x x a b"), (3, "b a"), (4, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "B a"), (3, ""), (4, "zz a")], "query_id long, text string")
    got = {(r.doc_id, r.query_id) for r in phrase_index.proximity_matches(docs, asked, 5).collect()}
    assert got == {(1, 1), (1, 2), (2, 2), (3, 2)}


def test_shards_are_gapless_and_even(docs, nothing):
    got = sharding.assign_shards(docs, 4).collect()
    assert len(got) == docs.count()
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    size = Counter()
    for r in got:
        size[r.shard] += r["size"]
    assert max(abs(s - sum(size.values()) / 4) for s in size.values()) <= max(r["size"] for r in got)
    full = sharding.sharded_documents(docs, 4)
    assert sorted(map(str, full.drop("shard", "slot").collect())) == sorted(map(str, docs.collect()))
    assert sharding.assign_shards(nothing, 4).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    got = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own) / 2
        assert all(r.taken == r.copies * r["size"] <= 2 * r["size"] for r in own)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert mixing.mixed_documents(nothing).count() == 0


def test_language_model_sums_to_one_and_prefers_what_it_read(spark, texts, nothing):
    shape = language_model.fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = Counter(w for t in texts for w in (t or "").encode().lower().split())
    assert (shape.words, shape.tokens) == (len(words) + 1, sum(words.values()) + len(texts))
    for first in (texts[-1].split()[0], "neverseen"):
        # Every word, the end, and one word that stands for all unknown ones.
        nexts = [w.decode() for w in words] + ["", "unknownword"]
        _, chance, bounds = language_model.token_scores(pa.array([f"{first} {w}" for w in nexts]), shape)
        assert sum(10 ** chance[b + 1] for b in bounds[:-1]) == pytest.approx(1, abs=1e-6)
    scored = spark.createDataFrame([(texts[-1],), (" ".join(reversed(texts[-1].split())),), (None,)], "text string")
    read, turned, empty = [r.s for r in scored.select(language_model.language_score(F.col("text"), shape).alias("s")).collect()]
    assert read.score > turned.score and empty.n_tokens == 1
    assert language_model.fit_language_model(nothing).tokens == 0


def test_counts_equal_a_plain_count(spark, docs):
    cased = spark.createDataFrame([("One two three four five one two three four five",)], "text string")
    for row in docs.select("text").union(cased).select("text", quality_rules.text_counts("text").alias("c")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        again = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 5)}
        assert (row.c.n_words, row.c.word_chars, row.c.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_rules_find_a_planted_pattern():
    rng = np.random.default_rng(1)
    shares = {name: rng.random(2000) for name in quality_rules.SHARES}
    bad = (shares["upper_case"] > 0.8) & (shares["word_length"] < 0.5)
    rules = quality_rules.learn_rules(shares, bad)
    found = np.any([quality_rules._covered(rule, shares, 2000) for rule in rules], axis=0)
    assert (found == bad).mean() > 0.98
    assert quality_rules.learn_rules(shares, np.zeros(2000, bool)) == []


def test_classifiers_on_held_out_rows(spark, nothing):
    halves = {"aa": WORDS[:200], "bb": [w[::-1].replace("a", "z").replace("e", "w") for w in WORDS[200:]]}
    made = [(i, " ".join(draw.choices(halves[lang], k=30)), lang, int(lang == "aa")) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string, quality int")
    model = language_mixture.fit_languages(frame.where("doc_id < 120"))
    known = neighbour_quality.fit_neighbours(frame.where("doc_id < 120"), frame, dimensions=8)
    tested = frame.where("doc_id >= 120").select("lang", "quality", language_mixture.language_of(F.col("text"), model).alias("l"),
                                                 neighbour_quality.quality_score(F.col("text"), known).alias("q"))
    assert all(r.lang == r.l.lang and (r.q >= 0.5) == r.quality for r in tested.collect())
    both = made[0][1] + " " + made[1][1]
    odd = spark.createDataFrame([(both,), ("12 !",), (None,)], "text string").select(
        language_mixture.language_of(F.col("text"), model).alias("l"), neighbour_quality.quality_score(F.col("text"), known).alias("q"))
    mixed, *none = odd.collect()
    assert set(mixed.l.langs) == {"aa", "bb"} and all(r.l.lang == "und" and 0 <= r.q <= 1 for r in none)
    assert language_mixture.fit_languages(nothing).names == [] and neighbour_quality.fit_neighbours(nothing, frame) is None


def test_urls(spark):
    urls = {"https://A.Example.org/es/1": ("example.org/es/", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://example.org/en/12?x": ("example.org/en/1", "block"), "x://com/fr/": ("com/fr/", "allow"),
            "x://notcom/fr/": (None, None), "x://org": (None, None), "no scheme/org/": (None, None), None: (None, None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    got = url_model.judge_urls(pages).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        rule, verdict = list(urls.values())[row.page_id]
        assert row.rule == rule and row.verdict in ((verdict,) if verdict else ("allow", "block"))
    assert {(r.host, r.path) for r in got if r.page_id in (0, 7)} == {("a.example.org", "/es/1"), ("", "")}


def test_article_text(spark):
    # A made-up page with everything around the article that a reader skips.
    page = ('<html><head><title>t</title><script>"</p>"</script></head><body class="has-sidebar"><header>Site</header>'
            '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><div id="wrap"><article>'
            '<h1>Head &amp; %d</h1><p>First  <b>bold</b>\n text %d<p>Second &lt;%d<form><input>Mail</form></article>'
            '<div class="comments"><p>Nice!</p></div></div><aside>More</aside><footer>&copy;</footer>')
    pages = [(i, "http://a.example/x", page % (i, i, i)) for i in range(12)] + [(12, None, None), (13, "http://b/", ""), (14, "x://c", "<p>Only &eacute;")]
    got = {r.page_id: r.text for r in page_template.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head & 3\nFirst bold text 3\nSecond <3"
    assert (got[12], got[13], got[14]) == ("", "", "Only é")


@pytest.mark.parametrize("around", ['<div class="content has-sidebar">%s</div>', "<form>%s</form>"])
@pytest.mark.parametrize("article", ["<article>%s</article>", "<div>%s</div>"])
def test_surroundings_that_hold_the_article_stay(around, article):
    # A made-up page inside an element that is named like surroundings.
    page = around % ('<nav><a href="/">Home</a></nav>' + article % "<p>A text of some length" + '<div class="comments">Nice!</div>')
    assert page_template.article_text(page, None) == "A text of some length"
