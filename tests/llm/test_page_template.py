"""Templates of web pages: what repeats goes, what an article says stays. All pages are made up."""

from __future__ import annotations

import time

import pytest

from skywarden.llm import page_template as pt


def extracted(spark, bodies, host="a.example"):
    pages = [(i, f"http://{host}/{i}", body, i) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, main int")  # `main` clashes
    return [r.text for r in sorted(pt.extract_articles(frame).collect())]


def test_texts_of_the_template_go_and_sections_stay(spark):
    page = ("<body><div><h1>Title {0}</h1><p>First part of article {0}, with its own words.</p><p>Subscribe to our offers now</p>"
            "<section class='related-work'><p>Earlier work on {0} by others</p></section>{1}</div>")
    # An offer that only some pages have stands in an element of its own.
    offer = "<blockquote class='x'>Only today</blockquote>"
    got = extracted(spark, [page.format(i, offer if i % 3 else "") for i in range(12)])
    assert got == [f"Title {i}\nFirst part of article {i}, with its own words.\nEarlier work on {i} by others" for i in range(12)]


def test_common_passages_and_copies_stay(spark):
    own = [f"<body><p>Text number {i} says this</p>" + "<p>A common line</p>" * (i % 2) + "<p>Last</p>" * (i % 3) for i in range(12)]
    assert extracted(spark, own)[1] == "Text number 1 says this\nA common line\nLast"
    same = "<body><article><h1>One</h1><p>The same text on most pages</p></article>"
    assert set(extracted(spark, [same] * 20 + own[:3], "b.example")[:20]) == {"One\nThe same text on most pages"}
    near = [f"<body><h1>Copy</h1><p>A long text that all of the near copies share</p><p>{i}</p>" for i in range(10)]
    assert extracted(spark, near, "c.example")[4] == "Copy\nA long text that all of the near copies share\n4"


@pytest.mark.parametrize("page", ["<div>" * 10000 + "deep", "<b>" * 10000 + "deep", "<p><a>x</a>" * 10000, "<div><p>x</div>" * 10000, "<" * 50000, "</div>" * 10000])
def test_time_grows_with_the_length_only(page):
    began = time.process_time()
    pt.page_tokens(page)
    pt.article_text(page)
    assert time.process_time() - began < 1
