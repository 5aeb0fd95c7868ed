"""Main text of web pages, found with a template deduced from each host's pages."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import materialize
from .tables import corpus_table
from .url_model import url_host

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*)(?P<more>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that don't interrupt a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
# Elements that are surroundings of an article, unless they hold it.
ASIDE = frozenset("head nav aside footer form button select menu dialog".split()) | RAW
# Elements that an element of the same kind ends.
ITEMS = frozenset("p li dt dd tr td th option".split())
# Words in class, id or role that mark surroundings of an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted recommended related replies respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe toolbar widget".split())


# Of these, words that a section of an article may have in its name too. There they count only if the section is links.
UNSURE = frozenset("alert banner notice notices recommended related replies respond search share sharing skip social".split())

LEAST_PAGES = 6  # different pages that a text has to repeat on before it can be template


class Element:
    """An element of a page. ``path`` stands for the names of all block elements around and including it."""

    __slots__ = ("parent", "tag", "path", "aside", "holds", "chars", "linked", "lines", "hidden")

    def __init__(self, parent: int, tag: str, path: int):
        self.parent, self.tag, self.path = parent, tag, path
        self.aside = 0  # 1: surroundings of an article; 2: only if its text is mostly links
        self.holds = self.hidden = False  # holds an article; is left out
        self.chars = self.linked = self.lines = 0  # unlinked and linked text, and lines of text, inside it


def _named(more: str) -> tuple[str, int]:
    """The names in a start tag, and whether they mark surroundings (see ``Element.aside``)."""
    names = " ".join(filter(None, (part for match in NAMED.findall(more) for part in match)))
    sure = unsure = False
    for name in names.split():
        words = {word.lower() for word in NAME_WORD.findall(name)} & SURROUNDINGS
        sure |= bool(words - UNSURE) or name.lower() in words
        unsure |= bool(words)
    return names, 1 if sure else 2 if unsure else 0


def _parse(page: str) -> tuple[list[Element], list[tuple[int, list[tuple[str, bool, int]]]]]:
    """Elements of a page, parents first, and its lines: an element, and the pieces of text with theirs.

    An end tag closes everything opened since its start tag; one without a start
    tag is ignored, and so are missing end tags. The time taken grows with the
    length of the page, however deep it nests.
    """
    elements, stack, opened = [Element(-1, "", 0)], [0], Counter()
    lines, parts, at = [], [], 0

    def close(tag: str) -> None:
        while True:
            last = elements[stack.pop()].tag
            opened[last] -= 1
            if last == tag:
                return

    def flush() -> None:
        nonlocal parts
        if parts:
            lines.append((stack[-1], parts))
            parts = []

    while at < len(page):
        found = MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            parts.append((page[at:end], opened["a"] > 0, stack[-1]))
        if not found:
            break
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if found["end"]:
            if opened[tag]:
                close(tag)
            continue
        if tag in VOID or found["more"].endswith("/") and tag not in RAW:
            continue
        if tag in RAW:
            shut = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = shut.end() if shut else len(page)
            continue
        if tag in ITEMS and any(elements[i].tag == tag for i in stack[-3:]):
            close(tag)
        names, aside = _named(found["more"])
        around = elements[stack[-1]]
        own = Element(stack[-1], tag, around.path if tag in INLINE else xxhash.xxh64_intdigest(f"{tag}.{names}", around.path))
        if tag in ASIDE or tag == "header" and not (opened["article"] or opened["main"]):
            own.aside = 1
        elif tag not in ("html", "body", "article", "main"):
            own.aside = aside
        own.holds = tag in ("article", "main") and not aside
        stack.append(len(elements))
        opened[tag] += 1
        elements.append(own)
    flush()
    return elements, lines


class Block(NamedTuple):
    """A line of text, the element it is in, and how much of it is links."""

    element: int
    text: str
    linked: int


def page_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Elements of a page, and its text blocks in order without surroundings that their markup names.

    A page header is left out, the header of an article is not. Surroundings
    stay if they hold an article or main element that isn't named as
    surroundings itself, or more than half of the page's unlinked text.
    """
    elements, lines = _parse(page)
    for _, parts in lines:
        for text, link, i in parts:
            size = len("".join(text.split()))
            elements[i].linked += size * link
            elements[i].chars += size * (not link)
    for own in reversed(elements[1:]):
        around = elements[own.parent]
        around.chars += own.chars
        around.linked += own.linked
        around.holds |= own.holds
    for own in elements[1:]:
        aside = own.aside == 1 or own.aside == 2 and own.linked > own.chars
        left_out = aside and not own.holds and 2 * own.chars <= elements[0].chars
        own.hidden = elements[own.parent].hidden or left_out
    blocks = []
    for i, parts in lines:
        kept = [(text, link) for text, link, inner in parts if not elements[inner].hidden]
        text = " ".join(html.unescape("".join(text for text, _ in kept)).split())
        if text:
            blocks.append(Block(i, text, sum(len(text) for text, link in kept if link)))
    return elements, blocks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_token(text: str) -> int:
    return _signed(xxhash.xxh64_intdigest(text, 1))


def page_tokens(page: str) -> list[tuple[int, int, int, int]]:
    """``token, depth, n, chars`` of a page: its elements around text, and its texts (``depth`` -1).

    ``n`` counts the text blocks in an element, or how often a text stands
    there, and ``chars`` the unlinked text. The page itself is token 0.
    """
    elements, blocks = page_blocks(page)
    for own in elements:
        own.chars = own.lines = 0
    texts = Counter()
    for i, text, linked in blocks:
        elements[i].chars += max(0, len(text) - linked)
        elements[i].lines += 1
        texts[text_token(text)] += 1
    for own in reversed(elements[1:]):
        elements[own.parent].chars += own.chars
        elements[own.parent].lines += own.lines
    found, depths = {0: [0, elements[0].lines, elements[0].chars]}, [0]
    for own in elements[1:]:
        depths.append(depths[own.parent] + 1)
        if own.lines and own.tag not in ITEMS and own.tag not in INLINE:
            token = found.setdefault(_signed(own.path), [depths[-1], 0, 0])
            token[1] += own.lines
            token[2] += own.chars
    return [(token, *rest) for token, rest in found.items()] + [(token, -1, n, 0) for token, n in texts.items()]


def deduce_template(tokens: list[dict]) -> dict:
    """The template of a host: ``main``, the element that holds its articles, and its own ``texts``.

    ``tokens`` are those on at least half of the host's pages. Those with one
    occurrence vector form a class: they stand together, equally often, on the
    same pages. A class is valid as a part of the template if the page itself
    or an element belongs to it; its texts then come with that part, whatever
    the article says, and are template. What remains is in slots. From the
    page inwards, elements nest as long as one keeps nine tenths of the
    unlinked text; the last one's slots make up the article.
    """
    classes = defaultdict(list)
    for token in tokens:
        classes[token["once"], token["pages"]].append(token)
    texts = [token["token"] for members in classes.values() if any(m["depth"] >= 0 for m in members)
             for token in members if token["depth"] < 0 and token["different"] >= LEAST_PAGES]
    mass = max((token["chars"] for token in tokens if token["depth"] == 0), default=0)
    around = [token for token in tokens if token["depth"] > 0 and token["chars"] >= 0.9 * mass]
    return {"main": max(around, key=lambda t: (t["depth"], t["token"]))["token"] if around and mass else None, "texts": texts}


def article_text(page: str, main: int | None = None, template: Iterable[int] = ()) -> str:
    """Blocks of ``page`` inside the element ``main``, or of all elements if it isn't there.

    Texts of the ``template`` are left out, unless they make up most of the
    page: near copies of one article share its text, too.
    """
    elements, blocks = page_blocks(page)
    inside = [main is None]
    for own in elements[1:]:
        inside.append(inside[own.parent] or _signed(own.path) == main)
    own = [text for i, text, _ in blocks if inside[i]] or [text for _, text, _ in blocks]
    template = set(template)
    slots = [text for text in own if text_token(text) not in template] if template else own
    return "\n".join(slots if 2 * sum(map(len, slots)) >= sum(map(len, own)) else own)


def fit_templates(pages: DataFrame) -> DataFrame:
    """``host, main, texts``: the template of every host, from all of its pages.

    ``pages`` has ``host`` and ``html``. A token's occurrence vector is kept as
    an exclusive-or of hashes of page and count, which adds up in every task;
    so a host with many pages is no larger than others after the first
    aggregation. ``once`` is the vector of the pages alone. Different pages are
    told by a bit each of 64, enough to see that a text stands on several. Only
    tokens on half of a host's pages are gathered, at most twice as many as a
    page has.
    """
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                rows = [(host, page, *token) for host, page, text in zip(*(part[c].to_pylist() for c in ("host", "page", "html")))
                        for token in page_tokens(text or "")]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 ["host", "page", "token", "depth", "n", "chars"])

    # An element counts as standing once on a page, a text as often as it does.
    times = F.when(F.col("depth") < 0, F.col("n")).otherwise(1)
    counted = (pages.select("host", F.xxhash64("html").alias("page"), "html")
               .mapInArrow(tokens, "host string, page long, token long, depth int, n long, chars long")
               .groupBy("host", "token", (F.col("depth") < 0).alias("is_text"))
               .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", times)).alias("once"), F.min("depth").alias("depth"),
                    F.sum("chars").alias("chars"), F.bit_count(F.bit_or(F.expr("shiftleft(1L, cast(page & 63 as int))"))).alias("different")))
    counted = materialize(pages.sparkSession, counted, "tokens")
    sizes = counted.where("depth = 0").select("host", F.col("pages").alias("size"))
    shared = counted.join(sizes, "host").where(F.col("pages") * 2 >= F.col("size"))

    @F.udf("main long, texts array<long>")
    def template(found):
        return deduce_template([row.asDict() for row in found])

    gathered = shared.groupBy("host").agg(F.collect_list(F.struct("token", "depth", "pages", "once", "chars", "different")).alias("found"))
    return materialize(pages.sparkSession, gathered.select("host", template("found").alias("t")).select("host", "t.*"), "templates")


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of each page in ``text``.

    White space within a block becomes one space; blocks are joined by one
    newline in page order. NULL and empty pages, and pages without text, give
    an empty text. Pages whose URL is NULL or has no host share one template. A
    page without the element that its host's template names keeps all text
    outside of marked surroundings. A column already called ``text`` is replaced.
    """
    @F.arrow_udf(StringType())
    def text_of(htmls: pa.Array, mains: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([article_text(page.as_py() or "", main.as_py(), known.as_py() or ())
                         for page, main, known in zip(htmls, mains, texts)], pa.string())

    hosted = pages.withColumn("_host", url_host(F.col("url")))
    templates = fit_templates(hosted.select(F.col("_host").alias("host"), "html"))
    templates = templates.select(F.col("host").alias("_host"), F.col("main").alias("_main"), F.col("texts").alias("_texts"))
    return (hosted.join(templates, "_host", "left").withColumn("text", text_of("html", "_main", "_texts"))
            .drop("_host", "_main", "_texts"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = extract_articles(corpus_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
