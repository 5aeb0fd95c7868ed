"""Groups of spelling variants: words one edit apart, each led to the form most texts use.

Two words are one edit apart if their common prefix and common suffix together
reach the longer word's length minus one. Words are laid out as padded matrices
of code points, and blocks of them are compared densely. Only words that share
a key are compared: with ``T`` the longer length minus one, a single edit leaves
two thirds of ``T`` intact at the start, or at the end, or over a third at both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

LETTER = "A-Za-zÀ-ÿ"
BLOCK = 512  # words in a block at most
CELLS = 1 << 22  # code points compared at once, for blocks of very long words fewer words are taken
COUNTED = 1 << 18  # distinct words counted in a task before they are passed on
PIECE = 1 << 20  # characters of a text read at once
SPREAD = 8  # parts that the blocks of one key are dealt to
OUT = ("side int, longest int, key string, words array<string>, counts array<long>, "
       "a string, n_a long, b string, n_b long")


def count_words(texts: DataFrame, column: str, shortest: int = 1) -> DataFrame:
    """``word, n``: occurrences of every run of letters of at least ``shortest`` code points.

    Letters are A-Z, which become lower case, a-z, and U+00C0 to U+00FF, which
    stay. NULL and empty texts hold no words. Words are counted within each
    task before the shuffle, so a very frequent word weighs no more than others.
    """
    run, gap = re.compile(f"[{LETTER}]{{{max(1, shortest)},}}"), re.compile(f"[^{LETTER}]")

    def pieces(text: str) -> Iterator[list[str]]:
        at = 0
        while at < len(text):
            cut = gap.search(text, at + PIECE)
            end = cut.start() if cut else len(text)
            yield run.findall(text, at, end)
            at = end

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch[0]:
                for words in pieces((text.as_py() or "").encode().lower().decode()):  # bytes: A-Z only
                    counts.update(words)
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return texts.select(column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ends(longest: int) -> tuple[int, int]:
    """Code points that one side keeps, and those that both sides keep otherwise."""
    kept = longest - 1
    long = -(-2 * kept // 3)
    return long, kept - long + 1


class Block:
    """Words with their code points in two padded matrices, read from the start and from the end."""

    def __init__(self, words: list[str], longest: int):
        self.longest, self.lengths = longest, np.array([len(w) for w in words])
        self.forward, self.backward = (np.array(w, f"<U{longest}").view(np.uint32).reshape(len(words), longest)
                                       for w in (words, [w[::-1] for w in words]))

    def near(self, side: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which of the words ``i`` are one edit from their counterparts in ``j``.

        A pair counts only under the longer word's length and the first key it
        shares: the start (``side`` 0), the end (1) or both ends (2).
        """
        prefix = (self.forward[i] != self.forward[j]).argmax(1)
        suffix = (self.backward[i] != self.backward[j]).argmax(1)
        long, _ = _ends(self.longest)
        first = (prefix >= long, (suffix >= long) & (prefix < long), (suffix < long) & (prefix < long))[side]
        return first & (prefix + suffix >= self.longest - 1) & (np.maximum(self.lengths[i], self.lengths[j]) == self.longest)

    def pairs(self, side: int, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int]]:
        """Near pairs of each word with those from ``begin`` to ``end``, compared tile by tile."""
        sizes = end - begin
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), max(1, CELLS // self.longest)), "right")
        cuts = np.unique([*cuts, len(sizes)])
        for low, high in zip(cuts[:-1], cuts[1:]):
            own = sizes[low:high]
            i = np.repeat(np.arange(low, high), own)
            j = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(begin[low:high], own)
            found = self.near(side, i, j)
            yield from zip(i[found].tolist(), j[found].tolist())


def _keyed(words: DataFrame) -> DataFrame:
    """Each word under the keys it may share with a word of its length, one more or one fewer."""
    kept = F.col("longest") - 1
    long = F.ceil(2 * kept / 3).cast("int")
    entries = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest"))
    entries = entries.select("*", long.alias("_long"), (kept - long + 1).alias("_both"))
    keys = [F.expr("left(word, _long)"), F.expr("right(word, _long)"), F.expr("left(word, _both) || right(word, _both)")]
    return entries.select("word", "n", "longest", F.posexplode(F.array(*keys)).alias("side", "key"))


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every pair of ``words`` (``word, n``, distinct) that is one edit apart, once.

    Keyed words are sorted over all tasks, so the words of a frequent key lie
    in several. Every task cuts them into blocks and compares each block with
    itself. Only blocks whose key may go on elsewhere are joined with the other
    blocks of that key.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n, longest, side, key = (column.to_pylist() for column in batch.columns)
            alike = list(zip(side, longest, key))
            rows, at = [], 0
            while at < len(word):  # all keys of one side and length at once
                end, blocks = at, []
                most = max(1, min(BLOCK, CELLS // max(1, longest[at])))
                while end < len(word) and alike[end][:2] == alike[at][:2] and end - at < max(most, CELLS // longest[at]):
                    begin = end
                    while end < len(word) and end - begin < most and alike[end] == alike[begin]:
                        end += 1
                    blocks.append((begin, end))
                    if begin == 0 or end == len(word) or alike[begin - 1] == alike[begin] or alike[end] == alike[begin]:
                        rows.append((*alike[begin], word[begin:end], n[begin:end], *(None,) * 4))
                ends = np.concatenate([np.full(end - begin, end - at) for begin, end in blocks])
                for i, j in Block(word[at:end], longest[at]).pairs(side[at], np.arange(1, end - at + 1), ends):
                    rows.append((*(None,) * 5, word[at + i], n[at + i], word[at + j], n[at + j]))
                at = end
            yield _batch(rows, within_schema)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side, longest, words, counts, others, other_counts in zip(*(column.to_pylist() for column in batch.columns)):
                word, n = words + others, counts + other_counts
                begin = np.full(len(word), len(words))
                end = np.where(np.arange(len(word)) < len(words), len(word), len(words))
                yield _batch([(word[i], n[i], word[j], n[j]) for i, j in Block(word, longest).pairs(side, begin, end)], pair_schema)

    text, number = pa.string(), pa.int64()
    pair_schema = pa.schema([("a", text), ("n_a", number), ("b", text), ("n_b", number)])
    within_schema = pa.schema([("side", pa.int32()), ("longest", pa.int32()), ("key", text), ("words", pa.list_(text)),
                               ("counts", pa.list_(number)), *pair_schema])
    order = ["side", "longest", "key", "word"]
    entries = _keyed(words).repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(words.sparkSession, entries.select("word", "n", "longest", "side", "key").mapInArrow(within, OUT), "near-words")
    blocks = found.where("words is not null").select("side", "longest", "key", "words", "counts", F.col("words")[0].alias("first"))
    left = blocks.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(SPREAD)))
    right = (blocks.select("side", "longest", "key", F.col("words").alias("others"), F.col("counts").alias("other_counts"),
                           F.col("first").alias("later"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<long>"))))
    joined = left.join(right, ["side", "longest", "key", "part"]).where("first < later")
    apart = joined.select("side", "longest", "words", "counts", "others", "other_counts").mapInArrow(
        between, "a string, n_a long, b string, n_b long")
    return found.where("a is not null").select("a", "n_a", "b", "n_b").unionByName(apart)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(list(column), field.type) for column, field in zip(columns, schema)], schema=schema)


def _followed(links: DataFrame) -> DataFrame:
    """``word, root`` for ``links`` (``word, form``) without cycles: the end of each word's chain.

    Every round doubles the steps that a pointer spans. Each form is several
    times as frequent as its word, so a few rounds do.
    """
    spark = links.sparkSession
    roots = materialize(spark, links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        after = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        roots = materialize(spark, roots.join(after, roots["root"] == after["_at"], "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def group_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, distinct).

    ``form`` is the most frequent word one edit away (on a tie the first in
    code-point order), if it is at least ``dominance`` (over 1) times as
    frequent; else NULL. ``root`` is where following forms ends, the word itself
    if it has none. ``n_near`` counts the words one edit away.
    """
    spark = words.sparkSession
    words = materialize(spark, words.select("word", "n"), "words")
    near = near_words(words)
    near = near.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")).union(
        near.select("b", "a", "n_a"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("_best"))
    leads = -F.col("_best.col1") >= dominance * F.col("n")
    grouped = materialize(spark, words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("_best.other")).alias("form"), F.when(leads, -F.col("_best.col1")).alias("form_n")), "forms")
    roots = _followed(grouped.where("form is not null").select("word", "form"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """Variant groups of the words in ``docs`` (``text``) of some length and frequency.

    Other columns are not read. An empty table, and texts that are NULL or hold
    no such word, give no rows; repeated rows count again.
    """
    return group_variants(count_words(docs, "text", shortest).where(F.col("n") >= fewest))
