"""Quality rules: a decision list learned from labelled text statistics."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .tables import corpus_table
from .words import each_text, hashed_words, word_runs

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
# Shares a rule can put a limit on: one count for each unit of another.
SHARES = {
    "repeated_words": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_case": ("n_upper", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
}


class Limit(NamedTuple):
    """``share >= value`` if ``above``, else ``share <= value``."""

    share: str
    above: bool
    value: float


def _repeated_words(words: np.ndarray, length: int = 5) -> int:
    """Words within runs of ``length`` words that occur at least twice."""
    if len(words) <= length:
        return 0
    runs = word_runs(words, length)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(runs)] += again
    edges[length:] -= again
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over each whole text: words, their characters, symbols, repeats, capitals, ! and ? marks.

    Words repeat only if they are written alike, capitals included.
    """
    words, bounds = hashed_words(texts, keep_case=True)
    rows = []
    for text, own in zip(texts, each_text(words, bounds)):
        text = text.as_py() or ""
        upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        rows.append((len(own), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                     _repeated_lines(text), _repeated_words(own), upper, text.count("!") + text.count("?")))
    columns = np.array(rows, np.int64).reshape(len(rows), len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(len(COUNTS))], list(COUNTS))


def _best_limit(shares: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Limit] | None:
    """The limit with the greatest information gain for the rows ``inside`` the rule so far."""
    best = None
    p, n = int(bad[inside].sum()), int(inside.sum())
    base = np.log2(p / n)
    for name, values in shares.items():
        own = values[inside]
        order = np.argsort(own, kind="stable")
        ranked, hits = own[order], np.cumsum(bad[inside][order])
        ends = np.flatnonzero(np.append(ranked[1:] != ranked[:-1], False))  # a cut lies between two values
        if not len(ends):
            continue
        low = hits[ends], ends + 1
        for above, (good, size) in ((False, low), (True, (p - low[0], n - low[1]))):
            gain = good * (np.log2(np.maximum(good, 1e-9) / size) - base)
            i = int(np.argmax(gain))
            if best is None or gain[i] > best[0]:
                best = float(gain[i]), Limit(name, above, float((ranked[ends[i]] + ranked[ends[i] + 1]) / 2))
    return best if best and best[0] > 0 else None


def _covered(rule: list[Limit], shares: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, bool)
    for share, above, value in rule:
        inside &= (shares[share] >= value) if above else (shares[share] <= value)
    return inside


def learn_rules(shares: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                least: int = 5, seed: int = 5) -> list[list[Limit]]:
    """Ordered rules, each a conjunction of limits, that find the rows marked ``bad``.

    Sequential covering: two thirds of the rows not covered yet grow a rule,
    adding the limit with the most information gain until only bad rows are
    left. The other third prunes it from the end to the form with the best
    (right - wrong) / covered. A rule stays if at least ``precision`` of the
    rows it newly covers, and at least ``least`` of them, are bad; the first
    rule that fails ends the list.
    """
    rules: list[list[Limit]] = []
    left = np.ones(len(bad), bool)
    draw = np.random.default_rng(seed)
    while (bad & left).sum() >= least:
        grown = left & (draw.random(len(bad)) < 2 / 3)
        held = left & ~grown
        rule: list[Limit] = []
        inside = grown.copy()
        while bad[inside].any() and not bad[inside].all() and (found := _best_limit(shares, bad, inside)):
            rule.append(found[1])
            inside = grown & _covered(rule, shares, len(bad))

        def worth(size: int) -> float:
            own = bad[held & _covered(rule[:size], shares, len(bad))]
            return (2 * own.sum() - len(own)) / len(own) if len(own) else -1.0

        rule = rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size), default=0)]
        new = left & _covered(rule, shares, len(bad))
        if not rule or bad[new].sum() < least or bad[new].mean() < precision:
            break
        rules.append(rule)
        left &= ~new
    return rules


def share(counts: Column, name: str) -> Column:
    """The share ``name`` from the counts of ``text_counts``."""
    count, unit = SHARES[name]
    return counts[count] / F.greatest(counts[unit], F.lit(1))


def first_rule(rules: list[list[Limit]], counts: Column) -> Column:
    """1-based number of the first rule that rejects a text with these counts, or NULL."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        limits = [share(counts, s) >= value if above else share(counts, s) <= value
                  for s, above, value in rules[number - 1]]
        found = F.when(reduce(and_, limits), number).otherwise(found)
    return found


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[list[Limit]]:
    """Learn rules from about ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad). Rows without a label or
    an id are not used; no labelled rows give no rules. Only numbers, seven
    for each sampled document, reach the driver.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    keep = min(1.0, max_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(keep * 1_000_000))
    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("doc_id", "quality", text_counts("text").alias("counts"))
            .select("doc_id", "quality", *(share(F.col("counts"), name).alias(name) for name in SHARES))
            .toPandas().sort_values(["doc_id", "quality", *SHARES]))
    return learn_rules({name: rows[name].to_numpy() for name in SHARES}, rows["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[list[Limit]]) -> DataFrame:
    """``docs`` with a struct ``verdict``: the text's counts, ``base_failed``, ``rule`` and ``kept``.

    A text fails the base rule with fewer than 10 words, or with more than a
    fifth of its words in repeated five-word runs. ``rule`` is the number of
    the first learned rule that rejects it. NULL and empty texts have no words
    and fail. A column already called ``verdict`` is replaced.
    """
    counts = F.col("verdict")
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    rule = first_rule(rules, counts)
    return (docs.withColumn("verdict", text_counts("text"))
            .withColumn("verdict", F.struct("verdict.*", failed.alias("base_failed"), rule.alias("rule"),
                                            (~failed & rule.isNull()).alias("kept"))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, with rules learned from ``labels``."""
    docs = corpus_table(spark, root, "documents")
    rules = fit_quality_rules(docs, corpus_table(spark, root, "labels"))
    return (judge_quality(docs.select("doc_id", "text"), rules)
            .select("doc_id", *(f"verdict.{name}" for name in (*COUNTS[:5], "base_failed", "kept", "rule"))))
