"""Language identification: each document as a mixture of languages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from .tables import corpus_table, fold
from .trigrams import BUCKETS, trigram_counts

UNKNOWN = "und"
HASHES = 1 << 60  # texts are drawn by a hash below this
BLOCK = 32  # documents whose mixtures are estimated together


class LanguageModel(NamedTuple):
    """Trigram probabilities of each language, a row for each of ``names``."""

    names: list[str]
    chances: np.ndarray


def fit_languages(docs: DataFrame, max_rows: int = 5_000, max_languages: int = 200) -> LanguageModel:
    """Trigram frequencies of each value of ``lang``.

    Learns each language from about ``max_rows`` documents with a text, chosen by
    a hash of it, or from all if it has fewer: a rare language is learned as well
    as a frequent one, whatever the size of the table. Of more than
    ``max_languages`` values, as a dirty column has, the most frequent ones are
    learned. The counts are summed by Spark; the driver gets one row for each
    language and trigram bucket.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    limits = [(row["lang"], int(HASHES * min(1.0, max_rows / row["count"]))) for row in sizes]
    limits = docs.sparkSession.createDataFrame(limits, "lang string, _limit long")
    sample = (known.join(F.broadcast(limits), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(HASHES)) < F.col("_limit")).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                langs = part["lang"].to_pylist()
                for lang, row in zip(langs, trigram_counts(part["text"], lower=True)):
                    sums[lang] = sums.get(lang, 0) + row
        for lang, row in sums.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "gram": found, "n": row[found].astype(float)})

    counted = (sample.mapInArrow(count, "lang string, gram long, n double")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counted["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[counted["lang"].map(names.index).to_numpy(int), counted["gram"].to_numpy(int)] += counted["n"]
    return LanguageModel(names, (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit_shares(counts: np.ndarray, shares: np.ndarray, chances: np.ndarray, steps: int = 20,
                settled: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each document by expectation-maximisation, and their log-likelihood."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(steps):
        mixed = np.maximum(shares @ chances, 1e-12)
        new = shares * ((counts / mixed) @ chances.T) / total
        moved = np.abs(new - shares).max(initial=0)
        shares = new
        if moved < settled:
            break
    return shares, (counts * np.log(np.maximum(shares @ chances, 1e-12))).sum(axis=1)


def language_shares(counts: np.ndarray, chances: np.ndarray, penalty: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Shares under all languages, and shares under the selected set of languages.

    Sets grow from the best single language by the language with the next
    largest share. A larger set must raise the log-likelihood by ``penalty`` *
    ln(trigrams) for each language added: overlapping trigrams repeat evidence,
    so this is well above the usual half.
    """
    languages = len(chances)
    everything, full = _fit_shares(counts, np.full((len(counts), languages), 1 / languages, np.float32), chances)
    single = counts @ np.log(chances).T
    best = single.max(axis=1)
    selected = np.eye(languages, dtype=np.float32)[single.argmax(axis=1)]
    price = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
    score = best.copy()
    open_ = np.flatnonzero(full - best > price)
    order = np.argsort(-everything, axis=1, kind="stable")
    for size in range(2, languages + 1):
        if not len(open_):
            break
        start = np.zeros((len(open_), languages), np.float32)
        np.put_along_axis(start, order[open_, :size], 1 / size, axis=1)
        shares, likely = _fit_shares(counts[open_], start, chances)
        likely = likely - (size - 1) * price[open_]
        better = likely > score[open_]
        selected[open_[better]], score[open_[better]] = shares[better], likely[better]
        open_ = open_[full[open_] - size * price[open_] > score[open_]]
    return everything, selected


RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                     StructField("langs", ArrayType(StringType())), StructField("shares", ArrayType(DoubleType()))])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct with the main language of a text, and all its languages with their shares.

    ``lang`` has the largest share in the selected set, ``score`` is its share
    when all languages compete. A text that is NULL or has no letter, and every
    text if no language was learned, is ``und`` with score 0 and no languages.
    """
    names, chances = model

    @F.arrow_udf(RESULT)
    def mixture(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), BLOCK):
            everything, selected = language_shares(trigram_counts(texts.slice(at, BLOCK), lower=True), chances)
            for free, own in zip(everything, selected):
                found = [i for i in np.argsort(-own, kind="stable") if own[i] > 0]
                rows.append({"lang": names[found[0]], "score": min(1.0, float(free[found[0]])),
                             "langs": [names[i] for i in found], "shares": [float(own[i]) for i in found]})
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                         ("langs", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))]))

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                    F.array().cast("array<string>").alias("langs"), F.array().cast("array<double>").alias("shares"))
    return F.when(text.rlike(r"\p{L}"), mixture(text)).otherwise(none) if names else none


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.langs", "found.shares"))
