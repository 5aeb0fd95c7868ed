"""Quality classifier: labelled neighbours in a latent-semantic space vote."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from .tables import corpus_table, fold
from .trigrams import BUCKETS, trigram_counts
from .words import each_text, hashed_words, word_runs

BLOCK = 256  # documents compared with all neighbours at once
LEVELS = 8  # of repetition, each a term of its own
TERMS = BUCKETS + LEVELS


class Neighbours(NamedTuple):
    """Labelled unit vectors and the projection that makes them."""

    projection: np.ndarray  # terms x dimensions, with inverse document frequencies
    vectors: np.ndarray  # dimensions x labelled documents
    labels: np.ndarray
    prior: float


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _repetition(words: np.ndarray) -> int:
    """Level of the share of three-word runs that repeat an earlier one."""
    runs = word_runs(words, 3)
    return int((1 - len(np.unique(runs)) / max(len(runs), 1)) * LEVELS)


def text_terms(texts: pa.Array) -> np.ndarray:
    """Unit vector of each text: log trigram counts, and one term for its level of repetition.

    That term weighs as much as half of all trigrams, as trigrams alone hardly
    tell a text that repeats itself from one that doesn't. A text without
    words is all 0.
    """
    rows = np.zeros((len(texts), TERMS), np.float32)
    rows[:, :BUCKETS] = _unit(np.log1p(trigram_counts(texts)))
    for row, words in zip(rows, each_text(*hashed_words(texts))):
        if len(words):
            row[BUCKETS + _repetition(words)] = 0.5
    return _unit(rows)


@F.arrow_udf(BinaryType())
def packed_terms(texts: pa.Array) -> pa.Array:
    """Terms of each text as 16-bit floats."""
    rows = []
    for at in range(0, len(texts), BLOCK):
        rows += [row.astype(np.float16).tobytes() for row in text_terms(texts.slice(at, BLOCK))]
    return pa.array(rows, pa.binary())


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, dimensions: int = 48,
                   seed: int = 3) -> Neighbours | None:
    """Latent-semantic vectors of about ``max_rows`` labelled documents.

    The documents are chosen by a hash of their ids. Their terms,
    8 KB each, go to the driver, which weighs them by inverse document
    frequency and finds the leading singular vectors by subspace iteration.
    What is broadcast is bounded by ``max_rows``. Without labelled rows there
    is nothing to learn and the result is None.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    keep = min(1.0, max_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(keep * 1_000_000))
    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("doc_id", "quality", packed_terms("text").alias("terms")).toPandas()
            .sort_values(["doc_id", "quality", "terms"]))
    if rows.empty:
        return None
    table = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    weight = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))).astype(np.float32) + 1
    table *= weight
    basis = np.random.default_rng(seed).standard_normal((TERMS, dimensions)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(table.T @ (table @ basis))
    y = rows["quality"].to_numpy(np.float32)
    return Neighbours(weight[:, None] * basis, np.ascontiguousarray(_unit(table @ basis).T), y, float(y.mean()))


def neighbour_votes(vectors: np.ndarray, known: Neighbours, k: int = 15, power: int = 8) -> np.ndarray:
    """Share of label 1 among the ``k`` labelled vectors nearest by cosine, weighted by cosine ** ``power``."""
    alike = vectors @ known.vectors
    k = min(k, alike.shape[1])
    near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64) ** power
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * known.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), known.prior)


def quality_score(text: Column, known: Neighbours | None) -> Column:
    """Chance that a text has label 1, from 0 to 1.

    NULL and empty texts are near nothing and get the share of label 1 among
    the learned rows; without learned rows every text gets 0.5.
    """
    if known is None:
        return F.lit(0.5)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [neighbour_votes(_unit(text_terms(texts.slice(at, BLOCK)) @ known.projection), known)
                 for at in range(0, len(texts), BLOCK)]
        return pa.array(np.clip(np.concatenate(parts), 0, 1) if parts else [], pa.float64())

    return score(text)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of them is held out from learning."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    known = fit_neighbours(docs, corpus_table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), known).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
