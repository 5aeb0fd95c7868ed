"""Hard negatives: for each anchor and positive, the nearest vectors of other labels in a band of scores.

A negative must score between two shares of its positive's score. The upper
limits of an anchor's positives cut the scores into disjoint slots, so each
score falls into one slot and each task keeps only the best few of every slot.
A positive's negatives are then the best of its own slot and all lower ones,
which serves bands that overlap without scoring anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, scratch_path

SENT = 32 << 20  # bytes of anchors sent to the tasks at once
TILE = 1 << 21  # scores computed at once
FOUND = "anchor_id long, slot int, score long, vec_id long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with each component ``x`` as the whole number ``floor(scale * x)``.

    Rows with a NULL id or label, a NULL vector, or a component that is NULL or
    not finite take no part. Rows that repeat an id count once, with the least
    label and vector. Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("string").alias("label"), vector.alias("vector")).alias("own"))
            .groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*"))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors: floats while their sums are exact, else Python's integers."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object
    return (left.astype(kind) @ right.T.astype(kind)).astype(np.int64)


class Best:
    """The ``keep`` best scores of every place, higher scores first and smaller ids on a tie."""

    def __init__(self, places: int, keep: int):
        self.keep = keep
        self.score = np.full((places, keep), np.iinfo(np.int64).min)
        self.vec_id = np.full((places, keep), np.iinfo(np.int64).max)

    def add(self, place: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        fit = score >= self.score[place, -1]
        place, score, vec_id = place[fit], score[fit], vec_id[fit]
        if not len(place):
            return
        touched = np.unique(place)
        place = np.concatenate([place, np.repeat(touched, self.keep)])
        score = np.concatenate([score, self.score[touched].ravel()])
        vec_id = np.concatenate([vec_id, self.vec_id[touched].ravel()])
        order = np.lexsort((vec_id, ~score, place))
        place, score, vec_id = place[order], score[order], vec_id[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        top = rank < self.keep
        self.score[place[top], rank[top]], self.vec_id[place[top], rank[top]] = score[top], vec_id[top]

    def rows(self, anchors: np.ndarray, slots: int) -> pa.RecordBatch:
        place, rank = np.nonzero(self.vec_id != np.iinfo(np.int64).max)
        return pa.record_batch([pa.array(anchors[place // slots]), pa.array((place % slots).astype(np.int32)),
                                pa.array(self.score[place, rank]), pa.array(self.vec_id[place, rank])],
                               ["anchor_id", "slot", "score", "vec_id"])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole vectors as the rows of a matrix of ``width`` columns."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def _search(vectors: DataFrame, anchors: pa.Table, width: int, slots: int, keep: int) -> DataFrame:
    """Best ``keep`` scores of ``vectors`` for each anchor and slot, from every task (``FOUND``).

    With ``limits`` (falling upper limits of an anchor's slots) rows of other
    labels count, each in the lowest slot that its score fits. Without them the
    anchor's own label counts, in one slot.
    """
    ids, labels = np.asarray(anchors["anchor_id"]), anchors["label"].to_numpy()
    queries = _matrix(anchors["vector"].combine_chunks(), width)
    limits = least = None
    if "limits" in anchors.column_names:
        limits = np.array(anchors["limits"].to_pylist(), np.int64).reshape(-1, slots)
        least = np.asarray(anchors["least"])
    sent = vectors.sparkSession.sparkContext.broadcast((ids, labels, queries, limits, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, queries, limits, least = sent.value
        best = Best(len(ids) * slots, keep)
        for batch in batches:
            vec_id, label = np.asarray(batch["vec_id"]), batch["label"].to_numpy(zero_copy_only=False)
            matrix = _matrix(batch["vector"], width)
            if limits is None:
                for own in np.unique(label):
                    asked, at = np.flatnonzero(labels == own), np.flatnonzero(label == own)
                    step = max(1, TILE // len(at))
                    for low in range(0, len(asked), step):
                        part = asked[low:low + step]
                        score = _products(queries[part], matrix[at])
                        i, j = np.nonzero((score >= best.score[part, -1:]) & (ids[part][:, None] != vec_id[at]))
                        best.add(part[i], score[i, j], vec_id[at[j]])
                continue
            step = max(1, TILE // len(vec_id))
            for low in range(0, len(ids), step):
                score = _products(queries[low:low + step], matrix)
                i, j = np.nonzero((score <= limits[low:low + step, :1]) & (score >= least[low:low + step, None]))
                other = labels[low + i] != label[j]
                i, j = i[other], j[other]
                found = score[i, j]
                slot = (limits[low + i] >= found[:, None]).sum(1) - 1
                best.add((low + i) * slots + slot, found, vec_id[j])
        yield best.rows(ids, slots)

    return vectors.select("vec_id", "label", "vector").mapInArrow(search, FOUND)


def _top(found: DataFrame, by: list[str], keep: int) -> DataFrame:
    """The ``keep`` best rows of each group, numbered from 1 in ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``. Scores are exact inner products of the vectors
    that :func:`whole_vectors` gives. An anchor's positives are the best
    ``positives`` other rows of its label. Each has up to ``negatives`` rows of
    other labels, best first, that score from ``band[0]`` to ``band[1]`` percent
    of it; equal scores go by ``vec_id``. A positive without such rows gives no
    row, and neither does an empty table. Scores have to fit 64 bits.

    Anchors go through all rows in rounds. A round sends at most ``SENT`` bytes
    of anchors to the tasks, so their memory doesn't grow with the table; its
    result is stored before the next one starts.
    """
    spark = rows.sparkSession
    vectors = materialize(spark, whole_vectors(rows, scale), "vectors")
    anchors = vectors.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    total = anchors.count()
    rounds = max(1, -(-total * 8 * (width + positives + 4) // SENT))
    path = scratch_path(spark, "negatives")
    for number in range(rounds):
        mine = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(rounds)) == number)
        near = _top(_search(vectors, mine.toArrow(), width, 1, positives), ["anchor_id"], positives)
        near = materialize(spark, near.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"),
                                              F.col("score").alias("positive_score")), "positives")
        high, low = (F.expr(f"(positive_score * {band[1]} - pmod(positive_score * {band[1]}, 100)) div 100"),
                     F.expr(f"(positive_score * {band[0]} + pmod(-positive_score * {band[0]}, 100)) div 100"))
        near = near.select("*", high.alias("high"), low.alias("low"))
        nothing = F.array_repeat(F.lit(-(1 << 63) + 1).cast("long"), positives)
        slots = near.groupBy("anchor_id").agg(F.min("low").alias("least"), F.array_sort(F.collect_list("high")).alias("high"))
        slots = slots.select("anchor_id", "least", F.slice(F.concat(F.reverse("high"), nothing), 1, positives).alias("limits"))
        found = _top(_search(vectors, mine.join(slots, "anchor_id").toArrow(), width, positives, negatives), ["anchor_id", "slot"], negatives)
        # A slot serves its own positive and all better ones.
        served = found.drop("rank").withColumn("of", F.explode(F.sequence(F.lit(1), F.col("slot") + 1)))
        served = _top(served, ["anchor_id", "of"], negatives).withColumnRenamed("rank", "place")
        (near.join(served.withColumnRenamed("of", "rank"), ["anchor_id", "rank"]).where(F.col("score") >= F.col("low"))
         .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.parquet(path)
