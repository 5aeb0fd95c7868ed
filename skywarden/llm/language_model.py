"""Interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by workers.

The model lies in a folder that all executors see as a path. Distinct words are
sorted by hash and cut into shards; a word's number is its place in that order.
Distinct word pairs are sorted by both numbers and cut into shards of nearly
equal numbers of tokens. Workers map the files and look up many words or pairs
at once, in order, so they read few pages and hold nothing in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..session import scratch_path
from .tables import corpus_table, fold
from .words import hashed_words, mixed

END = mixed(np.array([0x656E64], np.uint64))[0]  # closes every text, and stands before its first word
TEXTS = 512  # texts looked up together
HELD = 1 << 21  # entries a task sums before it passes them on
SCORE = StructType([StructField(name, LongType()) for name in ("n_tokens", "n_known")]
                   + [StructField(name, DoubleType()) for name in ("base_score", "score")])


class Shape(NamedTuple):
    """What a task needs to know besides the files: small, whatever the corpus."""

    folder: str
    starts: np.ndarray  # number of the first word in each shard, with the end last
    before: np.ndarray  # training tokens before each shard, with the end last
    pair_shards: int = 0
    discounts: tuple[float, float, float] = (0.75, 0.75, 0.75)
    low_discounts: tuple[float, float, float] = (0.75, 0.75, 0.75)
    low_counts: tuple[int, int, int] = (0, 0, 0)  # words that follow one, two, or more distinct words
    pairs: int = 0

    @property
    def tokens(self) -> int:
        return int(self.before[-1])

    @property
    def words(self) -> int:
        return int(self.starts[-1])


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write and map; needs a checkpoint folder mounted on all machines."""
    place = urlparse(scratch_path(spark, name))
    if place.scheme not in ("", "file"):
        raise RuntimeError("the model needs spark.checkpoint.dir to be a folder mounted on every machine, not " + place.scheme)
    os.makedirs(place.path)
    return place.path


def _save(path: str, values: np.ndarray) -> None:
    """Write whole or not at all, so a task that runs again or twice does no harm."""
    part = f"{path}.{os.getpid()}.part"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


@lru_cache(maxsize=1 << 16)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _packed(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each shard; ``keys`` are sorted and shards follow their order."""
    order = np.argsort(shards, kind="stable")
    names, first = np.unique(shards[order], return_index=True)
    cut = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(names, pa.int64()), "keys": pa.array([keys[part].tobytes() for part in cut], pa.binary()),
        "counts": pa.array([counts[part].astype(np.uint32).tobytes() for part in cut], pa.binary())})


def _merged(table: pa.Table, kind: type = np.uint64) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]]).astype(np.int64)
    return table["shard"][0].as_py(), *_summed(keys, counts)


def _count(texts: DataFrame, entries: Callable, merge: Callable, result: str) -> DataFrame:
    """Sum ``entries`` of all texts by key: in each task, then by shard, where ``merge`` gets and stores them."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            shards, keys, counts = map(np.concatenate, zip(*held))
            order = np.argsort(keys, kind="stable")
            distinct, total = _summed(keys, counts)
            first = np.searchsorted(keys[order], distinct)
            held.clear()
            return _packed(shards[order][first], distinct, total)

        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                held.append(entries(batch["text"].slice(at, TEXTS)))
                size += len(held[-1][0])
                if size >= HELD:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    return texts.mapInArrow(tasks, "shard long, keys binary, counts binary").groupBy("shard").applyInArrow(merge, result)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with END after each text, and where each text begins, with the end last."""
    words, bounds = hashed_words(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _spans(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard in a sorted list of them, with the span it takes."""
    names, first = np.unique(shards, return_index=True)
    for name, a, b in zip(names, first, [*first[1:], len(shards)]):
        yield int(name), slice(a, b)


class Looked(NamedTuple):
    """What the model has about sorted distinct words; unknown words have number -1 and count 0."""

    number: np.ndarray
    count: np.ndarray
    before: np.ndarray  # training tokens of all words with smaller numbers


def _look_up(hashes: np.ndarray, shape: Shape) -> Looked:
    found = Looked(np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64))
    for shard, span in _spans(_word_shard(hashes, len(shape.starts) - 1)):
        if shape.starts[shard] == shape.starts[shard + 1]:
            continue
        keys, sums = (_mapped(f"{shape.folder}/{kind}-{shard}.npy") for kind in ("words", "sums"))
        at = np.minimum(np.searchsorted(keys, hashes[span]), len(keys) - 1)
        known = keys[at] == hashes[span]
        found.number[span] = np.where(known, at + shape.starts[shard], -1)
        found.count[span] = np.where(known, sums[at + 1] - sums[at], 0)
        found.before[span] = sums[at] + shape.before[shard]
    return found


def _pair_shard(first: tuple[np.ndarray, np.ndarray], second: np.ndarray, shape: Shape) -> np.ndarray:
    """Shard of a pair from its first word's (before, count) and its second word's ``before``."""
    before, count = first
    place = (before + count * (second / shape.tokens)) / shape.tokens
    return np.minimum((place * shape.pair_shards).astype(np.int64), shape.pair_shards - 1)


def _discounts(n: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many entries occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in n[:4])
    if not (n1 and n2 and n3):
        return 0.75, 0.75, 0.75
    y = n1 / (n1 + 2 * n2)
    raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(value, 0.05), top) for top, value in enumerate(raw, 1))


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _kinds(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3, 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def fit_language_model(texts: DataFrame) -> Shape:
    """Count all words and word pairs of ``text`` and store the model.

    Every text counts whole; NULL is an empty text. Tasks sum what they read
    before it is shuffled, so frequent words and pairs weigh no more than
    others. The files take about 12 bytes for each distinct pair. The driver
    gets a few numbers for each shard.
    """
    texts = texts.select("text")
    spark = texts.sparkSession
    folder = shared_folder(spark, "language-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_shards, pair_shards = size // (64 << 20) + 4, size // (12 << 20) + 8

    def word_entries(part: pa.Array) -> tuple[np.ndarray, ...]:
        keys, counts = np.unique(_tokens(part)[0], return_counts=True)
        return _word_shard(keys, word_shards), keys, counts

    def store_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        _save(f"{folder}/words-{shard}.npy", keys)
        _save(f"{folder}/sums-{shard}.npy", np.append(0, np.cumsum(counts)))
        return pa.table({"shard": [shard], "n": [len(keys)], "total": [int(counts.sum())]})

    sizes = np.zeros((2, word_shards + 1), np.int64)
    for shard, n, total in _count(texts, word_entries, store_words, "shard long, n long, total long").collect():
        sizes[:, shard + 1] = n, total
    shape = Shape(folder, *np.cumsum(sizes, axis=1), pair_shards)
    if not shape.words:
        return shape
    if shape.words >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")

    def pair_entries(part: pa.Array) -> tuple[np.ndarray, ...]:
        tokens, _ = _tokens(part)
        words, inverse = np.unique(tokens, return_inverse=True)
        own = _look_up(words, shape)
        last = np.append(np.searchsorted(words, END), inverse[:-1])
        keys, at, counts = np.unique(own.number[last].astype(np.uint64) << np.uint64(32) | own.number[inverse].astype(np.uint64),
                                     return_index=True, return_counts=True)
        first, second = last[at], inverse[at]
        return _pair_shard((own.before[first], own.count[first]), own.before[second], shape), keys, counts

    def store_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        _save(f"{folder}/pairs-{shard}.npy", keys)
        # Few pairs occur over four billion times; only their files take the wider numbers.
        _save(f"{folder}/counts-{shard}.npy", counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64))
        first, at = np.unique(keys >> np.uint64(32), return_index=True)
        _save(f"{folder}/firsts-{shard}.npy", first.astype(np.uint32))
        _save(f"{folder}/follow-{shard}.npy", np.stack([np.add.reduceat(kind.astype(np.uint32), at) for kind in (
            counts == 1, counts == 2, counts > 2)]))
        seconds, n = np.unique((keys & np.uint64(0xFFFFFFFF)).astype(np.int64), return_counts=True)
        low = _packed(np.searchsorted(shape.starts, seconds, side="right") - 1, seconds.astype(np.uint32), n)
        return pa.Table.from_batches([low]).append_column("kinds", pa.array([(_kinds(counts) if i == 0 else np.zeros(
            4, int)).tolist() for i in range(len(low))], pa.list_(pa.int64())))

    followed = _count(texts, pair_entries, store_pairs, "shard long, keys binary, counts binary, kinds array<long>")

    def store_followed(table: pa.Table) -> pa.Table:
        shard, numbers, counts = _merged(table, np.uint32)
        own = np.zeros(shape.starts[shard + 1] - shape.starts[shard], np.uint32)
        own[numbers - shape.starts[shard]] = counts
        _save(f"{folder}/after-{shard}.npy", own)
        return pa.table({"pairs": [int(counts.sum())], "words": [[*_kinds(counts).tolist(), int((counts > 2).sum())]],
                         "kinds": [np.sum(table["kinds"].to_pylist(), axis=0).tolist()]})

    rows = followed.groupBy("shard").applyInArrow(store_followed, "pairs long, words array<long>, kinds array<long>").collect()
    low = np.sum([row["words"] for row in rows], axis=0)
    return shape._replace(discounts=_discounts(np.sum([row["kinds"] for row in rows], axis=0)), low_discounts=_discounts(low),
                          low_counts=(int(low[0]), int(low[1]), int(low[4])), pairs=sum(row["pairs"] for row in rows))


def _word_chances(words: Looked, shape: Shape) -> np.ndarray:
    """Chance of each word whatever stands before it, from the number of distinct words it follows."""
    after = np.zeros(len(words.number), np.int64)
    known = np.flatnonzero(words.number >= 0)
    for shard, span in _spans(np.searchsorted(shape.starts, words.number[known], side="right") - 1):
        own = known[span]
        after[own] = _mapped(f"{shape.folder}/after-{shard}.npy")[words.number[own] - shape.starts[shard]]
    if not shape.pairs:
        return np.full(len(after), 1 / (shape.words + 1))
    spare = np.dot(shape.low_discounts, shape.low_counts) / shape.pairs
    return _discounted(after, shape.low_discounts) / shape.pairs + spare / (shape.words + 1)


def _spare_chances(words: Looked, shape: Shape) -> np.ndarray:
    """Chance that each word leaves to words it was not seen before; 1 for unknown words."""
    spare = np.ones(len(words.number))
    known = np.flatnonzero(words.count > 0)
    if not len(known):
        return spare
    before, count, number = words.before[known], words.count[known], words.number[known]
    low, high = (_pair_shard((before, count), np.full(len(known), end), shape) for end in (0, shape.tokens))
    kinds = np.zeros((3, len(known)))
    for shard in range(int(low[0]), int(high[-1]) + 1):  # a frequent word's pairs may fill several
        span = slice(np.searchsorted(high, shard), np.searchsorted(low, shard, side="right"))
        if span.start < span.stop and os.path.exists(path := f"{shape.folder}/firsts-{shard}.npy"):
            firsts, follow = _mapped(path), _mapped(f"{shape.folder}/follow-{shard}.npy")
            at = np.minimum(np.searchsorted(firsts, number[span].astype(np.uint32)), len(firsts) - 1)
            kinds[:, span] += np.where(firsts[at] == number[span], follow[:, at], 0)
    spare[known] = np.dot(shape.discounts, kinds) / count
    return spare


def token_scores(texts: pa.Array, shape: Shape) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of the texts: its count in training, its log10 chance, and where each text begins."""
    tokens, bounds = _tokens(texts)
    words, inverse = np.unique(np.append(tokens, END), return_inverse=True)
    last, inverse = inverse[-1], inverse[:-1]
    own = _look_up(words, shape)
    before = np.append(last, inverse[:-1]) if len(inverse) else inverse
    chance = _spare_chances(own, shape)[before] * _word_chances(own, shape)[inverse]
    both = np.flatnonzero((own.number[before] >= 0) & (own.number[inverse] >= 0))
    keys, at, back = np.unique(own.number[before[both]].astype(np.uint64) << np.uint64(32)
                               | own.number[inverse[both]].astype(np.uint64), return_index=True, return_inverse=True)
    first, second = before[both][at], inverse[both][at]
    counts = np.zeros(len(keys), np.int64)
    if len(keys):
        shards = _pair_shard((own.before[first], own.count[first]), own.before[second], shape)
        order = np.argsort(shards, kind="stable")
        for shard, span in _spans(shards[order]):
            if os.path.exists(path := f"{shape.folder}/pairs-{shard}.npy"):
                pairs, wanted = _mapped(path), order[span]
                found = np.minimum(np.searchsorted(pairs, keys[wanted]), len(pairs) - 1)
                counts[wanted] = np.where(pairs[found] == keys[wanted], _mapped(f"{shape.folder}/counts-{shard}.npy")[found], 0)
        chance[both] += (_discounted(counts, shape.discounts) / np.maximum(own.count[first], 1))[back]
    return own.count[inverse], np.log10(chance), bounds


def language_score(text: Column, shape: Shape) -> Column:
    """Struct with a text's tokens, those known, its log10 chance by word counts alone, and by the model.

    A text is its words (A-Z in lower case, split at ASCII white space) and one
    end token. NULL and empty texts are only that end. Perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    @F.arrow_udf(SCORE)
    def score(texts: pa.Array) -> pa.Array:
        columns = [np.zeros((0, 4))]
        for at in range(0, len(texts), TEXTS):
            counts, chances, bounds = token_scores(texts.slice(at, TEXTS), shape)
            base = np.log10((counts + 0.5) / (shape.tokens + 0.5 * (shape.words + 1)))
            columns.append(np.stack([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (counts > 0, base, chances))], axis=1))
        rows = np.concatenate(columns)
        return pa.StructArray.from_arrays([pa.array(rows[:, 0].astype(np.int64)), pa.array(rows[:, 1].astype(np.int64)),
                                           pa.array(rows[:, 2]), pa.array(rows[:, 3])], SCORE.fieldNames())

    return score(text)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log chance of every document; a fifth of them is held out from learning."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    shape = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_score(F.col("text"), shape).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(shape.tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score"))
