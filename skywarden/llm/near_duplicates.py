"""Near-duplicate documents by tensored MinHash banding, verified on full shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from ..session import materialize
from .components import component_roots
from .tables import corpus_table
from .words import each_text, hashed_words, mixed, word_runs

HALVES = 8  # half keys in each of the two collections; every pair of halves keys a table
DEPTH = 2  # minhashes in a half key
FOLDED = 1024  # bits a set is folded to
BLOCK = 1024  # nodes of a table entry compared with each other at once
CHUNK = 1 << 15  # shingles hashed at once

SKETCH = StructType([StructField("n_shingles", LongType()), StructField("set_key", LongType()),
                     StructField("left", ArrayType(LongType())), StructField("right", ArrayType(LongType()))])
PACKED = StructType([StructField("set", BinaryType()), StructField("folds", BinaryType())])
PAIRS = ArrayType(StructType([StructField("node", LongType()), StructField("leader", LongType())]))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words."""
    return np.unique(word_runs(words, length))


def _minhashes(shingles: np.ndarray, count: int) -> np.ndarray:
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = mixed(factors)
    least = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), CHUNK):
        values = shingles[at:at + CHUNK, None] * factors + shifts
        least = np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0))
    return least


def sketch(text: Column, length: int) -> Column:
    """Struct with the size and a key of a text's shingle set, and two collections of half keys."""

    @F.arrow_udf(SKETCH)
    def of(texts: pa.Array) -> pa.Array:
        sizes, keys, halves = [], [], np.zeros((len(texts), 2 * HALVES), np.uint64)
        for i, words in enumerate(each_text(*hashed_words(texts))):
            own = shingle_set(words, length)
            sizes.append(len(own))
            keys.append(mixed(np.array([mixed(own).sum() + np.uint64(len(own))]))[0])
            if len(own):
                hashes = _minhashes(own, 2 * HALVES * DEPTH).reshape(-1, DEPTH)
                for column in hashes.T:
                    halves[i] = mixed(halves[i] + column)
        halves = halves.view(np.int64)
        offsets = np.arange(0, len(texts) * HALVES + 1, HALVES, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
             *(pa.ListArray.from_arrays(offsets, np.ascontiguousarray(part).ravel()) for part in np.hsplit(halves, 2))],
            SKETCH.fieldNames())

    return of(text)


def packed_set(text: Column, length: int) -> Column:
    """Struct with the shingle set of a text as bytes, and the set folded to bits.

    A bit is set if an odd number of shingles fall on it, so two sets differ in
    at least as many shingles as their folds do in bits.
    """

    @F.arrow_udf(PACKED)
    def of(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(words, length) for words in each_text(*hashed_words(texts))]
        folds = [np.packbits(np.bincount((own % np.uint64(FOLDED)).astype(np.int64), minlength=FOLDED) % 2 == 1) for own in sets]
        return pa.StructArray.from_arrays([pa.array([part.tobytes() for part in parts], pa.binary()) for parts in (sets, folds)],
                                          PACKED.fieldNames())

    return of(text)


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether 100 * intersection >= ``percent`` * union for two packed sets."""

    @F.arrow_udf(BooleanType())
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right):
            x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True)) if len(x) and len(y) else 0
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return of(a, b)


def _shared_tables(nodes: DataFrame) -> DataFrame:
    """``table, node, weight, n_shingles`` for every table entry that holds several nodes.

    ``weight`` grows with the number of nodes a node meets in all tables; its
    last bits differ between nodes.
    """
    spark = nodes.sparkSession
    # A table key can only be shared if both of its halves are, so halves of one node go first.
    halves = (nodes.select("node", F.posexplode(F.concat("left", "right")).alias("at", "key"))
              .select("node", "at", F.xxhash64("at", "key").alias("half")).repartition("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("size")).where("size > 1")
    kept = (halves.join(common, "half", "left_semi").groupBy("node")
            .agg(F.collect_list(F.when(F.col("at") < HALVES, F.col("half"))).alias("left"),
                 F.collect_list(F.when(F.col("at") >= HALVES, F.col("half"))).alias("right")))
    entries = (kept.select("node", "right", F.explode("left").alias("l"))
               .select("node", "l", F.explode("right").alias("r"))
               .select("node", F.xxhash64("l", "r").alias("table")).repartition("table"))
    crowded = entries.groupBy("table").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(spark, entries.join(crowded, "table"), "tables")
    weights = shared.groupBy("node").agg((F.sum("size") * 1024 + F.pmod("node", F.lit(1024))).alias("weight"))
    return materialize(spark, shared.drop("size").join(weights, "node").join(nodes.select("node", "n_shingles"), "node"), "members")


def _sizes_fit(percent: int) -> Column:
    """Whether the sets of a node and of leader ``l`` are close enough in size to be linked at all."""
    sizes = F.col("n_shingles"), F.col("l.n_shingles")
    return 100 * F.least(*sizes) >= percent * F.greatest(*sizes)


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links ``a, b`` among pairs of a ``node`` and its ``leader``, confirmed on full sets."""
    both = (pairs.join(sets.select("node", F.col("set").alias("_own")), "node")
            .join(sets.select(F.col("node").alias("leader"), "set"), "leader"))
    checked = both.select("node", "leader", similar(F.col("_own"), F.col("set"), percent).alias("alike"))
    return materialize(pairs.sparkSession, checked.where("alike").select(F.col("node").alias("a"), F.col("leader").alias("b")), "links")


def _still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members with their current roots and the size of their table entry, without the entries that have one root."""
    named = (members.drop("root", "size").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    apart = (named.groupBy("table").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
             .where("low != high").select("table", "size"))
    return materialize(members.sparkSession, named.join(apart, "table"), "members")


def possible_pairs(tiles: Column, percent: int, every: bool) -> Column:
    """Pairs of nodes with different roots whose sets can be alike, by their sizes and folds.

    A tile has one block of nodes, to compare with each other, or two, to
    compare the first with the second. All pairs left out are certain not to be
    alike. Without ``every``, each node of the first block gets its likeliest
    partner only.
    """

    @F.arrow_udf(PAIRS)
    def of(tiles: pa.Array) -> pa.Array:
        blocks = tiles.flatten()
        sides, bounds = (np.asarray(lists.offsets) - lists.offsets[0].as_py() for lists in (tiles, blocks))
        nodes, roots, sizes, folds = blocks.flatten().flatten()
        nodes, roots, sizes = (np.asarray(column) for column in (nodes, roots, sizes))
        folds = np.frombuffer(b"".join(folds.to_pylist()), np.uint8).reshape(len(nodes), FOLDED // 8)
        found, ends = [], [0]
        for begin, end in zip(sides[:-1], sides[1:]):
            a, b = (slice(bounds[side], bounds[side + 1]) for side in (begin, end - 1))
            signs = [np.unpackbits(folds[side], axis=1).astype(np.float32) * 2 - 1 for side in ((a,) if a == b else (a, b))]
            apart = np.maximum((FOLDED - signs[0] @ signs[-1].T) / 2, np.abs(sizes[a, None] - sizes[None, b]))
            total = sizes[a, None] + sizes[None, b]
            can = ((100 + percent) * (total - apart) >= 2 * percent * total) & (roots[a, None] != roots[None, b])
            if every:
                x, y = np.nonzero(np.triu(can) if a == b else can)
            else:
                x = np.flatnonzero(can.any(axis=1))
                y = np.where(can[x], apart[x] / total[x], 2).argmin(axis=1)
            found.append(np.stack([nodes[a][x], nodes[b][y]]))
            ends.append(ends[-1] + len(x))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["node", "leader"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return of(tiles)


def _uncompared(members: DataFrame, sets: DataFrame, percent: int, every: bool) -> DataFrame:
    """``node, leader`` for nodes that share a table entry, have different roots and can be alike.

    Entries are cut into blocks, and every two blocks of an entry meet in a
    tile of their own, so that a large entry is spread over many tasks.
    """
    parts = F.ceil(F.col("size") / BLOCK)
    blocks = (members.join(sets.select("node", "folds"), "node")
              .groupBy("table", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).alias("part"))
              .agg(F.collect_list(F.struct("node", "root", "n_shingles", "folds")).alias("block")))
    blocks = materialize(members.sparkSession, blocks, "blocks")
    met = (blocks.where("parts > 1").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
           .groupBy("table", F.least("part", "other"), F.greatest("part", "other")).agg(F.collect_list("block").alias("tile")))
    tiles = blocks.where("parts = 1").select(F.array("block").alias("tile")).union(met.select("tile"))
    return tiles.select(F.explode(possible_pairs(F.col("tile"), percent, every)).alias("pair")).select("pair.*").distinct()


def link_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate component of every document.

    A document's set holds the distinct runs of ``length`` words (A-Z in lower
    case, split at ASCII white space); fewer words are one run. Two documents
    are linked if their sets share at least ``percent`` of their union.

    Tables are keyed by pairs of half keys, one from each of two collections,
    so 64 tables need 32 minhashes instead of 256. Two sets with similarity s
    miss each other with chance 1 - (1 - (1 - s²)⁸)², which is 0.0006 at 0.8.

    Documents with one set are linked at once and go on as one node. First each
    node is compared, on full sets, with one central node, that which shares most
    table entries with it. Entries whose nodes then belong together are dropped. In the rest
    each node is compared with its likeliest partner in another component,
    for as long as that finds links; so a group of n copies costs a few
    comparisons for each copy, not all n² pairs. At last all pairs are compared
    that share an entry and are still in different components. Only pairs whose
    sizes, or sets folded to bits, prove that they can't be linked are left
    out, so no link between nodes of one table entry is missed.

    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the
    least ``doc_id`` reachable over links, ``kept`` marks the document with that
    id. NULL, empty and blank texts have an empty set and are linked with
    nothing. Repeated rows of one id agree. A component whose ids are all NULL
    has a NULL ``component_id`` and is kept. Sets are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("_id"), F.xxhash64("text").alias("_text"))
    sketches = materialize(spark, keyed.select("doc_id", "_id", "_text", sketch(F.col("text"), length).alias("s"))
                           .select("doc_id", "_id", "_text", "s.*"), "sketches")
    filled = sketches.where("n_shingles > 0").withColumnRenamed("set_key", "node")
    first = filled.groupBy("node").agg(F.min(F.struct("_id", "_text")).alias("f")).select("node", "f.*")
    nodes = filled.join(first, ["node", "_id", "_text"], "left_semi").dropDuplicates(["node"])
    members = _shared_tables(nodes)
    sets = materialize(spark, keyed.join(first.join(members.select("node").distinct(), "node"), ["_id", "_text"])
                       .select("node", packed_set(F.col("text"), length).alias("s")).select("node", "s.*"), "sets")
    # One comparison for each node, with the leader it shares most table entries with, links most copies.
    best = members.groupBy("table").agg(F.max_by(F.struct("node", "n_shingles"), F.struct("weight", "node")).alias("l"))
    met = (members.join(best, "table").where("node != l.node").where(_sizes_fit(percent))
           .groupBy("node", F.col("l.node").alias("leader")).agg(F.count("*").alias("shared")))
    nearest = met.groupBy("node").agg(F.max_by("leader", F.struct("shared", "leader")).alias("leader"))
    links = _alike(nearest, sets, percent)
    roots, every = component_roots(links), False
    members = _still_apart(members.drop("weight"), roots)
    while not members.isEmpty():
        found = _alike(_uncompared(members, sets, percent, every), sets, percent)
        none = found.isEmpty()
        if not none:
            links = links.union(found)
            roots = component_roots(links)
        if every:
            break
        every = none
        members = members if none else _still_apart(members, roots)
    sketches = sketches.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = sketches.withColumn("root", F.coalesce("root", "set_key"))
    least = (placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least")))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (placed.join(least, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document on four-word shingles."""
    return link_near_duplicates(corpus_table(spark, root, "documents"), length=4)
