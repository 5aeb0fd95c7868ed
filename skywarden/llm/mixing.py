"""Mix sources to target weights by cutting a random order at exact budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .running_totals import with_running_totals
from .tables import corpus_table, word_count

WEIGHTS = (5, 2, 1)
SEED = 17


def source_targets(sizes: DataFrame, share: float, epochs: float, weights: tuple[int, ...]) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row for each source, with its ``source_size``. Sources,
    in code point order with NULL last, weigh ``weights`` in turn and divide
    ``share`` of all words. No source gives more than ``epochs`` times its
    size; what it can't give is divided again among the others by weight. With
    sources ordered by how soon they reach that limit, the first whose limit
    is not reached fixes the words per unit of weight for all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
            .withColumn("_limit", F.col("source_size") * float(epochs))
            .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) * float(share)
                                   - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest))
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level")))
                        .over(everything)["_level"])
            .select("source", "source_size", F.when(F.col("_level").isNull(), F.col("_limit")).otherwise(
                F.least(F.col("_limit"), F.col("_level") * F.col("_weight"))).alias("target")))


def draw_of(seed: int) -> Column:
    """Random but repeatable place of a document within its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(docs: DataFrame, share: float = 1.5, epochs: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
                seed: int = SEED) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes.

    Each source is put in the order of a seeded hash of its documents. As many
    whole passes over the source as fit its target take every document; a last
    pass takes documents from the front until the rest of the target is used
    up. A document on the border is taken if at least half of it fits, so a
    source misses its target by at most half a document. The order depends
    only on ids, texts and ``seed``, so reruns agree.

    Returns ``doc_id, size, source_size, target, taken, copies, source, draw``:
    ``copies`` is the number of times the document is in the mix. A NULL text has no
    words; documents without words are in every whole pass and count nothing.
    Repeated rows are drawn one by one. An empty table gives an empty mix.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        draw_of(seed).alias("draw"))
    placed = with_running_totals(sized, ["draw", "doc_id"], {"before": "size"}, within="source")
    sizes = placed.groupBy("source").agg(F.max(F.col("before") + F.col("size")).alias("source_size"))
    targets = source_targets(sizes, share, epochs, weights).withColumnRenamed("source", "_source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    left = F.col("target") - passes * F.col("source_size")
    more = (F.col("before") + F.col("size") / 2 <= left) & (F.col("size") > 0)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (passes + more.cast("long")).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies",
                    "source", "draw"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with each row as often as the mix of ``mix_sources`` takes it.

    Rows equal in id, text and source are repeated alike, as often as the one
    that is taken most.
    """
    key = ["_id", "_draw", "_source"]
    keyed = {"_id": F.coalesce("doc_id", F.lit(0)), "_source": F.coalesce("source", F.lit(""))}
    taken = (mix_sources(docs, **how).withColumnsRenamed({"draw": "_draw"}).withColumns(keyed)
             .groupBy(*key).agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    own = [value.alias(name) for name, value in {**keyed, "_draw": draw_of(how.get("seed", SEED))}.items()]
    rows = docs.select(*own, F.struct("*").alias("_kept")).join(taken, key)
    return rows.select("_kept", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_kept.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the default mix takes of every document."""
    return mix_sources(corpus_table(spark, root, "documents")).drop("source", "draw")
