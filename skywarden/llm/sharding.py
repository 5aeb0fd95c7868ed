"""Contiguous shards of nearly equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .running_totals import with_running_totals
from .tables import corpus_table

ROW_OVERHEAD = 16  # bytes a stored row takes besides its text


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document.

    Documents are ordered by a hash of their text, then by id, which spreads
    sources and languages evenly and puts equal texts side by side. That
    order is cut where the running byte total passes each multiple of
    ``total / shards``, so a shard differs from the target by less than one
    document at either end. Only ids, sizes and hashes are shuffled.

    Returns ``doc_id, size, text_crc32, shard, slot, _row``: ``size`` is the
    UTF-8 length of the text plus 16, ``slot`` counts from 0 without gaps in
    each shard, ``_row`` is a hash of id and text. A NULL text has no bytes and the checksum of an empty text.
    Repeated rows are placed one by one. Rows equal in id and text share their
    range of the order, so neither may hold a large share of the table.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("_row"))
    return _cut(sized, shards)


def _cut(sized: DataFrame, shards: int) -> DataFrame:
    placed = with_running_totals(sized, ["text_hash", "doc_id"], {"bytes_before": "size", "rows_before": F.lit(1)})
    total = placed.agg(F.max(F.col("bytes_before") + F.col("size"))).first()[0] or 1
    cut = placed.withColumn("shard", F.expr(f"cast((bytes_before * {shards}D) / {total}D as int)"))
    cut = cut.withColumn("shard", F.least("shard", F.lit(shards - 1)))
    first = cut.groupBy(F.col("shard").alias("_shard")).agg(F.min("rows_before").alias("_first"))
    return (cut.join(F.broadcast(first), F.col("shard") == F.col("_shard"))  # a row for each shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("_first")).alias("slot"), "_row"))


def sharded_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the ``shard`` and ``slot`` of every row.

    Rows equal in id and text get one place each, far from each other, so that
    repeats of a document don't follow one another in training; their other
    columns are taken from one of them. Texts are shuffled once. Columns
    already called ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.xxhash64("doc_id", text).alias("_row")]
    bytes_of = text.cast("binary")
    counted = docs.select(*keys, (F.octet_length(bytes_of) + ROW_OVERHEAD).cast("long").alias("size"), F.xxhash64(bytes_of).alias("_hash"))
    counted = counted.groupBy("_id", "_row", "size", "_hash").agg(F.count("*").alias("_n"))
    turn = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_turn")
    sized = counted.select("*", turn).select(
        F.col("_id").alias("doc_id"), "size", F.lit(0).alias("text_crc32"), "_row",
        F.when(F.col("_turn") == 1, F.col("_hash")).otherwise(F.xxhash64("_hash", "_turn")).alias("text_hash"))
    places = _cut(sized, shards).select(F.col("doc_id").alias("_id"), "_row", "shard", "slot")
    texts = docs.select(*keys, F.struct("*").alias("_kept")).dropDuplicates(["_id", "_row"])
    return (texts.join(places, ["_id", "_row"])
            .select(*(F.col("_kept")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's place in ``shards`` shards of nearly equal bytes."""
    placed = assign_shards(corpus_table(spark, root, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
