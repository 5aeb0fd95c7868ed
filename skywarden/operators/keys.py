"""Key assignment and key constraints, expressed as DataFrame jobs.

Parquet tables hold no identity columns or constraints, so the guarantees of
the stored schema are checked and produced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import materialize


def dense_positions(df: DataFrame, order_col: str, parts: int) -> DataFrame:
    """Add ``_position`` (1..n): the rank of each row by ``order_col`` (values unique).

    The rows are range-partitioned, ranked inside each range, and shifted by
    the sizes of the ranges before them. Only one row per range travels to a
    single task, so no task ever sees all rows. The global rank does not
    depend on where the range boundaries fall.
    """
    # Stored, as boundaries are sampled: computed twice they could differ and repeat ranks.
    ranged = materialize(df.sparkSession, df.repartitionByRange(max(1, parts), order_col)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per range: bounded by the partition count, safe to broadcast.
    return (local.join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_offset") + F.col("_local")).alias("_position")))


def assign_surrogate_keys(new_ids: DataFrame, dim: DataFrame, parts: int,
                          id_col: str = "station_id", key_col: str = "station_sk") -> DataFrame:
    """Give each id in ``new_ids`` (distinct, absent from ``dim``) a new key.

    Keys follow the largest stored key in id order, so they are unique, never
    reuse a stored key, and come out the same on a re-run with the same inputs.
    """
    base = dim.agg(F.max(key_col)).first()[0] or 0
    ranked = dense_positions(new_ids.select(id_col), id_col, parts)
    return ranked.select(id_col, (F.lit(base) + F.col("_position")).cast("long").alias(key_col))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with ``n_rows``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def orphans(fact: DataFrame, dim: DataFrame, key: str = "station_sk") -> DataFrame:
    """Fact keys missing from the dimension, with ``n_rows`` fact rows each.

    Facts are pre-aggregated per key before the anti join, so only one row per
    key crosses the shuffle.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_key.join(dim.select(key), key, "left_anti")
