"""Exact medians per key when one key may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import materialize

DIGIT_BITS = 16


def lower_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the middle of each key's values, the lower of two. Values are whole and not negative.

    Equal values are counted first. Then the range that holds the median is
    narrowed digit by digit, from the highest one on. Every round counts the
    digits of the values still in range, so a task gets at most one row per
    digit, never a key's values. Keys without a value are left out.
    """
    counts = rows.select(key, F.col(value).alias("_v")).where("_v is not null").groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(rows.sparkSession, counts, "counts")
    found = counts.groupBy(key).agg(F.floor((F.sum("_n") + 1) / 2).alias("_rank"), F.lit(0).cast("long").alias("_high"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        # A shift by 64 would be none at all, so the first round keeps every value.
        above = F.shiftright(F.shiftright("_v", shift), DIGIT_BITS) if shift + DIGIT_BITS < 64 else F.lit(0).cast("long")
        # Stored counts take far less room in files than in memory: merged, they are never sent whole to the driver.
        digits = (counts.hint("merge").join(found, key).where(above == F.col("_high"))
                  .groupBy(key, "_rank", F.shiftright("_v", shift).alias("_next")).agg(F.sum("_n").alias("_n")))
        upto = F.sum("_n").over(Window.partitionBy(key).orderBy("_next"))
        found = (digits.withColumn("_upto", upto)
                 .where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
                 .select(key, (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), F.col("_next").alias("_high")))
    return found.select(key, F.col("_high").alias("median"))
