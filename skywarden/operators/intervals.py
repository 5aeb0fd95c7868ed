"""Joining instants to the intervals that hold them, by bins of time.

A join on ``start <= at AND at <= end`` alone compares every row of one side
with every row of the other. Here each interval is laid out over the bins of
time it touches, a long one over many, and an instant looks only among the
intervals of its own bin. That is an ordinary equality join, which Spark can
shuffle, broadcast or split where a bin or a key is busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import timefns as tf


def join_intervals(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str,
                   bin_micros: int, on: list[str] | None = None) -> DataFrame:
    """Each row of ``points`` with every row of ``intervals`` whose bounds, both inclusive, hold ``at``.

    ``on`` names columns that must be equal as well. Bounds and instants that are
    NULL match nothing, nor does an interval that ends before it starts. A pair
    comes once, as an instant lies in one bin. Bins about as wide as a usual
    interval keep both the copies and the comparisons few.
    """
    def number(instant):
        return F.floor(tf.micros(instant) / F.lit(bin_micros)).cast("long")

    keys = [*(on or []), "_bin"]
    laid_out = (intervals.where(F.col(start) <= F.col(end))
                .withColumn("_bin", F.explode(F.sequence(number(start), number(end)))))
    return (points.withColumn("_bin", number(at)).join(laid_out, keys)
            .where(F.col(at).between(F.col(start), F.col(end))).drop("_bin"))
