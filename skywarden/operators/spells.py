"""Spells: runs of consecutive readings with the same value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import timefns as tf


def constant_spells(readings: DataFrame, key: str, ts: str, measures: list[str], min_hours: float, min_readings: int) -> DataFrame:
    """``key, measure, started_at, ended_at, n_readings, value, ongoing`` of every long spell.

    A spell is a longest possible run of consecutive readings of one key with one
    value, NULL equal to NULL. It counts with at least ``min_readings`` and with
    ``min_hours`` or more from its first reading to its last. ``ongoing`` spells
    hold the key's latest reading. ``(key, ts)`` must be unique.

    Spells are first found within UTC days, so a busy key fills many tasks. Only
    those that touch an end of their day can go on in another; of the rest, the
    short ones go at once, at the reading that ends them. What remains is a few
    rows per key and day, which are put together in time order.
    """
    least = int(min_hours * tf.MICROS_PER_HOUR)
    long_enough = (F.col("n_readings") >= min_readings) & (tf.micros("ended_at") - tf.micros("started_at") >= least)
    day = Window.partitionBy(key, "_day").orderBy(ts)
    marked = readings.select(key, ts, *measures, tf.utc_date(ts).alias("_day")).withColumns({
        "_place": F.row_number().over(day), "_last": F.lead(ts).over(day).isNull(),
        **{f"_before_{m}": F.lag(m).over(day) for m in measures}, **{f"_after_{m}": F.lead(m).over(day) for m in measures}})
    begins = {m: (F.col("_place") == 1) | ~F.col(m).eqNullSafe(F.col(f"_before_{m}")) for m in measures}
    marked = marked.withColumns({f"_first_{m}": F.last(F.when(begins[m], F.struct(F.col(ts).alias("at"), F.col("_place").alias("place"))), ignorenulls=True)
                                 .over(day.rowsBetween(Window.unboundedPreceding, 0)) for m in measures})

    def ended(m: str):
        """The spell that ends with this reading, if one does and it may count."""
        first = F.col(f"_first_{m}")
        n = F.col("_place") - first["place"] + 1
        kept = (first["place"] == 1) | F.col("_last") | ((n >= min_readings) & (tf.micros(ts) - tf.micros(first["at"]) >= least))
        return F.when((F.col("_last") | ~F.col(m).eqNullSafe(F.col(f"_after_{m}"))) & kept, F.struct(
            F.lit(m).alias("measure"), F.col(m).alias("value"), (first["place"] == 1).alias("opens"), first["at"].alias("started_at"), n.cast("long").alias("n_readings")))

    within = (marked.select(key, "_day", F.col(ts).alias("ended_at"), F.explode(F.array_compact(F.array(*map(ended, measures)))).alias("_m"))
              .select(key, "_day", "ended_at", "_m.*"))

    order = Window.partitionBy(key, "measure").orderBy("started_at")
    goes_on = F.col("opens") & F.col("value").eqNullSafe(F.lag("value").over(order)) & F.lag("_day").over(order).isNotNull()
    joined = within.withColumn("_new", (~goes_on).cast("int")).withColumn("_run", F.sum("_new").over(order))
    latest = F.max("ended_at").over(Window.partitionBy(key, "measure"))
    return (joined.withColumn("_latest", latest).groupBy(key, "measure", "_run", "value", "_latest")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_readings").alias("n_readings"))
            .where(long_enough)
            .select(key, "measure", "started_at", "ended_at", "n_readings", "value", (F.col("ended_at") == F.col("_latest")).alias("ongoing")))
