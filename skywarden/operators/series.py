"""Pairing each reading with the previous one of its station, skew-safe.

A plain ``lag`` over ``Window.partitionBy(station)`` sends every reading of a
station to one task, and one high-rate station can hold a large share of all
rows. Here the window is partitioned by ``(station, time bucket)``, so a hot
station spreads over many tasks. The first reading of each bucket then takes
its predecessor from the last reading of the nearest earlier bucket, found on
a small table with one row per station and non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import timefns as tf

DEFAULT_BUCKET_MICROS = tf.MICROS_PER_DAY


def with_previous(df: DataFrame, key: str | list[str], ts: str, values: list[str],
                  bucket_micros: int = DEFAULT_BUCKET_MICROS,
                  prefix: str = "previous_") -> DataFrame:
    """Add ``previous_<ts>`` and ``previous_<value>`` of the preceding row of the same key.

    ``key`` is one column or several. Rows must be unique per ``(key, ts)``.
    The first row of each key gets NULLs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    bucket = "_bucket"
    cols = [ts, *values]
    x = df.withColumn(bucket, tf.floor_to(ts, bucket_micros))
    w = Window.partitionBy(*keys, bucket).orderBy(ts)
    inner = x
    for c in cols:
        inner = inner.withColumn(f"_in_{c}", F.lag(c).over(w))

    # Last reading of every (key, bucket): partial aggregation keeps this small.
    # One max_by per column keeps fixed-width buffers, so it runs as a hash aggregate.
    tails = (x.groupBy(*keys, bucket)
             .agg(F.max(ts).alias(ts), *[F.max_by(c, F.col(ts)).alias(c) for c in values])
             .select(*keys, bucket, F.struct(*cols).alias("_tail")))
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    tails = tails.select(*keys, bucket, F.lag("_tail").over(by_bucket).alias("_carry"))

    joined = inner.join(tails, [*keys, bucket], "left")
    first_in_bucket = F.col(f"_in_{ts}").isNull()
    out = joined
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")))
    return out.drop(bucket, "_carry", *[f"_in_{c}" for c in cols])


def consecutive_changes(readings: DataFrame, key: str | list[str] = "station_sk",
                        ts: str = "observation_timestamp", value: str = "wind_speed",
                        bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Each reading with the previous reading's value and the signed change.

    ``readings`` holds the rows to pair (already filtered); the first row of
    each key gives no output row. ``change`` is exact decimal subtraction.
    """
    keys = [key] if isinstance(key, str) else list(key)
    paired = with_previous(readings.select(*keys, ts, value), keys, ts, [value], bucket_micros)
    return (paired.where(F.col(f"previous_{ts}").isNotNull())
            .withColumn("change", F.col(value) - F.col(f"previous_{value}")))
