"""Forecasts of the coming day, from each station's usual day and its latest departures from it.

All readings are first averaged per station and hour, counted back from the
cutoff, so that what follows works on at most 24 rows per station and day. The
usual day of a station is its mean by hour over the last week. How far
yesterday's departures from it carry over is learned from all stations
together: the same forecast is made for each of the days before the cutoff,
where the outcome is known, and least squares weigh the departures.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from ..functions import timefns as tf
from ..session import materialize

TS = "observation_timestamp"
USUAL_DAYS = 7
TRAINING_DAYS = 14
# A reading tells about the hours next to its own as well; many stations report every three hours only.
HOUR_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}
LATEST_HOURS = 3
DEPARTURES = ["day_off", "hour_off", "latest_off"]
RIDGE = 1e-3  # for each training row; keeps weights small where departures say little


def _hours(readings: DataFrame, cutoff) -> DataFrame:
    """``station_sk, day, hour, t``: mean temperature by hour; day 1 and hour 23 end at the cutoff."""
    back = F.floor((tf.micros(tf.instant(cutoff)) - tf.micros(TS) - 1) / F.lit(tf.MICROS_PER_HOUR))
    return (readings.where((F.col(TS) < tf.instant(cutoff)) & F.col("temperature").isNotNull())
            .select("station_sk", (F.floor(back / 24) + 1).cast("int").alias("day"), (23 - back % 24).cast("int").alias("hour"),
                    F.col("temperature").cast("double").alias("t"))
            .groupBy("station_sk", "day", "hour").agg(F.avg("t").alias("t")))


def _expected(hours: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """``usual`` and the departures for each hour of the target days, from the week before each, and ``t``, what came.

    Target day 0 is the one after the cutoff. A departure that nothing is known of is 0.
    All hours of a station are brought together once, before they are repeated for
    each target day; every step after that stays within the station.
    """
    target = ["station_sk", "target"]
    ahead = F.sequence(F.greatest(F.col("day") - USUAL_DAYS, F.lit(first_day)), F.least(F.col("day"), F.lit(last_day)))
    known = (hours.where(F.col("day").between(first_day, last_day + USUAL_DAYS)).repartition("station_sk")
             .select("*", F.explode(ahead).alias("target")))
    past = F.when(F.col("day") > F.col("target"), F.col("t"))
    by_hour = known.groupBy(*target, "hour").agg(
        F.coalesce(F.sum(past), F.lit(0.0)).alias("sum"), F.count(past).alias("n"),
        F.max(F.when(F.col("day") == F.col("target") + 1, F.col("t"))).alias("yesterday"),
        F.max(F.when(F.col("day") == F.col("target"), F.col("t"))).alias("t"))
    days = (by_hour.groupBy(*target).agg(F.sum("sum").alias("_sum"), F.sum("n").alias("_n"), F.map_from_entries(F.collect_list(
        F.struct("hour", F.struct("sum", "n", "yesterday", "t")))).alias("_hours")).where("_n > 0"))

    def weighted(part: str):
        return sum(F.coalesce(F.try_element_at("_hours", F.pmod(F.col("hour") - step, F.lit(24)))[part], F.lit(0)) * float(w) for step, w in HOUR_WEIGHTS.items())

    same = F.try_element_at("_hours", F.col("hour"))
    usual = F.coalesce(weighted("sum") / F.nullif(weighted("n"), F.lit(0.0)), F.col("_sum") / F.col("_n"))
    off = (days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
           .select(*target, "hour", usual.alias("usual"), same["yesterday"].alias("_yesterday"), same["t"].alias("t"))
           .withColumn("hour_off", F.col("_yesterday") - F.col("usual")))
    day = Window.partitionBy(*target)
    off = off.withColumns({"day_off": F.avg("hour_off").over(day),
                           "latest_off": F.avg(F.when(F.col("hour") >= 24 - LATEST_HOURS, F.col("hour_off"))).over(day)})
    return off.select(*target, "hour", "usual", "t", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in DEPARTURES))


def _carry_over(known: DataFrame) -> list[float]:
    """Weight of each departure by least squares; only their sums of products reach the driver."""
    terms = [*(F.col(c) for c in DEPARTURES), F.col("t") - F.col("usual")]
    sums = known.agg(F.count(F.lit(1)), *(F.sum(a * b) for a in terms[:-1] for b in terms)).first()
    if not sums[0]:
        return [0.0] * len(DEPARTURES)
    table = np.array(sums[1:], dtype=float).reshape(len(DEPARTURES), len(terms))
    return np.linalg.solve(table[:, :-1] + RIDGE * sums[0] * np.eye(len(DEPARTURES)), table[:, -1]).tolist()


def day_ahead(readings: DataFrame, cutoff) -> DataFrame:
    """``station_sk, hour_start, temperature`` for the 24 hours from ``cutoff`` on.

    Stations without a temperature in the week before get no forecast. Readings
    from ``cutoff`` on have no influence.
    """
    hours = materialize(readings.sparkSession, _hours(readings, cutoff), "hours")
    weights = _carry_over(_expected(hours, 1, TRAINING_DAYS).where("t is not null"))
    forecast = F.col("usual")
    for name, weight in zip(DEPARTURES, weights):
        forecast = forecast + F.lit(weight) * F.col(name)
    start = F.timestamp_micros(F.lit(tf.to_micros(cutoff)) + F.col("hour") * F.lit(tf.MICROS_PER_HOUR))
    return _expected(hours, 0, 0).select("station_sk", start.alias("hour_start"), forecast.alias("temperature"))
