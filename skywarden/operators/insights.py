"""Station insights as DataFrame operators over the fact and dimension tables.

* Last-week mean temperature: readings in the previous calendar week, both
  Monday midnights included, averaged without time weighting.
* Wind-speed change: the largest signed rise between consecutive non-NULL
  wind readings from ``as_of`` minus 7 days on, with no upper bound.

Both aggregate per ``station_sk`` first (partial aggregation keeps the shuffle
to one row per station and task) and join the dimension last, on a table with
one row per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import numeric as nf
from ..functions import timefns as tf
from . import series

TS = "observation_timestamp"


def last_week_readings(fact: DataFrame, as_of) -> DataFrame:
    """Fact rows of the calendar week before ``as_of``'s week, bounds inclusive."""
    start, end = tf.last_week_bounds(as_of)
    return fact.where(F.col(TS).between(start, end))


def temperature_sums(readings: DataFrame, key: str = "station_sk") -> DataFrame:
    """Per key: row count, non-NULL temperature count and their sum in hundredths."""
    return (readings.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("temperature").alias("n_temperature"),
                 F.coalesce(F.sum(nf.to_cents(F.col("temperature"))), F.lit(0)).alias("sum_cents")))


def last_week_temperature(fact: DataFrame, as_of) -> DataFrame:
    """``station_sk, n_rows, n_temperature, sum_cents, avg_exact, avg_rounded``."""
    sums = temperature_sums(last_week_readings(fact, as_of))
    return (sums.withColumn("avg_exact", nf.exact_mean(F.col("sum_cents"), F.col("n_temperature")))
            .withColumn("avg_rounded", nf.mean_half_away(F.col("sum_cents"), F.col("n_temperature"))))


def trailing_wind_readings(fact: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Readings from ``as_of`` - ``days`` on (no upper bound) with a wind speed."""
    return fact.where((F.col(TS) >= tf.trailing_start(as_of, days)) & F.col("wind_speed").isNotNull())


def trailing_wind_changes(fact: DataFrame, as_of) -> DataFrame:
    """Each kept wind reading after the first, with the previous one and the change."""
    kept = trailing_wind_readings(fact, as_of).select("station_sk", TS, "wind_speed")
    return series.consecutive_changes(kept, bucket_micros=tf.MICROS_PER_HOUR)


def max_wind_change(fact: DataFrame, as_of) -> DataFrame:
    """``station_sk, max_wind_speed_change`` for stations with two or more kept readings."""
    return (trailing_wind_changes(fact, as_of).groupBy("station_sk")
            .agg(F.max("change").cast("decimal(6,2)").alias("max_wind_speed_change")))


def label_stations(per_station: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join to the dimension for the natural id and current name."""
    return per_station.join(dim.select("station_sk", "station_id", "station_name"), "station_sk")


def requested_stations(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct requested ids (white space stripped, blanks dropped) matched exactly to stations."""
    from ..functions.text import strip_space
    ids = (requests.select(strip_space("station_id").alias("station_id"))
           .where(F.col("station_id") != "").distinct())
    return dim.select("station_sk", "station_id", "station_name").join(ids, "station_id", "left_semi")


def normalized_request_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-blank requested ids, Unicode white space stripped, case kept."""
    from ..functions.text import strip_space
    return (requests.select(strip_space("station_id").alias("station_id"))
            .where(F.col("station_id") != "").distinct())


def insight_report(requests: DataFrame, dim: DataFrame, fact: DataFrame, as_of) -> DataFrame:
    """Per distinct requested id: both insights and flags telling "no result" from NULL.

    ``avg_temperature`` is last week's mean rounded half away from zero;
    ``max_wind_speed_change`` is the trailing seven-day maximum rise.
    """
    ids = normalized_request_ids(requests)
    wanted = dim.select("station_sk", "station_id").join(ids, "station_id", "left_semi")
    week = (last_week_temperature(fact, as_of).join(wanted, "station_sk")
            .select("station_id", F.lit(True).alias("avg_found"),
                    F.col("avg_rounded").cast("decimal(7,2)").alias("avg_temperature")))
    wind = (max_wind_change(fact.join(wanted.select("station_sk"), "station_sk", "left_semi"), as_of)
            .join(wanted, "station_sk")
            .select("station_id", F.lit(True).alias("wind_found"), "max_wind_speed_change"))
    return (ids.join(week, "station_id", "left").join(wind, "station_id", "left")
            .select("station_id",
                    F.coalesce("avg_found", F.lit(False)).alias("avg_found"), "avg_temperature",
                    F.coalesce("wind_found", F.lit(False)).alias("wind_found"),
                    "max_wind_speed_change"))
