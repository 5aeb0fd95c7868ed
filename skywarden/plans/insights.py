"""Insight jobs over the stored star schema.

Every job takes ``(spark, root)`` plus optional parameters and returns a
DataFrame; ``root`` is the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import defaults
from ..functions import numeric as nf
from ..functions import timefns as tf
from ..operators import insights as ops
from ..operators import joins as jn
from ..operators import series
from ..session import use_utc
from ..sources import tables as src

TS = "observation_timestamp"


def _week_facts(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Stored readings, pruned to the days of last calendar week when laid out by date."""
    start, end = tf.last_week_bounds(as_of)
    return src.fact_observation(spark, root, since=start, until=end)


def _trailing_facts(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Stored readings, pruned to the trailing window's days when laid out by date."""
    return src.fact_observation(spark, root, since=tf.trailing_start(as_of))


def avg_temperature_last_week(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Unrounded mean temperature of the previous calendar week, every station.

    A station appears when it has at least one reading in the week, even if all
    its temperatures are NULL (then the mean is NULL).
    """
    use_utc(spark)
    week = ops.last_week_temperature(_week_facts(spark, root, as_of), as_of)
    return (ops.label_stations(week, src.dim_station(spark, root))
            .select("station_id", "station_name", F.col("avg_exact").alias("avg_temperature")))


def station_avg_temperature(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last calendar week's mean, rounded half away from zero, for each requested id."""
    use_utc(spark)
    wanted = ops.requested_stations(src.load_requests(spark, root), src.dim_station(spark, root))
    week = ops.last_week_temperature(_week_facts(spark, root, as_of), as_of)
    return (week.join(wanted, "station_sk")
            .select("station_id", "station_name",
                    F.col("avg_rounded").cast("decimal(7,2)").alias("avg_temperature")))


def max_wind_speed_change(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Largest signed wind-speed rise over the trailing seven days, every station."""
    use_utc(spark)
    wind = ops.max_wind_change(_trailing_facts(spark, root, as_of), as_of)
    return (ops.label_stations(wind, src.dim_station(spark, root))
            .select("station_id", "station_name", "max_wind_speed_change"))


def station_max_wind_speed_change(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Trailing seven-day maximum wind-speed rise for each requested id.

    Facts are restricted to the requested stations before the window runs;
    Catalyst cannot push a station filter below a window by itself.
    """
    use_utc(spark)
    wanted = ops.requested_stations(src.load_requests(spark, root), src.dim_station(spark, root))
    fact = _trailing_facts(spark, root, as_of).join(wanted.select("station_sk"), "station_sk",
                                                     "left_semi")
    wind = ops.max_wind_change(fact, as_of)
    return wind.join(wanted, "station_sk").select("station_id", "station_name", "max_wind_speed_change")


def station_insights(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                     target: str | None = None) -> DataFrame:
    """Both insights for every dimension row, with found flags; optionally written to ``target``."""
    use_utc(spark)
    dim = src.dim_station(spark, root)
    week = ops.last_week_temperature(_week_facts(spark, root, as_of), as_of).select(
        "station_sk", "avg_rounded")
    wind = ops.max_wind_change(_trailing_facts(spark, root, as_of), as_of)
    out = (dim.select("station_sk", "station_id", "station_name")
           .join(week.withColumn("_avg", F.lit(True)), "station_sk", "left")
           .join(wind.withColumn("_wind", F.lit(True)), "station_sk", "left")
           .select("station_sk", "station_id", "station_name",
                   F.coalesce("_avg", F.lit(False)).alias("avg_found"),
                   F.col("avg_rounded").cast("decimal(7,2)").alias("avg_temperature"),
                   F.coalesce("_wind", F.lit(False)).alias("wind_found"),
                   "max_wind_speed_change"))
    if target is None:
        return out
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def insight_report(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Per distinct requested id, both insights with flags that tell "no row" from NULL."""
    use_utc(spark)
    start, _ = tf.last_week_bounds(as_of)
    since = F.least(start, tf.trailing_start(as_of))
    return ops.insight_report(src.load_requests(spark, root), src.dim_station(spark, root),
                              src.fact_observation(spark, root, since=since), as_of)


def wind_change_top_stations(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                             k: int = 10) -> DataFrame:
    """The ``k`` stations with the largest trailing wind-speed rise, ranked 1..k.

    Ties go to the smaller station id. ``orderBy().limit()`` runs as a
    per-partition top-k followed by a merge of ``k`` rows per partition.
    """
    ranked = (max_wind_speed_change(spark, root, as_of)
              .orderBy(F.col("max_wind_speed_change").desc(), F.col("station_id").asc())
              .limit(k))
    order = Window.orderBy(F.col("max_wind_speed_change").desc(), F.col("station_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "station_id", "station_name", "max_wind_speed_change")


def wind_rise_events(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                     threshold: str = "20.00") -> DataFrame:
    """Every consecutive pair of kept wind readings rising by at least ``threshold``."""
    use_utc(spark)
    changes = ops.trailing_wind_changes(_trailing_facts(spark, root, as_of), as_of)
    rises = changes.where(F.col("change") >= F.lit(threshold).cast("decimal(6,2)"))
    return (rises.join(src.dim_station(spark, root).select("station_sk", "station_id"), "station_sk")
            .select("station_id", F.col(f"previous_{TS}").alias("from_at"), F.col(TS).alias("to_at"),
                    F.col("change").cast("decimal(6,2)").alias("change")))


def temperature_extremes_last_week(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last calendar week's lowest and highest temperature and the first instant of each."""
    use_utc(spark)
    week = ops.last_week_readings(_week_facts(spark, root, as_of), as_of).where(
        F.col("temperature").isNotNull())
    low = F.min(F.struct(F.col("temperature").alias("t"), F.col(TS).alias("at")))
    high = F.min(F.struct((-F.col("temperature")).alias("t"), F.col(TS).alias("at")))
    ext = week.groupBy("station_sk").agg(low.alias("lo"), high.alias("hi"))
    return (ext.join(src.dim_station(spark, root).select("station_sk", "station_id"), "station_sk")
            .select("station_id",
                    F.col("lo.t").cast("decimal(5,2)").alias("min_temperature"),
                    F.col("lo.at").alias("min_at"),
                    (-F.col("hi.t")).cast("decimal(5,2)").alias("max_temperature"),
                    F.col("hi.at").alias("max_at")))


def approx_temperature_quantiles(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of last week's temperatures per station.

    ``percentile_approx`` merges mergeable sketches, so a station with many
    readings is summarised in every task before one small shuffle.
    """
    use_utc(spark)
    week = ops.last_week_readings(_week_facts(spark, root, as_of), as_of).where(
        F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (week.groupBy("station_sk")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("station_sk", "n_values",
                    F.col("_q")[0].cast("decimal(5,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(5,2)").alias("p95")))


def join_fact_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row labelled with its station's natural id and current name."""
    fact = src.fact_observation(spark, root)
    dim = src.dim_station(spark, root)
    return jn.with_station(fact, dim, ["station_id", "station_name"]).select(
        "station_sk", "station_id", "station_name", TS, "temperature", "wind_speed", "humidity")


def join_time_range(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Fact rows inside the previous calendar week, both bounds inclusive, with the bounds."""
    use_utc(spark)
    start, end = tf.last_week_bounds(as_of)
    return (_week_facts(spark, root, as_of).where(F.col(TS).between(start, end))
            .select("station_sk", TS, "temperature",
                    start.alias("week_start"), end.alias("week_end")))


def filter_trailing_window(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Readings from ``as_of`` - 7 days on, no upper bound, with a non-NULL wind speed."""
    use_utc(spark)
    return ops.trailing_wind_readings(_trailing_facts(spark, root, as_of), as_of).select(
        "station_sk", TS, "wind_speed")


def lag_previous(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Each kept trailing wind reading paired with the previous kept one and the change."""
    use_utc(spark)
    changes = ops.trailing_wind_changes(_trailing_facts(spark, root, as_of), as_of)
    return changes.select("station_sk", TS, "wind_speed",
                          F.col("previous_wind_speed").alias("previous_wind_speed"),
                          F.col("change").cast("decimal(6,2)").alias("change"))


def decimal_difference(spark: SparkSession, root: str) -> DataFrame:
    """Signed difference to the immediately preceding stored row, both wind speeds non-NULL.

    Unlike the trailing-window change, a NULL reading breaks the chain.
    """
    fact = src.fact_observation(spark, root).select("station_sk", TS, "wind_speed")
    paired = series.with_previous(fact, "station_sk", TS, ["wind_speed"])
    return (paired.where(F.col("wind_speed").isNotNull() & F.col("previous_wind_speed").isNotNull())
            .select("station_sk", TS,
                    (F.col("wind_speed") - F.col("previous_wind_speed")).cast("decimal(6,2)")
                    .alias("difference")))


def avg_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Mean of all stored temperatures per station, exact and rounded half away from zero."""
    sums = ops.temperature_sums(src.fact_observation(spark, root))
    return (ops.label_stations(sums, src.dim_station(spark, root))
            .select("station_id", "station_name", "n_rows", "n_temperature",
                    nf.exact_mean(F.col("sum_cents"), F.col("n_temperature")).alias("avg_temperature"),
                    nf.mean_half_away(F.col("sum_cents"), F.col("n_temperature")).alias("avg_rounded")))


def max_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Largest wind speed and temperature extremes per station over the whole history."""
    return (src.fact_observation(spark, root).groupBy("station_sk")
            .agg(F.max("wind_speed").alias("max_wind_speed"),
                 F.max("temperature").alias("max_temperature"),
                 F.min("temperature").alias("min_temperature")))


def round_decimal(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last week's mean per station from integer hundredths, rounded half away from zero."""
    use_utc(spark)
    week = ops.last_week_temperature(_week_facts(spark, root, as_of), as_of)
    return week.select("station_sk", F.col("sum_cents").cast("long").alias("sum_cents"),
                       F.col("n_temperature").alias("n"),
                       F.col("avg_rounded").cast("decimal(7,2)").alias("rounded"))


def filter_station(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows whose id a request names (white space stripped, exact and case-sensitive)."""
    return ops.requested_stations(src.load_requests(spark, root), src.dim_station(spark, root)).select(
        "station_sk", "station_id", "station_name")


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings with a wind speed: the rows the wind-change pairing starts from."""
    return src.fact_observation(spark, root).where(F.col("wind_speed").isNotNull()).select(
        "station_sk", TS, "wind_speed")
