"""Jobs over the whole stored history: backfills, summaries, activity and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import defaults, schemas
from ..functions import numeric as nf
from ..functions import timefns as tf
from ..operators import insights as ops
from ..operators import series
from ..session import scratch_path, use_utc
from ..sources import tables as src

TS = "observation_timestamp"


def weekly_avg_temperature_history(spark: SparkSession, root: str,
                                   target: str | None = None) -> DataFrame:
    """Last-week mean temperature for every calendar week of the stored history, per station.

    Each reading belongs to the week starting on its Monday; a reading at
    exactly Monday 00:00 also closes the previous week. Partial aggregation
    keeps a busy station's rows from meeting in one task. With ``target`` the
    table is written there partitioned by ``week_start``.
    """
    use_utc(spark)
    fact = src.fact_observation(spark, root)
    monday = tf.monday_of(TS)
    weeks = F.when(F.col(TS) == monday, F.array(monday, tf.shift(monday, days=-7))).otherwise(
        F.array(monday))
    per_week = (fact.select("station_sk", "temperature", F.explode(weeks).alias("week_start"))
                .groupBy("station_sk", "week_start")
                .agg(F.count(F.lit(1)).alias("n_readings"),
                     F.count("temperature").alias("_n"),
                     F.coalesce(F.sum(nf.to_cents(F.col("temperature"))), F.lit(0)).alias("_cents")))
    out = (ops.label_stations(per_week, src.dim_station(spark, root))
           .select("station_id", "week_start", "n_readings",
                   nf.mean_half_away(F.col("_cents"), F.col("_n")).alias("avg_temperature")))
    if target is None:
        return out
    out.write.mode("errorifexists").partitionBy("week_start").parquet(target)
    return spark.read.parquet(target).select("station_id", "week_start", "n_readings", "avg_temperature")


def daily_max_wind_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The trailing seven-day maximum wind rise per station as it stood at every midnight.

    With no upper bound, the readings kept at midnight ``d`` are all readings
    from ``d - 7 days`` on, so the answer is the largest change among pairs
    whose earlier reading is on or after that day: a suffix maximum over days.
    Pairs are computed once over the whole history, reduced to one row per
    station and day, and the suffix maximum runs on that small table.
    """
    use_utc(spark)
    fact = src.fact_observation(spark, root)
    kept = fact.where(F.col("wind_speed").isNotNull()).select("station_sk", TS, "wind_speed")
    pairs = series.consecutive_changes(kept)
    per_day = (pairs.groupBy("station_sk", tf.day_start(f"previous_{TS}").alias("day"))
               .agg(F.max("change").alias("day_max")))
    bounds = fact.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "station_sk bigint, as_of_day timestamp, "
                                         "max_wind_speed_change decimal(6,2)")
    first_day = tf.to_micros(bounds["lo"]) // tf.MICROS_PER_DAY + 1
    last_day = tf.to_micros(bounds["hi"]) // tf.MICROS_PER_DAY + 1
    # Every station with pairs gets the grid of days whose midnight + 7 days is reported.
    span = (per_day.select("station_sk").distinct()
            .select("station_sk", F.explode(F.sequence(
                F.lit(first_day - 7).cast("long"), F.lit(last_day).cast("long"))).alias("_d")))
    grid = span.select("station_sk", F.timestamp_micros(F.col("_d") * tf.MICROS_PER_DAY).alias("day"))
    suffix = Window.partitionBy("station_sk").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    filled = (grid.join(per_day, ["station_sk", "day"], "left")
              .withColumn("suffix_max", F.max("day_max").over(suffix)))
    as_of_day = tf.shift("day", days=7)
    return (filled.where((tf.micros(as_of_day) >= F.lit(first_day * tf.MICROS_PER_DAY))
                         & (tf.micros(as_of_day) <= F.lit(last_day * tf.MICROS_PER_DAY))
                         & F.col("suffix_max").isNotNull())
            .select("station_sk", as_of_day.alias("as_of_day"),
                    F.col("suffix_max").cast("decimal(6,2)").alias("max_wind_speed_change")))


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: reading counts and temperature, wind and humidity statistics."""
    use_utc(spark)
    fact = src.fact_observation(spark, root)
    return (fact.groupBy("station_sk", tf.utc_date(TS).alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count("temperature").alias("n_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.coalesce(F.sum(nf.to_cents(F.col("temperature"))), F.lit(0)).alias("_cents"),
                 F.max("wind_speed").alias("max_wind_speed"),
                 F.min("humidity").alias("min_humidity"))
            .select("station_sk", "obs_date", "n_readings", "n_temperature", "min_temperature",
                    "max_temperature",
                    nf.exact_mean(F.col("_cents"), F.col("n_temperature")).alias("mean_temperature"),
                    "max_wind_speed", "min_humidity"))


def latest_observation_per_station(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Each station's latest reading at or before ``as_of`` and its latest non-NULL temperature."""
    use_utc(spark)
    fact = src.fact_observation(spark, root, until=tf.instant(as_of)).where(F.col(TS) <= tf.instant(as_of))
    known_at = F.when(F.col("temperature").isNotNull(), F.col(TS))
    per = fact.groupBy("station_sk").agg(
        F.max(TS).alias("last_at"), F.max_by("wind_speed", F.col(TS)).alias("wind_speed"),
        F.max_by("humidity", F.col(TS)).alias("humidity"), F.max(known_at).alias("temperature_at"),
        F.max_by("temperature", known_at).alias("temperature"))
    return (ops.label_stations(per, src.dim_station(spark, root))
            .select("station_id", "last_at", "wind_speed", "humidity", "temperature_at", "temperature"))


def reading_gaps(spark: SparkSession, root: str, hours: int = 6) -> DataFrame:
    """Consecutive stored readings of a station more than ``hours`` apart."""
    fact = src.fact_observation(spark, root).select("station_sk", TS)
    paired = series.with_previous(fact, "station_sk", TS, [])
    gap = tf.micros(TS) - tf.micros(f"previous_{TS}")
    return (paired.where(gap > F.lit(hours * tf.MICROS_PER_HOUR))
            .select("station_sk", F.col(f"previous_{TS}").alias("gap_start"),
                    F.col(TS).alias("gap_end"),
                    F.floor(gap / tf.MICROS_PER_SECOND).cast("long").alias("gap_seconds")))


def station_activity_status(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                            silent_hours: int = 72) -> DataFrame:
    """Classify every station as never loaded, silent or reporting at ``as_of``."""
    use_utc(spark)
    latest = (src.fact_observation(spark, root).groupBy("station_sk")
              .agg(F.max(TS).alias("last_reading")))
    hours = (tf.micros(tf.instant(as_of)) - tf.micros("last_reading")) / F.lit(float(tf.MICROS_PER_HOUR))
    status = (F.when(F.col("last_reading").isNull(), "never_loaded")
              .when(hours > silent_hours, "silent").otherwise("reporting"))
    behind = F.col("last_reading").isNotNull() & (
        F.col("last_observation_at").isNull() | (F.col("last_observation_at") < F.col("last_reading")))
    return (src.dim_station(spark, root).join(latest, "station_sk", "left")
            .select("station_id", "last_reading", status.alias("status"),
                    hours.alias("hours_silent"), F.coalesce(behind, F.lit(False)).alias("cursor_behind")))


def hourly_conditions(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and UTC hour with readings: the hour's last reading and a count."""
    fact = src.fact_observation(spark, root)
    # Instants are unique per station, so each max_by picks the same (latest) row.
    return (fact.groupBy("station_sk", tf.hour_of(TS).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 *[F.max_by(c, F.col(TS)).alias(c) for c in ["temperature", "wind_speed", "humidity"]]))


def temperature_trend_by_station(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                                 days: int = 28) -> DataFrame:
    """Least-squares temperature trend per station over the ``days`` before ``as_of``, per day."""
    use_utc(spark)
    start = tf.shift(tf.instant(as_of), days=-days)
    pts = (src.fact_observation(spark, root)
           .where((F.col(TS) >= start) & (F.col(TS) < tf.instant(as_of))
                  & F.col("temperature").isNotNull())
           .select("station_sk",
                   ((tf.micros(TS) - tf.micros(start)) / F.lit(float(tf.MICROS_PER_DAY))).alias("x"),
                   F.col("temperature").cast("double").alias("y")))
    fit = pts.groupBy("station_sk").agg(
        F.count(F.lit(1)).alias("n_points"), F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_intercept("y", "x").alias("intercept"), F.var_pop("x").alias("_vx"))
    return (fit.where((F.col("n_points") >= 2) & (F.col("_vx") > 0))
            .select("station_sk", "n_points", "slope_per_day", "intercept"))


def approx_reporting_stations_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per UTC day (HyperLogLog++ sketches)."""
    use_utc(spark)
    return (src.fact_observation(spark, root).groupBy(tf.utc_date(TS).alias("obs_date"))
            .agg(F.approx_count_distinct("station_sk", rsd).alias("n_stations")))


def approx_top_reporting_stations(spark: SparkSession, root: str, min_share: float = 0.0075,
                                  ) -> DataFrame:
    """Stations holding the largest shares of stored readings, to expose skew.

    Counts per station come from partial aggregation (one row per station and
    task cross the shuffle); the grand total is the sum of those counts. Every
    station at or above ``min_share`` is reported.
    """
    per = src.fact_observation(spark, root).groupBy("station_sk").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return spark.createDataFrame([], "station_sk bigint, share_estimate double")
    return (per.select("station_sk", (F.col("n") / F.lit(float(total))).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))


def rebuild_fact_by_date(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the fact table partitioned by UTC date, clustered by station and time.

    The new table is written completely to ``target`` (a fresh folder below
    the checkpoint root when not given) before anything reads it; replacing
    the old table is then a switch to the new location. Rows are range
    partitioned on (date, station, time), so a busy day, or one station's
    day, is split over several tasks while files stay clustered.
    """
    use_utc(spark)
    target = target or scratch_path(spark, "fact_observation_by_date")
    fact = src.fact_observation(spark, root).withColumn("obs_date", tf.utc_date(TS))
    (fact.repartitionByRange("obs_date", "station_sk", TS)
     .sortWithinPartitions("obs_date", "station_sk", TS)
     .write.mode("errorifexists").partitionBy("obs_date").parquet(target))
    return spark.read.parquet(target).select("station_sk", TS, "temperature", "wind_speed",
                                             "humidity", "obs_date")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts per column of the stored tables, read with their declared types."""
    out = None
    for name in ["dim_station", "fact_observation"]:
        df = src.read_table(spark, root, name).select(*schemas.TABLES[name].fieldNames())
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.select("n_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in df.columns
        ])).alias("x")).select(F.lit(name).alias("table_name"), "x.column_name", "n_rows",
                               F.col("x.n_null").cast("long").alias("n_null"))
        out = long if out is None else out.unionByName(long)
    return out
