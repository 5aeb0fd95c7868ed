"""Jobs that watch the stations: misplaced thermometers, partial reporting, trailing cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import defaults
from ..functions import timefns as tf
from ..operators import insights as ops
from ..operators import medians, nearby, series, spells
from ..session import materialize, use_utc
from ..sources import tables as src
from . import ingest

TS = "observation_timestamp"


def neighbour_temperature_check(spark: SparkSession, root: str, as_of=defaults.AS_OF, k: int = 5) -> DataFrame:
    """Each station's mean temperature of last calendar week against the median of its ``k`` nearest stations.

    Stations without a mean or without coordinates on the globe take no part. A
    large ``departure`` points to a faulty or misplaced thermometer.
    """
    use_utc(spark)
    start, end = tf.last_week_bounds(as_of)
    week = ops.last_week_temperature(src.fact_observation(spark, root, since=start, until=end), as_of).where("avg_exact is not null")
    placed = (src.dim_station(spark, root).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .select("station_sk", "station_id", F.col("latitude").cast("double"), F.col("longitude").cast("double")))
    known = materialize(spark, placed.join(week, "station_sk").withColumnRenamed("avg_exact", "avg_temperature"), "stations")
    means = known.select(F.col("station_sk").alias("neighbour_sk"), F.col("avg_temperature").alias("_mean"))
    around = (nearby.nearest_stations(known, k).join(means, "neighbour_sk").groupBy("station_sk")
              .agg(F.count(F.lit(1)).cast("int").alias("n_neighbours"), F.max("distance_km").alias("farthest_km"),
                   F.median("_mean").alias("neighbour_median")))
    return known.join(around, "station_sk").select(
        "station_sk", "station_id", "avg_temperature", "n_neighbours", "farthest_km", "neighbour_median",
        (F.col("avg_temperature") - F.col("neighbour_median")).alias("departure"))


def station_reporting_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Readings received per station and whole UTC day, as a share of what its usual gap promises.

    The usual gap is the median time between a station's consecutive readings.
    Days before its second date and from its last one on aren't judged; days
    without any reading are.
    """
    use_utc(spark)
    facts = src.fact_observation(spark, root).select("station_sk", TS)
    gaps = series.with_previous(facts, "station_sk", TS, []).select(
        "station_sk", (tf.micros(TS) - tf.micros(f"previous_{TS}")).alias("gap"))
    usual = medians.lower_median(gaps, "station_sk", "gap").select("station_sk", (F.col("median") / 1e6).alias("usual_gap_seconds"))
    days = facts.groupBy("station_sk", tf.utc_date(TS).alias("_date")).agg(F.count(F.lit(1)).alias("_n"))
    # Each date stands for the empty ones after it too, up to the station's next date.
    order = Window.partitionBy("station_sk").orderBy("_date")
    spans = days.select("*", F.lag("_date").over(order).alias("_before"), F.lead("_date").over(order).alias("_after")).where("_after is not null")
    whole = (spans.select("*", F.explode(F.sequence("_date", F.date_sub("_after", 1))).alias("obs_date"))
             .where(F.col("_before").isNotNull() | (F.col("obs_date") > F.col("_date")))
             .select("station_sk", "obs_date", F.when(F.col("obs_date") == F.col("_date"), F.col("_n")).otherwise(0).cast("long").alias("n_readings")))
    expected = F.lit(86400.0) / F.col("usual_gap_seconds")
    return (whole.join(usual, "station_sk")
            .select("station_sk", "obs_date", "n_readings", "usual_gap_seconds", expected.alias("n_expected"), (F.col("n_readings") / expected).alias("share")))


def cursor_lag_history(spark: SparkSession, root: str) -> DataFrame:
    """How far each station's cursor trails its latest landed reading after every run.

    A reading counts from the first run at or after its instant, also if it
    landed before. Refused batches leave the cursor where it was, so their
    stations show a growing lag.
    """
    use_utc(spark)
    dim, read_fact, landings, features, checked = ingest._observation_inputs(spark, root)
    decisions, _, _ = ingest.observation_load(dim, read_fact, landings, features, checked)
    _, named = ingest.resolved_batches(landings, features, checked, dim)
    usable = named.where((F.col("http_status") == 200) & F.col(TS).isNotNull())
    landed = usable.groupBy("station_sk", F.greatest("run_at", TS).alias("at")).agg(F.max(TS).alias("_latest"))
    steps = decisions.select("station_sk", F.col("run_at").alias("at"), "run_at", "cursor_before", "cursor_after")
    latest = F.max("_latest").over(Window.partitionBy("station_sk").orderBy("at"))  # equal instants included
    joined = steps.unionByName(landed, allowMissingColumns=True).withColumn("latest_landed", latest).where("run_at is not null")
    behind = F.floor((tf.micros("latest_landed") - tf.micros("cursor_after")) / tf.MICROS_PER_SECOND).cast("long")
    return joined.join(dim.select("station_sk", "station_id"), "station_sk").select(
        "station_id", "run_at", "cursor_before", "cursor_after", "latest_landed",
        F.when(behind.isNotNull(), F.greatest(behind, F.lit(0))).alias("lag_seconds"))


def sensor_fault_spells(spark: SparkSession, root: str, min_hours: float = 24) -> DataFrame:
    """Long spells in which a measurement is missing or frozen while its station goes on reporting.

    One row per spell of at least three readings over ``min_hours`` or more; gaps
    in time don't end a spell. A sensor that never reported has one spell over
    the station's whole history.
    """
    use_utc(spark)
    return spells.constant_spells(src.fact_observation(spark, root), "station_sk", TS, ["temperature", "wind_speed", "humidity"], min_hours, 3)
