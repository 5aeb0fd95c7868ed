"""Merge landed readings into the stored facts, whatever became of their batches.

The incremental load never looks behind a station's cursor and refuses whole
batches. A backfill takes every valid reading that landed: late ones, those of
refused batches, and corrected values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import timefns as tf
from ..operators import merge as mg
from ..operators import payloads as pl
from ..session import materialize, scratch_path, use_utc
from ..sources import tables as src
from ..sources.store import Change
from . import ingest
from .store_loads import FACT_COLUMNS, TS, create_store, daily_temperature

VALUES = ["temperature", "wind_speed", "humidity"]
KEY = ["station_sk", TS]


def landed_readings(spark: SparkSession, root: str, dim: DataFrame) -> DataFrame:
    """The valid landed reading of every station and instant: of several, the one fetched last.

    A reading belongs to the station whose identifier the service returned for
    its request (the smallest of several); without a station it is left out.
    """
    # A repeated landing repeats its readings, which changes nothing in the choice below.
    bodies = pl.observation_bodies(src.observation_payloads(spark, root), "fetched_at")
    good = (F.col("http_status") == 200) & F.col("has_properties") & ~(pl.any_bad_value() | pl.any_overflow())
    # Stored with the verdict: a filter before that would decode every value once more.
    features = materialize(spark, pl.typed_features(bodies, "fetched_at").select(
        "request_id", "fetch_id", "fetched_at", "position", TS, *VALUES, good.alias("good")), "features")
    valid = features.where(F.col("position").isNotNull() & F.col("good") & F.col(TS).isNotNull())
    named = (pl.station_documents(src.station_payloads(spark, root))
             .where((F.col("http_status") == 200) & F.col("body_ok") & (F.col("station_identifier") != ""))
             .groupBy("request_id").agg(F.min("station_identifier").alias("station_id"))
             .join(dim.select("station_id", "station_sk"), "station_id").select("request_id", "station_sk"))
    last = F.struct("fetched_at", "fetch_id", -F.col("position"))
    return (valid.join(named, "request_id")
            .groupBy(*KEY).agg(*(F.max_by(c, last).alias(c) for c in VALUES)))


def merged_readings(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The readings of both by date, with landed values in place of stored ones.

    ``action`` says what is new: ``inserted`` if ``stored`` lacks the reading,
    ``changed`` if it holds other values, else NULL. The rows are moved once, to
    where their date, station and instant lie together.
    """
    place = ["obs_date", *KEY]
    both = (stored.select(*KEY, *VALUES, F.lit(True).alias("_stored"))
            .unionByName(landed.select(*KEY, *VALUES, F.lit(False).alias("_stored")))
            .withColumn("obs_date", tf.utc_date(TS)).repartitionByRange(*place))
    reading, values = Window.partitionBy(*place), F.struct(*VALUES)
    known = both.withColumns({"_known": F.max("_stored").over(reading),
                              "_landed": F.max(F.when(~F.col("_stored"), values)).over(reading)})
    action = (F.when(~F.col("_known"), "inserted")
              .when(F.col("_landed").isNotNull() & ~F.col("_landed").eqNullSafe(values), "changed"))
    return (known.where(F.col("_stored") | ~F.col("_known"))
            .select("obs_date", *KEY, *(F.when(F.col("_landed").isNotNull(), F.col("_landed")[c]).otherwise(F.col(c)).alias(c) for c in VALUES),
                    action.alias("action")))


def merge_landed_readings(spark: SparkSession, landing_root: str, store: str) -> DataFrame:
    """Merge all valid landed readings into the facts of ``store``; returns what changed.

    Landed values overwrite stored ones, NULLs included. Only dates on which
    something changes are written anew, the files of all others stay. The
    dimension takes the landed station documents, cursors move up to the latest
    merged reading, and the daily sums of the changed dates are renewed. All of
    it is one change of the store, and a second run finds nothing to do.
    """
    use_utc(spark)
    checked = ingest.checked_stations(spark, landing_root)
    dim, _ = ingest.loaded_stations(src.dim_station(spark, store), checked, spark.sparkContext.defaultParallelism)
    dim = materialize(spark, dim, "dimension")
    landed = materialize(spark, landed_readings(spark, landing_root, dim), "readings")
    span = landed.agg(F.min(TS), F.max(TS)).first()
    if span[0]:
        stored = src.fact_observation(spark, store, *map(tf.instant, span))  # whole dates
    else:
        stored = src.fact_observation(spark, store).limit(0)
    readings = materialize(spark, merged_readings(landed, stored), "merged")
    changes = readings.where("action is not null")
    labelled = changes.join(dim.select("station_sk", "station_id"), "station_sk").select("station_id", TS, *VALUES, "action")
    if changes.isEmpty():
        return labelled
    # As few as there are days; their readings lie in order already.
    merged = readings.join(F.broadcast(changes.select("obs_date").distinct()), "obs_date", "left_semi")
    change = Change(spark, store)
    change.replace_parts("fact_observation", merged.select(*FACT_COLUMNS, "obs_date").sortWithinPartitions("obs_date", *KEY), by="obs_date")
    change.replace_parts("daily_temperature", daily_temperature(merged).repartition("obs_date"), by="obs_date")
    change.replace("dim_station", mg.update_cursors(dim, mg.latest_stored(changes).withColumnRenamed("latest", "new_cursor")))
    change.commit()
    return labelled


def backfill_landed_readings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """What merging all valid landed readings changes in the facts.

    Without ``store`` the merge goes to a new store made from the stored tables.
    """
    if store is None:
        store = scratch_path(spark, "store")
        create_store(spark, root, store)
    return merge_landed_readings(spark, root, store)
