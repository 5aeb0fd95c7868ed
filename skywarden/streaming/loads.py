"""Structured Streaming versions of the loads.

Landed responses are read as a stream of files. Each micro-batch is handled
in ``foreachBatch`` with the same DataFrame operators as the batch jobs, and
writes its outputs once, into per-batch folders (``batch_id=N``); together with the query checkpoint, a restarted stream resumes
after the last committed batch and every landed file counts once.

State lives in a folder of tables (the "state root"):

* ``accepted_stations`` - accepted station documents, one row per landing;
* ``quarantine/...``    - rejected documents and batches with reasons;
* ``dim_station``       - the dimension, a new version after each batch;
* ``landed``            - observation landings as they came, so that a run can
  wait until it is complete;
* ``decided``           - what each step of complete runs does, stored before it
  is done, so that a step that runs again does the same;
* ``steps``, ``applied`` - the steps that are decided, and those that are done;
* ``readings``          - distinct landed readings (hourly counts);
* ``fact_observation``  - stored readings, partitioned by UTC date;
* ``appended``          - readings appended per step (observation load).
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import timefns as tf
from ..operators import keys as ky
from ..operators import merge as mg
from ..operators import payloads as pl
from ..plans import ingest
from ..session import checkpoint_root, scratch_path, use_utc
from ..sources import tables as src
from ..sources import versions as vs

TS = "observation_timestamp"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, unless the batch did so before it was stopped."""
    vs.write_once(df, f"{path}/batch_id={batch_id}")


def _add_readings(rows: DataFrame, state: str) -> None:
    """Append the readings the store lacks; only the time span of ``rows`` is compared."""
    spark = rows.sparkSession
    if vs.path_exists(spark, f"{state}/fact_observation"):
        bounds = rows.agg(F.min(TS).alias("first"), F.max(TS).alias("last")).first()
        if bounds["first"] is None:
            return
        stored = src.fact_observation(spark, state, tf.instant(bounds["first"]), tf.instant(bounds["last"]))
        rows = rows.join(stored.select("station_sk", TS), ["station_sk", TS], "left_anti")
    (rows.withColumn("obs_date", tf.utc_date(TS)).repartitionByRange("obs_date", "station_sk", TS)
     .write.mode("append").partitionBy("obs_date").parquet(f"{state}/fact_observation"))


def _run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- station documents ----------------------------------------------------

def station_stream_handler(spark: SparkSession, state: str):
    """``foreachBatch`` function applying landed station documents as type 1 upserts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = pl.validated_stations(batch).checkpoint(eager=True)
        accepted = ingest.accepted_station_rows(checked)
        _write_batch(accepted, f"{state}/accepted_stations", batch_id)
        _write_batch(checked.where(~F.col("accepted"))
                     .select("fetch_id", "run_at", "requested_id", "station_identifier", "reason"),
                     f"{state}/quarantine/stations", batch_id)
        touched = accepted.select("station_id").distinct()
        # Recompute touched stations from every accepted document seen so far:
        # the outcome depends only on the documents, not on how they were batched.
        history = (spark.read.parquet(f"{state}/accepted_stations").drop("batch_id")
                   .distinct().join(touched, "station_id", "left_semi"))
        agreed, disagreed = ingest.station_run_values(history)
        _write_batch(disagreed, f"{state}/quarantine/station_conflicts", batch_id)
        latest = (agreed.groupBy("station_id")
                  .agg(F.max_by(F.struct(*ingest.STATION_VALUES), F.col("run_at")).alias("v"))
                  .select("station_id", "v.*"))
        dim = vs.read_latest(spark, f"{state}/dim_station")
        rejected_everywhere = touched.join(latest.select("station_id"), "station_id", "left_anti")
        # Stations whose every run is now rejected go back to their stored values, new ones go.
        base = spark.read.parquet(f"{state}/dim_station_initial")
        restore = base.join(rejected_everywhere, "station_id", "left_semi").select(
            "station_id", *ingest.STATION_VALUES)
        updates = latest.unionByName(restore)
        new_ids = updates.select("station_id").join(dim.select("station_id"), "station_id", "left_anti")
        new_keys = ky.assign_surrogate_keys(new_ids, dim, spark.sparkContext.defaultParallelism)
        withdrawn = rejected_everywhere.join(base.select("station_id"), "station_id", "left_anti")
        vs.write_next(mg.upsert_stations(dim, updates, new_keys).join(withdrawn, "station_id", "left_anti")
                      .select(*dim.columns), f"{state}/dim_station")
    return handle


def stream_station_load(spark: SparkSession, root: str, state: str,
                        max_files: int | None = None) -> DataFrame:
    """Apply ``station_payloads`` read as a stream to the dimension kept in ``state``.

    On the first start the dimension is copied from ``root``. Returns the
    dimension after every available file has been processed.
    """
    use_utc(spark)
    checkpoint_root(spark)
    if not vs.has_version(spark, f"{state}/dim_station"):
        dim = src.dim_station(spark, root)
        vs.write_once(dim, f"{state}/dim_station_initial")
        vs.write_next(dim, f"{state}/dim_station")
    stream = src.stream_table(spark, root, "station_payloads", max_files)
    _run_stream(stream, station_stream_handler(spark, state), f"{state}/_checkpoints/stations")
    return vs.read_latest(spark, f"{state}/dim_station")


def streaming_station_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed station document into a fresh state folder; the final dimension."""
    return stream_station_load(spark, root, scratch_path(spark, "station_stream"))


# --- hourly counts of landed readings ------------------------------------------

def readings_handler(spark: SparkSession, state: str):
    """``foreachBatch`` function keeping each distinct landed reading once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        feats = pl.observation_features(batch).where(
            (F.col("http_status") == 200) & F.col("has_properties") & F.col(TS).isNotNull())
        readings = (feats.select("requested_id", TS, tf.utc_date(TS).alias("obs_date"))
                    .distinct().checkpoint(eager=True))
        seen_path = f"{state}/readings"
        if vs.path_exists(spark, seen_path):
            seen = spark.read.parquet(seen_path).select("requested_id", TS, "obs_date")
            # Only the dates this batch touches are compared (partition pruning).
            readings = readings.join(seen, ["requested_id", TS, "obs_date"], "left_anti")
        readings.write.mode("append").partitionBy("obs_date").parquet(seen_path)
    return handle


def stream_hourly_reading_counts(spark: SparkSession, root: str, state: str,
                                 max_files: int | None = None) -> DataFrame:
    """Distinct landed readings per station id and UTC hour, from a stream of landings."""
    use_utc(spark)
    checkpoint_root(spark)
    stream = src.stream_table(spark, root, "observation_payloads", max_files)
    _run_stream(stream, readings_handler(spark, state), f"{state}/_checkpoints/readings")
    if not vs.path_exists(spark, f"{state}/readings"):
        return spark.createDataFrame([], "requested_id string, hour_start timestamp, n_readings bigint")
    seen = spark.read.parquet(f"{state}/readings")
    return (seen.groupBy("requested_id", tf.hour_of(TS).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_readings")))


def streaming_hourly_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of distinct landed readings, streamed into a fresh state folder."""
    return stream_hourly_reading_counts(spark, root, scratch_path(spark, "readings_stream"))


# --- observation load --------------------------------------------------------

class Step(NamedTuple):
    """Some complete runs that are loaded together."""

    through: int  # the newest of them, in epoch microseconds
    folder: str  # what they do


def _last_step(spark: SparkSession, path: str) -> Step | None:
    if not vs.path_exists(spark, path):
        return None
    last = spark.read.parquet(path).orderBy(F.desc("through")).first()
    return last and Step(last["through"], last["folder"])


def _mark(spark: SparkSession, step: Step, path: str) -> None:
    vs.write_once(spark.createDataFrame([step], "through long, folder string"), f"{path}/step={step.through}")


def _decide_runs(spark: SparkSession, root: str, state: str, after: int | None, through: int) -> Step:
    """Store what the landed runs later than ``after`` do, up to the run ``through``; nothing is changed yet."""
    run = tf.micros("run_at")
    landed = spark.read.parquet(f"{state}/landed").drop("batch_id").where(run <= through)
    if after is not None:
        landed = landed.where(run > after)
    landings, features = pl.decoded_observations(spark, landed)
    # Only the station documents of these runs' requests decide their stations.
    requests = landings.select("request_id").distinct()
    station_docs = src.station_payloads(spark, root).join(requests, "request_id", "left_semi")
    checked = pl.validated_stations(station_docs).checkpoint(eager=True)
    tables = ingest.observation_load(vs.read_latest(spark, f"{state}/dim_station"), ingest.fact_reader(spark, state),
                                     landings, features, checked)
    # A fresh folder, so that nothing of a stopped attempt mixes in; its mark comes last.
    step = Step(through, f"{state}/decided/{uuid.uuid4().hex}")
    for name, table in zip(("batches", "rows", "cursors"), tables):
        table.write.parquet(f"{step.folder}/{name}")
    _mark(spark, step, f"{state}/steps")
    return step


def _apply(spark: SparkSession, state: str, step: Step) -> None:
    """Do what a step decided. Doing it again after a stop repeats nothing and loses nothing."""
    decisions, rows, cursors = (spark.read.parquet(f"{step.folder}/{name}") for name in ("batches", "rows", "cursors"))
    vs.write_once(decisions.where(~F.col("accepted")), f"{state}/quarantine/observation_batches/step={step.through}")
    vs.write_once(rows, f"{state}/appended/step={step.through}")
    _add_readings(rows.select("station_sk", TS, "temperature", "wind_speed", "humidity"), state)
    vs.write_next(mg.update_cursors(vs.read_latest(spark, f"{state}/dim_station"), cursors), f"{state}/dim_station")
    _mark(spark, step, f"{state}/applied")


def load_complete_runs(spark: SparkSession, root: str, state: str, last_too: bool = False) -> None:
    """Load the landed runs that are complete, each as a whole.

    A run is complete once a later one has landed anything; ``last_too`` says that
    the newest is complete as well. A step that was stopped is ended first.
    """
    last = _last_step(spark, f"{state}/steps")
    if last != _last_step(spark, f"{state}/applied"):
        _apply(spark, state, last)
    if not vs.path_exists(spark, f"{state}/landed"):
        return
    runs = spark.read.parquet(f"{state}/landed").select(tf.micros("run_at").alias("run"))
    newest = runs.agg(F.max("run")).first()[0]
    if newest is None:
        return
    through = newest if last_too else runs.where(F.col("run") < newest).agg(F.max("run")).first()[0]
    loaded = last and last.through
    if through is not None and (loaded is None or through > loaded):
        _apply(spark, state, _decide_runs(spark, root, state, loaded, through))


def observation_stream_handler(spark: SparkSession, root: str, state: str):
    """``foreachBatch`` function that keeps what landed and loads every run that is complete."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{state}/landed", batch_id)
        load_complete_runs(spark, root, state)
    return handle


def stream_observation_load(spark: SparkSession, root: str, state: str,
                            max_files: int | None = None, last_run_complete: bool = True) -> DataFrame:
    """Incrementally load ``observation_payloads`` read as a stream into the store in ``state``.

    Files may split a run in any way, as a run is judged as a whole: its batches
    wait in ``state`` until a landing of a later run arrives. Runs have to land one
    after the other; landings of a run that is already loaded change nothing (see
    ``plans.backfill`` for those). The newest run is loaded when the available
    files are read, unless ``last_run_complete`` is false because more of it will
    follow.

    On the first start the store is created from ``root`` with the station
    load applied. Returns every row appended so far.
    """
    use_utc(spark)
    checkpoint_root(spark)
    if not vs.has_version(spark, f"{state}/dim_station"):
        _add_readings(src.fact_observation(spark, root), state)
        # The dimension comes last: once it is there, the store is complete.
        vs.write_next(ingest.load_stations(spark, root), f"{state}/dim_station")
    stream = src.stream_table(spark, root, "observation_payloads", max_files)
    _run_stream(stream, observation_stream_handler(spark, root, state),
                f"{state}/_checkpoints/observations")
    if last_run_complete:
        load_complete_runs(spark, root, state, last_too=True)
    if not vs.path_exists(spark, f"{state}/appended"):
        return spark.createDataFrame([], "station_sk bigint, observation_timestamp timestamp, "
                                         "temperature decimal(5,2), wind_speed decimal(5,2), "
                                         "humidity decimal(5,2)")
    return spark.read.parquet(f"{state}/appended").select(
        "station_sk", TS, "temperature", "wind_speed", "humidity").distinct()


def streaming_observation_load(spark: SparkSession, root: str) -> DataFrame:
    """The observation load over a stream of landed files, into a fresh store."""
    return stream_observation_load(spark, root, scratch_path(spark, "observation_stream"))
