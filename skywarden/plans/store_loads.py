"""Loads that write: every landed run into a store, with a ledger of what each changed.

All tables that a load touches change together (see ``sources.store``), so a
load that is stopped at any point leaves the store as it was, and the next one
does the whole of it. The ledger says which runs are in; a run that it names is
never loaded again.

Tables of a store besides the dimension and the facts:

* ``run_ledger``         - one row per loaded run;
* ``rejected_stations``, ``rejected_batches`` - what was refused, with the reason;
* ``daily_temperature``  - temperature sums per station and UTC date;
* ``daily_changes``      - the same rows as they stood after each run that changed them;
* ``insight_report``     - both insights per requested id (``pipeline.run_ingest``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import defaults
from ..functions import numeric as nf
from ..functions import timefns as tf
from ..operators import insights as ops
from ..operators import merge as mg
from ..operators import payloads as pl
from ..session import materialize, scratch_path, use_utc
from ..sources import tables as src
from ..sources.store import Change, has_table, read_stored
from . import ingest

TS = "observation_timestamp"
FACT_COLUMNS = ["station_sk", TS, "temperature", "wind_speed", "humidity"]
DAY = ["station_sk", "obs_date"]
SUMS = ["n_readings", "n_temperature", "sum_temperature", "min_temperature", "max_temperature"]


class LandedLoad(NamedTuple):
    """What loading some landed runs does, before anything is written."""

    dim_before: DataFrame
    dim_after: DataFrame  # with advanced cursors
    checked: DataFrame  # station landings with their verdicts
    rejected_stations: DataFrame
    decisions: DataFrame  # one row per station and run
    appended: DataFrame  # fact rows with their ``run_at``


def decide_load(spark: SparkSession, landing_root: str, store_root: str, runs: DataFrame | None = None) -> LandedLoad:
    """Decide what the landed runs change; with ``runs`` (``run_at``) only those."""
    stations, observations = src.station_payloads(spark, landing_root), src.observation_payloads(spark, landing_root)
    if runs is not None:
        stations, observations = (df.join(runs, "run_at", "left_semi").select(*df.columns) for df in (stations, observations))
    checked = materialize(spark, pl.validated_stations(stations), "stations")
    dim_before = src.dim_station(spark, store_root)
    dim_after, rejected = ingest.loaded_stations(dim_before, checked, spark.sparkContext.defaultParallelism)
    dim_after = materialize(spark, dim_after, "dimension")
    landings, features = pl.decoded_observations(spark, observations)
    decisions, appended, cursors = ingest.observation_load(dim_after, ingest.fact_reader(spark, store_root), landings, features, checked)
    return LandedLoad(dim_before, mg.update_cursors(dim_after, cursors), checked, rejected, decisions,
                      materialize(spark, appended, "appended"))


def clustered(facts: DataFrame) -> DataFrame:
    """Fact rows with ``obs_date``, dealt out so that a busy day or station fills several tasks."""
    order = ["obs_date", "station_sk", TS]
    return facts.select(*FACT_COLUMNS, tf.utc_date(TS).alias("obs_date")).repartitionByRange(*order).sortWithinPartitions(*order)


# --- daily temperature sums ----------------------------------------------------

def daily_temperature(facts: DataFrame, *by: str) -> DataFrame:
    """Readings, temperatures and their exact sum, minimum and maximum per station and UTC date."""
    return (facts.groupBy(*by, "station_sk", tf.utc_date(TS).alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count("temperature").alias("n_temperature"),
                 F.sum("temperature").cast("decimal(18,2)").alias("sum_temperature"),
                 F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")))


def daily_changes(appended: DataFrame, before: DataFrame) -> DataFrame:
    """Daily sums as they stand after each run that adds readings to them.

    ``before`` has the sums ahead of the first run. Only its dates that the runs
    touch are read.
    """
    new = daily_temperature(appended, "run_at")
    order = Window.partitionBy(*DAY).orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    whole = {"min": F.min, "max": F.max}
    so_far = new.select("run_at", *DAY, *(whole.get(c[:3], F.sum)(c).over(order).alias(c) for c in SUMS))
    old = before.select(*DAY, *(F.col(c).alias(f"_{c}") for c in SUMS))
    joined = so_far.join(old, DAY, "left")
    merged = {"min": F.least, "max": F.greatest}
    out = []
    for c in SUMS:
        if c[:3] in merged:
            value = merged[c[:3]](c, f"_{c}")  # both skip NULLs
        else:
            value = F.coalesce(F.col(c) + F.col(f"_{c}"), c, f"_{c}")
        out.append(value.cast(before.schema[c].dataType).alias(c))
    return joined.select("run_at", *DAY, *out)


def avg_temperature_from_days(spark: SparkSession, store_root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last calendar week's mean temperature per station, from a store's daily sums.

    The same rows as ``insights.avg_temperature_last_week`` gives. The week's end
    counts too, so readings at that one instant are taken from the facts.
    """
    use_utc(spark)
    start, end = tf.last_week_bounds(as_of)
    days = read_stored(spark, store_root, "daily_temperature").where(
        (F.col("obs_date") >= tf.utc_date(start)) & (F.col("obs_date") < tf.utc_date(end)))
    last = daily_temperature(src.fact_observation(spark, store_root, since=end, until=end).where(F.col(TS) == end))
    sums = days.select(*DAY, *SUMS).unionByName(last).groupBy("station_sk").agg(
        F.sum("n_temperature").alias("n"), F.coalesce(F.sum(nf.to_cents(F.col("sum_temperature"))), F.lit(0)).cast("long").alias("cents"))
    labelled = ops.label_stations(sums, src.dim_station(spark, store_root))
    return labelled.select("station_id", "station_name", nf.exact_mean(F.col("cents"), F.col("n")).alias("avg_temperature"))


# --- the ledger and the load -----------------------------------------------------

def run_ledger(load: LandedLoad, runs: DataFrame) -> DataFrame:
    """One row for each of ``runs`` with what it changed."""
    values = F.struct(*ingest.STATION_VALUES)
    agreed, _ = ingest.station_run_values(ingest.accepted_station_rows(load.checked))
    stored = load.dim_before.select("station_id", values.alias("_stored"))
    steps = agreed.select("station_id", "run_at", values.alias("_new")).join(stored, "station_id", "left")
    before = F.coalesce(F.lag("_new").over(Window.partitionBy("station_id").orderBy("run_at")), "_stored")
    stations = (steps.withColumn("_old", before).groupBy("run_at")
                .agg(F.count_if(F.col("_old").isNull()).alias("n_stations_added"),
                     F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("n_stations_changed")))
    rejected = load.decisions.groupBy("run_at").agg(F.count_if(~F.col("accepted")).alias("n_batches_rejected"))
    loaded = (load.appended.groupBy("run_at", "station_sk").agg(F.count(F.lit(1)).alias("n")).groupBy("run_at")
              .agg(F.count(F.lit(1)).alias("n_batches_loaded"), F.sum("n").alias("n_readings")))
    out = runs.select("run_at").join(stations, "run_at", "left").join(rejected, "run_at", "left").join(loaded, "run_at", "left")
    return out.select("run_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "n_stations_added", "n_stations_changed", "n_batches_loaded", "n_batches_rejected", "n_readings")))


def landed_runs(spark: SparkSession, landing_root: str) -> DataFrame:
    """``run_at`` of every run that landed anything."""
    return (src.station_payloads(spark, landing_root).select("run_at")
            .union(src.observation_payloads(spark, landing_root).select("run_at")).distinct())


def create_store(spark: SparkSession, source_root: str, store_root: str) -> None:
    """Start a store from existing tables: the dimension, the facts by UTC date, and their daily sums."""
    use_utc(spark)
    facts = src.fact_observation(spark, source_root)
    change = Change(spark, store_root)
    change.replace("dim_station", src.dim_station(spark, source_root))
    change.replace("fact_observation", clustered(facts), by="obs_date")
    change.replace("daily_temperature", daily_temperature(facts).repartitionByRange(*reversed(DAY)), by="obs_date")
    change.commit()


def load_landed_runs(spark: SparkSession, landing_root: str, store_root: str, also=None) -> LandedLoad | None:
    """Load all landed runs that the store's ledger lacks, as one change; None if there are none.

    ``also(load, change)`` may add tables to the change. Runs apply in ascending
    ``run_at``. Landings that arrive for a run already in the ledger are left to
    ``backfill.merge_landed_readings``.
    """
    use_utc(spark)
    runs = landed_runs(spark, landing_root)
    if has_table(spark, store_root, "run_ledger"):
        runs = runs.join(read_stored(spark, store_root, "run_ledger"), "run_at", "left_anti")
    runs = materialize(spark, runs, "runs")
    if runs.isEmpty():
        return None
    load = decide_load(spark, landing_root, store_root, runs)
    change = Change(spark, store_root)
    change.append("rejected_stations", load.rejected_stations)
    change.append("rejected_batches", load.decisions.where(~F.col("accepted")).select("station_sk", "run_at", "window_start", "reason"))
    change.append("fact_observation", clustered(load.appended), by="obs_date")
    sums = read_stored(spark, store_root, "daily_temperature")
    dates = load.appended.select(tf.utc_date(TS).alias("obs_date")).distinct()
    touched = sums.join(dates, "obs_date", "left_semi")
    changes = materialize(spark, daily_changes(load.appended, touched), "daily-changes")
    change.append("daily_changes", changes)
    latest = changes.groupBy(*DAY).agg(*(F.max_by(c, "run_at").alias(c) for c in SUMS))
    kept = touched.join(latest, DAY, "left_anti")
    change.replace_parts("daily_temperature", kept.select(*DAY, *SUMS).unionByName(latest).repartition("obs_date"), by="obs_date")
    change.replace("dim_station", load.dim_after)
    change.append("run_ledger", run_ledger(load, runs))
    if also:
        also(load, change)
    change.commit()
    return load


def commit_landed_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load every landed run into a store and return the ledger of what each run changed.

    Without ``store`` a new one is made from the stored tables below the
    checkpoint folder. With one, only runs it doesn't have yet are loaded.
    """
    if store is None:
        store = scratch_path(spark, "store")
        create_store(spark, root, store)
    load_landed_runs(spark, root, store)
    if not has_table(spark, store, "run_ledger"):
        return spark.createDataFrame([], "run_at timestamp, n_stations_added long, n_stations_changed long, "
                                         "n_batches_loaded long, n_batches_rejected long, n_readings long")
    return read_stored(spark, store, "run_ledger")


def refresh_daily_summaries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily temperature sums per station as they stood after each run that changed them."""
    if store is None:
        store = scratch_path(spark, "store")
        create_store(spark, root, store)
    load_landed_runs(spark, root, store)
    if not has_table(spark, store, "daily_changes"):
        return spark.createDataFrame([], "run_at timestamp, station_id string, obs_date date, n_readings long, n_temperature long, "
                                         "sum_temperature decimal(18,2), min_temperature decimal(5,2), max_temperature decimal(5,2)")
    stations = src.dim_station(spark, store).select("station_sk", "station_id")
    return read_stored(spark, store, "daily_changes").join(stations, "station_sk").select("run_at", "station_id", "obs_date", *SUMS)


# --- what became of every request --------------------------------------------------

def outcomes(spark: SparkSession, landing_root: str, load: LandedLoad) -> DataFrame:
    """``request_id, station_id, outcome, n_loaded, failed`` for every queued request.

    ``outcome`` is the first that applies: ``blank_id``, ``not_landed``,
    ``station_rejected``, ``observations_not_landed``, ``observations_rejected``,
    ``nothing_new`` or ``loaded``; all but the last two are failures. Requests of
    one station in one run share a batch and each show all of its readings.
    Requests that landed in runs outside of ``load`` are left out.
    """
    from ..functions.text import strip_space
    requests = src.load_requests(spark, landing_root).select("request_id", strip_space("station_id").alias("station_id"))
    elsewhere = src.station_payloads(spark, landing_root).select("request_id").distinct().join(load.checked, "request_id", "left_anti")
    requests = requests.join(elsewhere, "request_id", "left_anti")
    rows = ingest.accepted_station_rows(load.checked)
    agreed, _ = ingest.station_run_values(rows)
    accepted = (rows.join(agreed.select("station_id", "run_at"), ["station_id", "run_at"], "left_semi").groupBy("request_id")
                .agg(F.min("station_id").alias("_id"), F.max("run_at").alias("run_at")))
    landed = load.checked.select("request_id").distinct().withColumn("_landed", F.lit(True))
    observed = (src.observation_payloads(spark, landing_root).select("request_id").distinct().withColumn("_observed", F.lit(True)))
    counts = load.appended.groupBy("station_sk", "run_at").agg(F.count(F.lit(1)).alias("_n"))
    batches = load.decisions.select("station_sk", "run_at", "accepted").join(counts, ["station_sk", "run_at"], "left")
    keys = load.dim_after.select(F.col("station_id").alias("_id"), "station_sk")
    joined = (requests.join(landed, "request_id", "left").join(accepted, "request_id", "left").join(observed, "request_id", "left")
              .join(keys, "_id", "left").join(batches, ["station_sk", "run_at"], "left"))
    outcome = (F.when(F.col("station_id") == "", "blank_id").when(F.col("_landed").isNull(), "not_landed")
               .when(F.col("_id").isNull(), "station_rejected").when(F.col("_observed").isNull(), "observations_not_landed")
               .when(~F.coalesce("accepted", F.lit(False)), "observations_rejected").when(F.col("_n").isNull(), "nothing_new").otherwise("loaded"))
    return (joined.select("request_id", "station_id", outcome.alias("outcome"), "_n")
            .select("request_id", "station_id", "outcome", F.when(F.col("outcome") == "loaded", F.col("_n")).otherwise(0).cast("long").alias("n_loaded"),
                    (~F.col("outcome").isin("nothing_new", "loaded")).alias("failed")))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every queued request, also of those whose run landed nothing."""
    use_utc(spark)
    return outcomes(spark, root, decide_load(spark, root, root))
