"""The ingest run end to end: stations, observations, cursors, then insights.

``station_ingest_run`` computes the whole run as one DataFrame job over the
landed runs (no writes). ``run_ingest`` performs it against a store as one
change: the dimension with advanced cursors, the appended readings, what was
rejected, the ledger and the insight report appear together or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import defaults
from ..functions import numeric as nf
from ..functions import timefns as tf
from ..operators import insights as ops
from ..operators import series
from ..operators.intervals import join_intervals
from ..session import materialize, use_utc
from ..sources import tables as src
from ..sources.store import has_table, read_stored
from .store_loads import FACT_COLUMNS, TS, create_store, decide_load, landed_runs, load_landed_runs, outcomes

QUEUE_SECONDS = 600  # a run answers the requests queued this long before it


def run_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_at, station_id``: the distinct non-blank ids requested for each run.

    A request belongs to the run it was queued for, within the ten minutes
    before the run's instant. ``runs`` has one row per run instant.
    """
    from ..functions.text import strip_space
    windows = runs.select("run_at", tf.shift("run_at", seconds=-QUEUE_SECONDS).alias("_from"))
    ids = requests.select("requested_at", strip_space("station_id").alias("station_id")).where(F.col("station_id") != "")
    return (join_intervals(ids, windows, "requested_at", "_from", "run_at", QUEUE_SECONDS * tf.MICROS_PER_SECOND)
            .select("run_at", "station_id").distinct())


def insights_per_run(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Both insights of each (run_at, station_sk) pair as of the run's instant.

    ``facts`` carries ``loaded_at``: NULL for readings stored before the runs,
    else the run that appended them; a run sees only readings loaded by then.
    A reading meets only the runs whose two weeks hold it, however many runs there
    are, and a busy station is spread over its days; then the week and
    trailing-window rules apply. No run sees readings later than its own instant.
    """
    visible = F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.col("run_at"))
    monday = tf.monday_of("run_at")
    spans = pairs.select("run_at", "station_sk", tf.shift(monday, days=-7).alias("_from"))
    seen = join_intervals(facts, spans, TS, "_from", "run_at", tf.MICROS_PER_DAY, ["station_sk"]).where(visible)
    week = (seen.where(F.col(TS).between(tf.shift(monday, days=-7), monday))
            .groupBy("run_at", "station_sk")
            .agg(F.count("temperature").alias("_n"),
                 F.coalesce(F.sum((F.col("temperature") * 100).cast("long")), F.lit(0)).alias("_cents"))
            .select("run_at", "station_sk", F.lit(True).alias("avg_found"),
                    nf.mean_half_away(F.col("_cents"), F.col("_n")).alias("avg_temperature")))
    recent = seen.where((F.col(TS) >= tf.shift("run_at", days=-7)) & F.col("wind_speed").isNotNull())
    wind = (series.consecutive_changes(recent.select("run_at", "station_sk", TS, "wind_speed"), ["run_at", "station_sk"])
            .groupBy("run_at", "station_sk")
            .agg(F.max("change").cast("decimal(6,2)").alias("max_wind_speed_change"))
            .withColumn("wind_found", F.lit(True)))
    return (pairs.join(week, ["run_at", "station_sk"], "left")
            .join(wind, ["run_at", "station_sk"], "left")
            .select("run_at", "station_sk", F.coalesce("avg_found", F.lit(False)).alias("avg_found"),
                    "avg_temperature", F.coalesce("wind_found", F.lit(False)).alias("wind_found"),
                    "max_wind_speed_change"))


def station_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Every landed run applied in order, each followed by both insights for its requested ids.

    One row per run and distinct requested id. Insights are taken at the run's
    instant over the dimension after all station loads and the readings stored
    by then (earlier history plus what this and earlier runs appended); ids
    that name no station get both flags false.
    """
    use_utc(spark)
    load = decide_load(spark, root, root)
    dim_final, appended = materialize(spark, load.dim_after), load.appended
    asked = run_requests(src.load_requests(spark, root), landed_runs(spark, root))
    pairs = materialize(spark, asked.join(dim_final.select("station_id", "station_sk"), "station_id", "left"))
    earliest = pairs.agg(F.min("run_at")).first()[0]
    if earliest is None:
        return spark.createDataFrame([], "run_at timestamp, station_id string, avg_found boolean, "
                                         "avg_temperature decimal(7,2), wind_found boolean, "
                                         "max_wind_speed_change decimal(6,2)")
    # Readings older than a week before the first run's week cannot count.
    since = tf.shift(tf.monday_of(tf.instant(earliest)), days=-7)
    stored = (src.fact_observation(spark, root, since=since).where(F.col(TS) >= since)
              .withColumn("loaded_at", F.lit(None).cast("timestamp")))
    facts = stored.unionByName(appended.select(*FACT_COLUMNS, F.col("run_at").alias("loaded_at")))
    found = insights_per_run(pairs.where(F.col("station_sk").isNotNull()).select("run_at", "station_sk"),
                             facts)
    return (pairs.join(found, ["run_at", "station_sk"], "left")
            .select("run_at", "station_id", F.coalesce("avg_found", F.lit(False)).alias("avg_found"),
                    "avg_temperature", F.coalesce("wind_found", F.lit(False)).alias("wind_found"),
                    "max_wind_speed_change"))


class RequestsFailed(RuntimeError):
    """Some requests of a run loaded nothing because they failed; all others are loaded."""


def run_ingest(spark: SparkSession, landing_root: str, store_root: str, as_of=defaults.AS_OF,
               raise_failed: bool = False) -> dict:
    """Load the landed runs that the store lacks, and report both insights of every requested id.

    Returns counts of what was written. With ``raise_failed`` the run ends in
    an error when any request failed, after everything else has been loaded.
    """
    use_utc(spark)

    before = read_stored(spark, store_root, "request_outcomes") if has_table(spark, store_root, "request_outcomes") else None
    reported = []

    def report(load, change) -> None:
        facts = src.fact_observation(spark, store_root).unionByName(load.appended.select(*FACT_COLUMNS))
        change.replace("insight_report", ops.insight_report(src.load_requests(spark, landing_root), load.dim_after, facts, as_of))
        now = outcomes(spark, landing_root, load)
        if before is not None:  # a blank id stays one, and is reported once
            now = now.join(before.where("outcome = 'blank_id'"), "request_id", "left_anti")
        reported.append(materialize(spark, now, "outcomes"))
        kept = [] if before is None else [before.join(reported[0], "request_id", "left_anti")]
        change.replace("request_outcomes", reduce(DataFrame.unionByName, kept, reported[0]))

    load = load_landed_runs(spark, landing_root, store_root, also=report)
    if load is None:
        return {"appended": 0, "batches": 0, "rejected_batches": 0, "failed_requests": 0}
    failed = reported[0].where("failed").count()
    if failed and raise_failed:
        raise RequestsFailed(f"{failed} requests failed; see request_outcomes in {store_root}")
    return {"appended": load.appended.count(), "batches": load.decisions.count(),
            "rejected_batches": load.decisions.where(~F.col("accepted")).count(), "failed_requests": failed}


def create_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create a store from the stored tables and report its contents per column.

    The store (a fresh folder below the checkpoint root unless ``target`` is
    given) holds the dimension and the facts partitioned by UTC date; the
    result is the row and NULL counts of the new tables, read back with their
    declared types.
    """
    from ..session import scratch_path
    from .history import table_scan
    target = target or scratch_path(spark, "store")
    create_store(spark, root, target)
    return table_scan(spark, target)


def run_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """The ingest run end to end (alias of ``station_ingest_run``)."""
    return station_ingest_run(spark, root)
