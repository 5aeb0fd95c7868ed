"""Ingest jobs: station upserts, incremental observation loads, cursors and planning.

Every job returns a DataFrame. Jobs with a ``target`` parameter also write the
new table into that (fresh) folder; ``pipeline.run_ingest`` performs a whole
run against a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import defaults
from ..functions import text as tx
from ..functions import timefns as tf
from ..operators import incremental as inc
from ..operators import keys as ky
from ..operators import merge as mg
from ..operators import payloads as pl
from ..session import materialize, use_utc
from ..sources import tables as src

TS = "observation_timestamp"
STATION_VALUES = ["station_name", "station_timezone", "latitude", "longitude"]


def _parts(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


# --- requests, windows and URLs -----------------------------------------------

def normalize_station_id(spark: SparkSession, root: str) -> DataFrame:
    """Every request's station id with surrounding Unicode white space removed."""
    req = src.load_requests(spark, root)
    sid = tx.strip_space("station_id")
    return req.select("request_id", sid.alias("station_id"), (sid != "").alias("valid"))


def planned_windows(dim: DataFrame, read_fact, requests: DataFrame, run_at) -> DataFrame:
    """Observation windows of the stations requested for the run at ``run_at``.

    Requests queued in the ten minutes up to the run count; the cursor is the
    later of the stored cursor and the latest stored reading (read only from
    the requested stations' smallest cursor on, see ``starting_cursors``).
    """
    run = tf.instant(run_at)
    ids = (requests.where(F.col("requested_at").between(tf.shift(run, seconds=-600), run))
           .select(tx.strip_space("station_id").alias("station_id"))
           .where(F.col("station_id") != "").distinct())
    stations = dim.join(ids, "station_id", "left_semi")
    cursors = starting_cursors(dim, read_fact, stations.select("station_sk"))
    return (stations.join(cursors, "station_sk", "left")
            .select("station_id", "station_sk",
                    F.coalesce(tf.shift("cursor0", seconds=1), tf.shift(run, days=-7)).alias("window_start"),
                    run.alias("window_end")))


def plan_fetch_window(spark: SparkSession, root: str, run_at=defaults.RUN_AT) -> DataFrame:
    """For each station requested for the run, the observation window to fetch."""
    use_utc(spark)
    return planned_windows(src.dim_station(spark, root), fact_reader(spark, root),
                           src.load_requests(spark, root), run_at)


def observation_url(station_id, start, end, base: str = defaults.API_BASE):
    """Request URL with ISO-8601 ``start`` and ``end`` query parameters, percent-encoded."""
    path = F.concat(F.lit("stations/"), station_id, F.lit("/observations"))
    return F.concat(tx.join_url(base, path), F.lit("?start="), F.url_encode(tf.iso_utc_text(start)),
                    F.lit("&end="), F.url_encode(tf.iso_utc_text(end)))


def build_request_url(spark: SparkSession, root: str, run_at=defaults.RUN_AT,
                      base: str = defaults.API_BASE) -> DataFrame:
    """The observation request URL of each planned fetch window."""
    windows = plan_fetch_window(spark, root, run_at)
    return windows.select("station_id", observation_url(F.col("station_id"), F.col("window_start"),
                                                        F.col("window_end"), base).alias("url"))


def week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """For each landed run instant: last week's closed bounds and the trailing-window start."""
    use_utc(spark)
    runs = src.observation_payloads(spark, root).select("run_at").distinct()
    monday = tf.monday_of("run_at")
    start = tf.shift("run_at", days=-7)
    return runs.select("run_at", tf.shift(monday, days=-7).alias("last_week_start"),
                       monday.alias("last_week_end"), start.alias("wind_window_start"),
                       start.alias("first_load_start"))


# --- cursors and constraints -------------------------------------------------

def repair_station_cursors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stations whose cursor lags their latest stored reading, with the repaired cursor.

    With ``target``, the repaired dimension is also written there.
    """
    dim = src.dim_station(spark, root)
    latest = mg.latest_stored(src.fact_observation(spark, root))
    lagging = (dim.join(latest, "station_sk")
               .where(F.col("last_observation_at").isNull()
                      | (F.col("last_observation_at") < F.col("latest")))
               .select("station_sk", "station_id", F.col("last_observation_at").alias("old_cursor"),
                       F.col("latest").alias("new_cursor")))
    if target is not None:
        mg.update_cursors(dim, lagging).write.mode("errorifexists").parquet(target)
    return lagging


def update_matching(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The dimension after raising cursors to each station's latest stored reading.

    Only matching rows change; changes for unknown stations add nothing.
    """
    dim = src.dim_station(spark, root)
    out = mg.repaired_cursor(dim, src.fact_observation(spark, root))
    if target is None:
        return out
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored observation keys that the station dimension lacks."""
    return ky.orphans(src.fact_observation(spark, root), src.dim_station(spark, root))


# --- station loads -----------------------------------------------------------

def accepted_station_rows(checked: DataFrame) -> DataFrame:
    """Dimension-shaped rows of accepted station documents, one per distinct landing.

    ``checked`` is the output of ``payloads.validated_stations``.
    """
    return pl.station_rows(checked.where(F.col("accepted")))


def checked_stations(spark: SparkSession, root: str) -> DataFrame:
    """Validated station landings (small rows, bodies dropped), computed once per job."""
    return materialize(spark, pl.validated_stations(src.station_payloads(spark, root)))


def station_run_values(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (station_id, run_at), the values the run sets, and the runs rejected for disagreeing.

    All accepted documents of one station in one run must carry the same
    values, or that station's run is rejected.
    """
    values = F.struct(*STATION_VALUES)
    per_run = rows.groupBy("station_id", "run_at").agg(
        F.count_distinct(F.to_json(values)).alias("_variants"), F.min(values).alias("v"))
    agreed = per_run.where(F.col("_variants") == 1).select("station_id", "run_at", "v.*")
    conflicting = (per_run.where(F.col("_variants") > 1)
                   .select("station_id", "run_at", F.lit("conflicting_documents").alias("reason")))
    return agreed, conflicting


def loaded_stations(dim: DataFrame, checked: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """The dimension after every landed run, and the quarantined documents.

    ``checked`` holds validated station landings. Runs apply in ``run_at``
    order; under type 1 only a station's latest accepted run decides its values.
    """
    rows = accepted_station_rows(checked)
    agreed, conflicting = station_run_values(rows)
    latest = (agreed.groupBy("station_id")
              .agg(F.max_by(F.struct(*STATION_VALUES), F.col("run_at")).alias("v"))
              .select("station_id", "v.*"))
    new_ids = latest.select("station_id").join(dim.select("station_id"), "station_id", "left_anti")
    new_keys = ky.assign_surrogate_keys(new_ids, dim, parts)
    merged = mg.upsert_stations(dim, latest, new_keys)
    rejected = (checked.where(~F.col("accepted"))
                .select("fetch_id", "run_at", "requested_id", "station_identifier", "reason")
                .unionByName(rows.join(conflicting, ["station_id", "run_at"])
                             .select("fetch_id", "run_at", "requested_id",
                                     F.col("station_id").alias("station_identifier"), "reason")))
    return merged, rejected


def load_stations(spark: SparkSession, root: str, target: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """Type 1 load of every landed station run into the dimension; returns the new dimension.

    With ``target`` the new dimension is written there (and rejected documents
    to ``quarantine`` when given); stored keys never change.
    """
    use_utc(spark)
    merged, rejected = loaded_stations(src.dim_station(spark, root),
                                       checked_stations(spark, root), _parts(spark))
    if target is None:
        return merged
    if quarantine is not None:
        rejected.write.mode("errorifexists").partitionBy("run_at").parquet(quarantine)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """New keys for accepted station identifiers the dimension lacks."""
    dim = src.dim_station(spark, root)
    checked = pl.validated_stations(src.station_payloads(spark, root))
    ids = (accepted_station_rows(checked).select("station_id").distinct()
           .join(dim.select("station_id"), "station_id", "left_anti"))
    return ky.assign_surrogate_keys(ids, dim, _parts(spark))


def upsert_returning(spark: SparkSession, root: str, run_at=defaults.RUN_AT,
                     target: str | None = None) -> DataFrame:
    """Upsert the accepted documents of one run; return each merged station's key and cursor."""
    use_utc(spark)
    dim = src.dim_station(spark, root)
    checked = pl.validated_stations(src.station_payloads(spark, root))
    rows = accepted_station_rows(checked).where(F.col("run_at") == tf.instant(run_at))
    updates = (rows.groupBy("station_id")
               .agg(F.max_by(F.struct(*STATION_VALUES), F.col("fetch_id")).alias("v"))
               .select("station_id", "v.*"))
    new_ids = updates.select("station_id").join(dim.select("station_id"), "station_id", "left_anti")
    merged = mg.upsert_stations(dim, updates, ky.assign_surrogate_keys(new_ids, dim, _parts(spark)))
    if target is not None:
        merged.write.mode("errorifexists").parquet(target)
        merged = spark.read.parquet(target)
    return merged.join(updates.select("station_id"), "station_id", "left_semi").select(
        "station_id", "station_sk", "last_observation_at")


def station_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Name and time zone values each accepted run overwrites, run by run."""
    use_utc(spark)
    dim = src.dim_station(spark, root)
    checked = pl.validated_stations(src.station_payloads(spark, root))
    agreed, _ = station_run_values(accepted_station_rows(checked))
    history = agreed.join(dim.select("station_id", F.col("station_name").alias("_n0"),
                                     F.col("station_timezone").alias("_z0")), "station_id", "left")
    order = Window.partitionBy("station_id").orderBy("run_at")
    out = None
    for col, first in [("station_name", "_n0"), ("station_timezone", "_z0")]:
        before = F.coalesce(F.lag(F.struct(F.col(col).alias("x"))).over(order),
                            F.struct(F.col(first).alias("x")))
        step = (history.select("station_id", "run_at", F.lit(col).alias("column_name"),
                               before.alias("_old"), F.col(col).alias("new_value"))
                .select("station_id", "run_at", "column_name", F.col("_old.x").alias("old_value"),
                        "new_value")
                .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
        out = step if out is None else out.unionByName(step)
    return out


# --- observation loads -------------------------------------------------------

def resolved_batches(landings: DataFrame, features: DataFrame, checked: DataFrame,
                     dim_after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Observation landings and features keyed by the station their request resolved to.

    A landing belongs to the station named by the accepted station document of
    the same request; landings without one load nothing. ``landings`` and
    ``features`` come from ``payloads.decoded_observations``; features take the
    station, run and status of their landing.
    """
    resolved = (accepted_station_rows(checked)
                .groupBy("request_id").agg(F.min("station_id").alias("station_id"))
                .join(dim_after.select("station_id", "station_sk"), "station_id")
                .select("request_id", "station_sk"))
    # Stored, as its few numbers for each landing are then known to be small enough to send to every task.
    named = materialize(landings.sparkSession, landings.join(resolved, "request_id").select(
        "landing", "station_sk", "run_at", "http_status", "body_ok"), "batches")
    return named, features.join(named.drop("body_ok"), "landing")


def starting_cursors(dim_after: DataFrame, read_fact, stations: DataFrame) -> DataFrame:
    """``station_sk, cursor0``: each batch station's cursor raised to its latest stored reading.

    Only readings at or after the smallest cursor of the batch stations can
    raise a cursor, so the stored table is read from that instant on (which
    prunes date partitions). Stations without a cursor need their whole
    history.
    ``read_fact(since)`` reads the stored readings from ``since`` (a Column) on.
    """
    cursors = dim_after.join(stations, "station_sk", "left_semi").select("station_sk", "last_observation_at")
    summary = cursors.agg(F.min("last_observation_at").alias("lowest"),
                          F.count_if(F.col("last_observation_at").isNull()).alias("n_unset")).first()
    lowest, n_unset = summary["lowest"], summary["n_unset"] or 0
    parts = []
    if lowest is not None:
        since = tf.instant(lowest)
        parts.append(read_fact(since).where(F.col(TS) >= since).select("station_sk", TS))
    unset = cursors.where(F.col("last_observation_at").isNull()).select("station_sk")
    if n_unset:
        parts.append(read_fact(None).join(unset, "station_sk", "left_semi").select("station_sk", TS))
    if parts:
        stored = parts[0]
        for extra in parts[1:]:
            stored = stored.unionByName(extra)
        latest = mg.latest_stored(stored)
    else:
        latest = cursors.select("station_sk", F.lit(None).cast("timestamp").alias("latest")).limit(0)
    return (cursors.join(latest, "station_sk", "left")
            .select("station_sk", F.greatest("last_observation_at", "latest").alias("cursor0")))


def observation_load(dim_after: DataFrame, read_fact, landings: DataFrame,
                     features: DataFrame, checked: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decisions per (station, run), appended fact rows, and the final cursors.

    ``landings`` and ``features`` come from ``payloads.decoded_observations``;
    ``read_fact(since)`` reads stored readings. Cursors start repaired
    (raised to each station's latest stored reading).
    """
    landings, features = resolved_batches(landings, features, checked, dim_after)
    start = starting_cursors(dim_after, read_fact, landings.select("station_sk").distinct())
    decisions = inc.run_decisions(inc.batch_summaries(landings, features), start)
    # One small row per (station, run), read by both the append and the cursor update.
    decisions = materialize(decisions.sparkSession, decisions)
    appended = inc.appended_rows(features, decisions)
    final = (decisions.groupBy("station_sk")
             .agg(F.max_by("cursor_after", "run_at").alias("new_cursor")))
    return decisions, appended, final


def _observation_inputs(spark: SparkSession, root: str, run_at=None):
    """Inputs of the observation load, each computed once: the dimension after the
    station load, stored facts, parsed landings and features, checked station landings."""
    checked = checked_stations(spark, root)
    dim_after, _ = loaded_stations(src.dim_station(spark, root), checked, _parts(spark))
    dim_after = materialize(spark, dim_after)
    landed = src.observation_payloads(spark, root)
    if run_at is not None:
        landed = landed.where(F.col("run_at") == tf.instant(run_at))
    landings, features = pl.decoded_observations(spark, landed)
    return dim_after, fact_reader(spark, root), landings, features, checked


def fact_reader(spark: SparkSession, root: str):
    """``since -> DataFrame`` over the stored readings below ``root``."""
    def read(since=None):
        return src.fact_observation(spark, root, since=since)
    return read


def load_observations(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows the incremental load appends over every landed run, in run order."""
    use_utc(spark)
    _, appended, _ = observation_load(*_observation_inputs(spark, root))
    return appended.select("station_sk", TS, "temperature", "wind_speed", "humidity")


def append_returning(spark: SparkSession, root: str, run_at=defaults.RUN_AT) -> DataFrame:
    """Keys appended by one run's accepted batches (all or nothing per station)."""
    use_utc(spark)
    _, appended, _ = observation_load(*_observation_inputs(spark, root, run_at))
    return appended.select("station_sk", TS, "run_at")


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and run: rows the load inserted and the latest inserted instant."""
    use_utc(spark)
    decisions, appended, _ = observation_load(*_observation_inputs(spark, root))
    counts = appended.groupBy("station_sk", "run_at").agg(
        F.count(F.lit(1)).alias("n_inserted"), F.max(TS).alias("latest_inserted"))
    return (decisions.join(counts, ["station_sk", "run_at"], "left")
            .select("station_sk", "run_at", "accepted", "reason",
                    F.coalesce("n_inserted", F.lit(0)).alias("n_inserted"), "latest_inserted"))


def advance_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after the load, each cursor at its latest inserted (or stored) instant."""
    use_utc(spark)
    inputs = _observation_inputs(spark, root)
    dim_after, fact = inputs[0], src.fact_observation(spark, root)
    _, _, final = observation_load(*inputs)
    repaired = mg.repaired_cursor(dim_after, fact)
    return mg.update_cursors(repaired, final)


def format_iso_timestamp(spark: SparkSession, root: str, run_at=defaults.RUN_AT) -> DataFrame:
    """ISO-8601 text (UTC, ``+00:00``, fraction only when non-zero) of each planned window."""
    windows = plan_fetch_window(spark, root, run_at)
    return windows.select("station_id", tf.iso_utc_text("window_start").alias("start_text"),
                          tf.iso_utc_text("window_end").alias("end_text"))


def resolve_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The one instant each landed ingest run uses, for its fetch windows and its insights.

    A run's clock is read once: ``as_of`` is the run's own instant, and its
    request window opens ten minutes before.
    """
    use_utc(spark)
    runs = src.station_payloads(spark, root).select("run_at").union(
        src.observation_payloads(spark, root).select("run_at")).distinct()
    return runs.select("run_at", F.col("run_at").alias("as_of"),
                       tf.shift("run_at", seconds=-600).alias("requests_from"))


def shift_timestamp(spark: SparkSession, root: str, run_at=defaults.RUN_AT) -> DataFrame:
    """Fixed shifts of each station's cursor for the run at ``run_at``.

    ``next_start`` is the cursor plus one second (where the next fetch starts);
    ``first_load_start`` is the run minus seven days (used without a cursor).
    """
    use_utc(spark)
    return src.dim_station(spark, root).select(
        "station_id", "last_observation_at",
        tf.shift("last_observation_at", seconds=1).alias("next_start"),
        tf.shift(tf.instant(run_at), days=-7).alias("first_load_start"))
