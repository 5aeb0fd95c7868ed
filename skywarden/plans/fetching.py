"""From queued requests to landed tables: fetch, check, fetch the observations, store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import defaults, schemas
from ..functions import timefns as tf
from ..operators import payloads as pl
from ..session import materialize, use_utc
from ..sources import fetch as ft
from ..sources import tables as src
from ..sources.store import Change, has_table, read_stored
from . import ingest

AT_ONCE = 100_000  # requests that land together


def _landed(answers: DataFrame, run, table: str) -> DataFrame:
    """Answers in the shape of a landed table. A request lands once, so its id names the landing too."""
    rows = answers.select(
        "*", F.col("request_id").alias("fetch_id"), run.alias("run_at"), F.current_timestamp().alias("fetched_at"),
    ).withColumn("url", F.substring_index("url", "?", 1))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in schemas.TABLES[table]))


def observation_requests(accepted: DataFrame, dim: DataFrame, read_fact, run, base: str) -> DataFrame:
    """Observation requests of stations whose documents were accepted, from each planned window start to the run.

    ``accepted`` has ``request_id``, ``requested_id`` and the ``station_id`` that
    the service returned. A station that isn't stored yet has no cursor.
    """
    keyed = accepted.join(dim.select("station_id", "station_sk"), "station_id", "left")
    cursors = ingest.starting_cursors(dim, read_fact, keyed.where("station_sk is not null").select("station_sk").distinct())
    start = F.coalesce(tf.shift("cursor0", seconds=1), tf.shift(run, days=-7))
    return keyed.join(cursors, "station_sk", "left").select(
        "request_id", "requested_id", tf.iso_utc_text(start).alias("query_start"), tf.iso_utc_text(run).alias("query_end"),
        ingest.observation_url(F.col("requested_id"), start, run, base).alias("url"))


def land_requests(spark: SparkSession, root: str, store: str, fetch: Callable[[DataFrame, str], DataFrame] | None = None,
                  run_at=None, base: str = defaults.API_BASE, at_once: int = AT_ONCE) -> None:
    """Fetch every queued request that hasn't landed yet and add the answers to the landed tables in ``store``.

    The station endpoint comes first; the observations are asked for only if
    its document is accepted. ``load_requests``, the dimension and the facts
    are read below ``root``, which may be the same store. Blank ids are
    skipped. Failed requests land with their last answer and stop no other.

    Both answers of a request land in one change, and so do ``at_once``
    requests: after a stop those of the unfinished change are fetched again,
    and none lands twice. ``fetch(requests, endpoint)`` answers a table of
    requests with ``url``; without it they go to the service over HTTP, on as
    many connections as there are cores, with waits of 1 and 2 seconds between
    three tries. ``run_at`` is the run's instant, now if not given.
    """
    use_utc(spark)
    run = tf.instant(run_at or dt.datetime.now(dt.timezone.utc))
    fetch = fetch or (lambda requests, endpoint: ft.bulk_fetch(requests, spark.sparkContext.defaultParallelism))
    queue = ft.station_requests(src.load_requests(spark, root), base)
    if has_table(spark, store, "station_payloads"):
        queue = queue.join(read_stored(spark, store, "station_payloads").select("request_id"), "request_id", "left_anti")
    queue = materialize(spark, queue.select("request_id", "requested_id", "url"), "queue")
    dim, read_fact = src.dim_station(spark, root), ingest.fact_reader(spark, root)
    rounds = -(-queue.count() // at_once)
    for number in range(rounds):
        asked = queue.where(F.pmod(F.xxhash64("request_id"), F.lit(rounds)) == number)
        # Stored before anything reads them, or each reader would fetch again.
        stations = materialize(spark, _landed(fetch(asked, "station"), run, "station_payloads"), "station-answers")
        accepted = ingest.accepted_station_rows(pl.validated_stations(stations)).select("request_id", "requested_id", "station_id")
        wanted = observation_requests(accepted, dim, read_fact, run, base)
        observations = materialize(spark, _landed(fetch(wanted, "observations"), run, "observation_payloads"), "observation-answers")
        change = Change(spark, store)
        change.append("station_payloads", stations)
        change.append("observation_payloads", observations)
        change.commit()


def landed_answers(spark: SparkSession, store: str) -> DataFrame:
    """``request_id, endpoint, http_status, attempts, body`` of everything that landed in ``store``."""
    if not has_table(spark, store, "station_payloads"):
        return spark.createDataFrame([], "request_id long, endpoint string, http_status int, attempts int, body string")
    station, observations = (
        read_stored(spark, store, name).select("request_id", F.lit(endpoint).alias("endpoint"), "http_status", "attempts", "body")
        for name, endpoint in (("station_payloads", "station"), ("observation_payloads", "observations")))
    return station.unionByName(observations)
