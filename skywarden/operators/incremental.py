"""Incremental observation loading with a cursor per station.

Runs apply in ascending ``run_at``. For one station the run's window is
``cursor + 1 s`` (or ``run_at - 7 days`` without a cursor) through ``run_at``;
an accepted batch appends its in-window features and moves the cursor to the
latest of them. Because a window depends on the previous run's outcome, the
runs of a station form a fold.

A batch may hold several response bodies, as a station can be requested twice
in one run. Bodies that agree on an instant count as one reading; a body that
names an instant twice, or bodies that disagree on its values, reject the batch.

The fold never touches feature rows: each (station, run) batch is first
reduced to a few instants (latest reading, latest overflowing reading, latest
repeated instant, latest disputed one, all at or before ``run_at``) that decide
acceptance for any window start. The fold then runs inside the JVM with ``aggregate`` over
the station's short, sorted list of run summaries, and the decisions are
joined back to the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import timefns as tf
from . import payloads as pl

TS = "observation_timestamp"
BATCH = ["station_sk", "run_at"]
FIRST_LOAD_DAYS = 7


def packed_values() -> Column:
    """The three stored values as one number, NULLs included, so that equal numbers mean equal values."""
    cents = [F.col(f"{name}_cents") for _, name in pl.MEASURES]
    parts = [F.coalesce(F.when(F.abs(c) <= 99_999, c).cast("long"), F.lit(100_000)) + 100_000 for c in cents]
    return (parts[0] * 200_001 + parts[1]) * 200_001 + parts[2]


def batch_summaries(landings: DataFrame, features: DataFrame) -> DataFrame:
    """Per (station_sk, run_at): window-independent reason and the deciding instants."""
    def flag(cond):
        return F.max(F.coalesce(cond, F.lit(False)).cast("int")) == 1

    lflags = landings.groupBy(*BATCH).agg(flag(F.col("http_status") != 200).alias("_status"),
                                          flag(~F.col("body_ok")).alias("_json"))
    upto = F.col(TS) <= F.col("run_at")
    fflags = features.groupBy(*BATCH).agg(
        flag(~F.col("has_properties")).alias("_props"),
        flag(F.col(TS).isNull()).alias("_ts"),
        flag(F.col("bad_value")).alias("_value"),
        F.max(F.when(upto, F.col(TS))).alias("max_ts"),
        F.max(F.when(upto & F.col("overflow"), F.col(TS))).alias("max_overflow_ts"))
    # Once the rows of an instant lie together, both steps below count them where they are.
    named = (features.where(F.col(TS).isNotNull() & upto).select(*BATCH, TS, "landing", packed_values().alias("_values"))
             .repartition(*BATCH, TS)
             .groupBy(*BATCH, TS, "landing")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_values").alias("_low"), F.max("_values").alias("_high"))
             .groupBy(*BATCH, TS)
             .agg(F.max("_n").alias("_n"), F.min("_low").alias("_low"), F.max("_high").alias("_high")))
    dups = named.groupBy(*BATCH).agg(F.max(F.when(F.col("_n") > 1, F.col(TS))).alias("max_dup_ts"),
                                     F.max(F.when(F.col("_low") != F.col("_high"), F.col(TS))).alias("max_disputed_ts"))
    static = (F.when(F.col("_status"), "http_status")
              .when(F.col("_json"), "not_json")
              .when(F.coalesce("_props", F.lit(False)), "no_properties")
              .when(F.coalesce("_ts", F.lit(False)), "bad_timestamp")
              .when(F.coalesce("_value", F.lit(False)), "bad_value"))
    return (lflags.join(fflags, BATCH, "left").join(dups, BATCH, "left")
            .select(*BATCH, static.alias("static_reason"), "max_ts", "max_overflow_ts",
                    "max_dup_ts", "max_disputed_ts"))


_DECISION = ("struct<run_at:timestamp,window_start:timestamp,reason:string,"
             "cursor_before:timestamp,cursor_after:timestamp>")

_FOLD = f"""
aggregate(
  runs,
  named_struct('cursor', cursor0, 'out', cast(array() as array<{_DECISION}>)),
  (acc, r) -> named_struct(
    'cursor',
    case when {{accepted}} and r.max_ts >= {{ws}} then r.max_ts else acc.cursor end,
    'out',
    concat(acc.out, array(named_struct(
      'run_at', r.run_at,
      'window_start', {{ws}},
      'reason', {{reason}},
      'cursor_before', acc.cursor,
      'cursor_after',
      case when {{accepted}} and r.max_ts >= {{ws}} then r.max_ts else acc.cursor end)))),
  acc -> acc.out)
"""


def _fold_expression() -> str:
    ws = ("coalesce(timestamp_micros(unix_micros(acc.cursor) + 1000000), "
          f"timestamp_micros(unix_micros(r.run_at) - {FIRST_LOAD_DAYS * tf.MICROS_PER_DAY}))")
    reason = (f"case when r.static_reason is not null then r.static_reason "
              f"when r.max_overflow_ts >= {ws} then 'overflow' "
              f"when r.max_dup_ts >= {ws} then 'duplicate_instant' "
              f"when r.max_disputed_ts >= {ws} then 'disputed_instant' end")
    return _FOLD.format(ws=ws, reason=reason, accepted=f"({reason}) is null")


def run_decisions(summaries: DataFrame, cursors: DataFrame) -> DataFrame:
    """Fold each station's runs in time order.

    ``cursors`` has ``station_sk, cursor0`` (the repaired starting cursor).
    Returns per (station_sk, run_at): ``window_start``, ``reason`` (NULL when
    accepted), ``accepted``, ``cursor_before`` and ``cursor_after``.
    """
    runs = (summaries.groupBy("station_sk")
            .agg(F.array_sort(F.collect_list(F.struct(
                "run_at", "static_reason", "max_ts", "max_overflow_ts", "max_dup_ts", "max_disputed_ts"))).alias("runs")))
    folded = (runs.join(cursors, "station_sk", "left")
              .select("station_sk", F.explode(F.expr(_fold_expression())).alias("d")))
    return folded.select("station_sk", "d.run_at", "d.window_start", "d.reason",
                         F.col("d.reason").isNull().alias("accepted"), "d.cursor_before", "d.cursor_after")


def appended_rows(features: DataFrame, decisions: DataFrame) -> DataFrame:
    """Instants of accepted batches inside their window, each once, as fact rows plus ``run_at``."""
    acc = decisions.where(F.col("accepted")).select(*BATCH, "window_start")
    readings = (features.join(acc, BATCH)
                .where(F.col(TS).between(F.col("window_start"), F.col("run_at")))
                .select("station_sk", TS, *(f"{name}_cents" for _, name in pl.MEASURES), "run_at").distinct())
    return pl.with_stored_values(readings).select("station_sk", TS, "temperature", "wind_speed", "humidity", "run_at")
