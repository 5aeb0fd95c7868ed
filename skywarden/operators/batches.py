"""All-or-nothing checks of observation batches.

A batch is every landing of one station in one ingest run. It is rejected with
the first failing reason, in this order:

``http_status``   any landing's final status is not 200
``not_json``      any body is not one JSON object
``no_properties`` any feature lacks a non-empty ``properties`` object
``bad_timestamp`` any timestamp is absent or not an ISO-8601 date-time with offset
``bad_value``     any measurement value is a string (``"12.5"``, ``"NaN"``) or other non-number
``overflow``      an in-window value rounds beyond +/-999.99
``duplicate_instant`` two in-window features name one instant (offsets ignored)

Each check is an aggregate per batch, so a batch of a high-rate station is
reduced in every task before one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from . import payloads as pl

REASONS = ["http_status", "not_json", "no_properties", "bad_timestamp", "bad_value",
           "overflow", "duplicate_instant"]
TS = "observation_timestamp"


def _flag(cond: Column) -> Column:
    return F.max(F.coalesce(cond, F.lit(False)).cast("int")) == 1


def batch_verdicts(landings: DataFrame, features: DataFrame, keys: list[str],
                   window: DataFrame) -> DataFrame:
    """Per batch: ``reason`` (NULL when accepted), ``accepted`` and ``n_in_window``.

    ``landings`` and ``features`` carry the batch ``keys``; ``window`` holds one
    row per batch with inclusive ``window_start`` and ``window_end``.
    """
    landing_flags = (landings.groupBy(*keys)
                     .agg(_flag(F.col("http_status") != 200).alias("_status"),
                          _flag(~F.col("body_ok")).alias("_json")))
    in_window = F.col(TS).between(F.col("window_start"), F.col("window_end"))
    windowed = features.join(window, keys).withColumn("_in", F.coalesce(in_window, F.lit(False)))
    feature_flags = (windowed.groupBy(*keys)
                     .agg(_flag(~F.col("has_properties")).alias("_props"),
                          _flag(F.col(TS).isNull()).alias("_ts"),
                          _flag(pl.any_bad_value()).alias("_value"),
                          _flag(F.col("_in") & pl.any_overflow()).alias("_overflow"),
                          F.count(F.when(F.col("_in"), 1)).alias("n_in_window")))
    duplicates = (windowed.where(F.col("_in")).groupBy(*keys, TS).count()
                  .where(F.col("count") > 1).select(*keys).distinct()
                  .withColumn("_dup", F.lit(True)))
    joined = (landing_flags.join(feature_flags, keys, "left").join(duplicates, keys, "left"))
    reason = (F.when(F.col("_status"), "http_status")
              .when(F.col("_json"), "not_json")
              .when(F.coalesce("_props", F.lit(False)), "no_properties")
              .when(F.coalesce("_ts", F.lit(False)), "bad_timestamp")
              .when(F.coalesce("_value", F.lit(False)), "bad_value")
              .when(F.coalesce("_overflow", F.lit(False)), "overflow")
              .when(F.coalesce("_dup", F.lit(False)), "duplicate_instant"))
    return joined.select(*keys, reason.alias("reason"),
                         reason.isNull().alias("accepted"),
                         F.coalesce("n_in_window", F.lit(0)).alias("n_in_window"))


def request_window(landings: DataFrame, keys: list[str], end: str = "run_at") -> DataFrame:
    """Batch window from the smallest requested start to ``end`` (a column name).

    ``end`` is ``run_at`` (the run's end) or ``query_end_at`` (largest requested end).
    """
    end_col = F.max(end) if end != "run_at" else F.max("run_at")
    return landings.groupBy(*keys).agg(F.min("query_start_at").alias("window_start"),
                                       end_col.alias("window_end"))
