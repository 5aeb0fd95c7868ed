"""Row-level writes re-expressed as joins: type 1 upsert, matched update, cursor moves.

Plain Parquet has no MERGE or UPDATE; each operation computes the new table as
a DataFrame, which the caller materialises and writes to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DIM_COLUMNS = ["station_sk", "station_id", "station_name", "station_timezone", "latitude",
               "longitude", "last_observation_at"]
OVERWRITTEN = ["station_name", "station_timezone", "latitude", "longitude"]


def upsert_stations(dim: DataFrame, updates: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Type 1 upsert keyed on ``station_id``.

    ``updates`` has one row per id with the overwritten columns; a present
    update overwrites, NULLs included (a presence flag decides, never
    ``coalesce``). Stored keys and cursors are kept; ids new to ``dim`` take
    their key from ``new_keys`` and a NULL cursor.
    """
    upd = updates.select("station_id", *[F.col(c).alias(f"_new_{c}") for c in OVERWRITTEN],
                         F.lit(True).alias("_present"))
    merged = (dim.join(upd, "station_id", "full")
              .join(new_keys.select("station_id", F.col("station_sk").alias("_new_sk")),
                    "station_id", "left"))
    present = F.coalesce(F.col("_present"), F.lit(False))
    cols = [F.coalesce(F.col("station_sk"), F.col("_new_sk")).alias("station_sk"), F.col("station_id")]
    cols += [F.when(present, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in OVERWRITTEN]
    cols += [F.col("last_observation_at")]
    return merged.select(*cols).select(*DIM_COLUMNS)


def update_cursors(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Set ``last_observation_at`` on matching ``station_sk`` rows, never backward.

    ``changes`` has ``station_sk, new_cursor``; changes without a matching
    station add nothing, and applying the same changes twice is a no-op.
    """
    c = changes.select("station_sk", F.col("new_cursor").alias("_new_cursor"))
    joined = dim.join(c, "station_sk", "left")
    cursor = F.when(F.col("_new_cursor").isNull(), F.col("last_observation_at")).otherwise(
        F.greatest(F.col("last_observation_at"), F.col("_new_cursor")))
    return joined.select(*[cursor.alias(x) if x == "last_observation_at" else F.col(x)
                           for x in DIM_COLUMNS])


def latest_stored(fact: DataFrame) -> DataFrame:
    """``station_sk, latest``: the greatest stored instant per station."""
    return fact.groupBy("station_sk").agg(F.max("observation_timestamp").alias("latest"))


def repaired_cursor(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """``dim`` with each cursor raised to its station's latest stored reading."""
    return update_cursors(dim, latest_stored(fact).withColumnRenamed("latest", "new_cursor"))
