"""Jobs that check landed observation batches and landed keys against stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import timefns as tf
from ..operators import batches as bt
from ..operators import joins as jn
from ..operators import payloads as pl
from ..session import materialize, use_utc
from ..sources import tables as src

BATCH = ["requested_id", "run_at"]
TS = "observation_timestamp"


def validate_observations(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accept or reject each (requested id, run) batch before anything is written.

    The window spans the batch's smallest requested start and largest requested
    end. With ``quarantine``, the verdicts are computed as their own action,
    rejected batches are written there with their reason, and the verdicts are
    returned from that materialised result.
    """
    use_utc(spark)
    landed = src.observation_payloads(spark, root)
    landings = pl.observation_landings(landed)
    verdicts = bt.batch_verdicts(landings, pl.observation_features(landed), BATCH,
                                 bt.request_window(landings, BATCH, end="query_end_at"))
    out = verdicts.select(*BATCH, "accepted", "reason",
                          F.when(F.col("accepted"), F.col("n_in_window")).otherwise(F.lit(0))
                          .cast("long").alias("n_rows"))
    if quarantine is not None:
        out = materialize(spark, out, "observation_verdicts")
        out.where(~F.col("accepted")).write.mode("errorifexists").partitionBy("run_at").parquet(quarantine)
    return out


def skip_late_observations(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: features before the window start (late), inside it, and after the run."""
    use_utc(spark)
    landed = src.observation_payloads(spark, root)
    good = (pl.observation_landings(landed)
            .where((F.col("http_status") == 200) & F.col("body_ok")))
    window = bt.request_window(good, BATCH)
    feats = (pl.observation_features(landed).where(F.col("http_status") == 200)
             .where(F.col(TS).isNotNull()).join(window, BATCH))
    counts = (feats.groupBy(*BATCH)
              .agg(F.count(F.when(F.col(TS) < F.col("window_start"), 1)).alias("n_late"),
                   F.count(F.when(F.col(TS).between(F.col("window_start"), F.col("window_end")), 1))
                   .alias("n_in_window"),
                   F.count(F.when(F.col(TS) > F.col("window_end"), 1)).alias("n_after")))
    return (window.select(*BATCH).join(counts, BATCH, "left")
            .select(*BATCH, *[F.coalesce(c, F.lit(0)).alias(c)
                              for c in ["n_late", "n_in_window", "n_after"]]))


def quarantined(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rejected station landings and rejected observation batches, each with its reason."""
    landed = src.observation_payloads(spark, root)
    landings = pl.observation_landings(landed)
    verdicts = bt.batch_verdicts(landings, pl.observation_features(landed), BATCH,
                                 bt.request_window(landings, BATCH))
    stations = (pl.validated_stations(src.station_payloads(spark, root))
                .where(~F.col("accepted"))
                .select("fetch_id", "request_id", "run_at", "requested_id", "http_status", "reason"))
    return stations, verdicts.where(~F.col("accepted")).select(*BATCH, "reason")


def quarantine_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per run, rejected station documents and observation batches counted by reason.

    With ``target``, the rejected inputs are also written there as two tables,
    ``stations`` and ``observation_batches``, partitioned by run.
    """
    use_utc(spark)
    stations, batches = quarantined(spark, root)
    if target is not None:
        stations.write.mode("errorifexists").partitionBy("run_at").parquet(f"{target}/stations")
        batches.write.mode("errorifexists").partitionBy("run_at").parquet(f"{target}/observation_batches")
    s = stations.groupBy("run_at", "reason").agg(F.count(F.lit(1)).alias("n_rejected"))
    b = batches.groupBy("run_at", "reason").agg(F.count(F.lit(1)).alias("n_rejected"))
    return (s.select("run_at", F.lit("station").alias("kind"), "reason", "n_rejected")
            .unionByName(b.select("run_at", F.lit("observations").alias("kind"), "reason",
                                  "n_rejected")))


def _landed_readings(spark: SparkSession, root: str, need_properties: bool) -> DataFrame:
    """Parsable landed features keyed by the station the requested id names."""
    feats = pl.observation_features(src.observation_payloads(spark, root)).where(
        (F.col("http_status") == 200) & F.col(TS).isNotNull())
    if need_properties:
        feats = feats.where(F.col("has_properties"))
    dim = src.dim_station(spark, root).select(F.col("station_id").alias("requested_id"), "station_sk")
    return jn.with_station(feats, dim, ["station_sk"], on="requested_id")


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Observation keys repeated among landed features or already stored.

    The stored side is aggregated by key once; the landed side is joined to it,
    so a key repeated only in storage is reported too.
    """
    use_utc(spark)
    landed = (_landed_readings(spark, root, need_properties=False)
              .groupBy("station_sk", TS).agg(F.count(F.lit(1)).alias("n_landed")))
    stored = (src.fact_observation(spark, root).groupBy("station_sk", TS)
              .agg(F.count(F.lit(1)).alias("n_stored")))
    both = landed.join(stored, ["station_sk", TS], "full")
    return (both.where((F.coalesce("n_landed", F.lit(0)) > 1) | (F.col("n_stored") > 1)
                       | (F.col("n_landed").isNotNull() & F.col("n_stored").isNotNull()))
            .select("station_sk", TS, F.coalesce("n_landed", F.lit(0)).alias("n_landed"),
                    F.col("n_stored").isNotNull().alias("stored")))


def landed_reading_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings at instants already stored, and whether their values agree."""
    use_utc(spark)
    landed = materialize(spark, _landed_readings(spark, root, need_properties=True), "landed_readings")
    # Landed readings span a few days: read stored rows of that span only.
    span = landed.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "fetch_id bigint, position int, station_sk bigint, "
                                         "observation_timestamp timestamp, same_values boolean")
    lo, hi = tf.instant(span["lo"]), tf.instant(span["hi"])
    stored = src.fact_observation(spark, root, since=lo, until=hi).where(F.col(TS).between(lo, hi)).select(
        "station_sk", TS, *[F.col(c).alias(f"stored_{c}") for c in ["temperature", "wind_speed", "humidity"]])
    same = (F.col("temperature").eqNullSafe(F.col("stored_temperature"))
            & F.col("wind_speed").eqNullSafe(F.col("stored_wind_speed"))
            & F.col("humidity").eqNullSafe(F.col("stored_humidity")))
    return (landed.join(stored, ["station_sk", TS])
            .select("fetch_id", "position", "station_sk", TS, same.alias("same_values")))


def attach_station_key(spark: SparkSession, root: str) -> DataFrame:
    """Each landed feature stamped with the key of the station its request resolved to.

    The station comes from the identifier the station endpoint returned for the
    same request, so a request typed in lower case still finds its station.
    """
    use_utc(spark)
    feats = pl.observation_features(src.observation_payloads(spark, root)).where(
        F.col("http_status") == 200)
    docs = pl.station_documents(src.station_payloads(spark, root))
    resolved = (docs.where((F.col("http_status") == 200) & F.col("body_ok")
                           & F.col("station_identifier").isNotNull())
                .groupBy("request_id").agg(F.min("station_identifier").alias("station_id"))
                .join(src.dim_station(spark, root).select("station_id", "station_sk"), "station_id"))
    return (feats.join(resolved, "request_id", "left")
            .select("fetch_id", "position", "requested_id", "station_sk"))
