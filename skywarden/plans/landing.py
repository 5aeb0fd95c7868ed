"""Jobs over the landed API responses: decoding, extraction and checks.

Each returns a DataFrame computed from ``station_payloads`` and/or
``observation_payloads`` below ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions import jsonfns as jf
from ..functions import numeric as nf
from ..operators import payloads as pl
from ..session import use_utc
from ..sources import tables as src


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landing of either endpoint: is the whole body one JSON object?"""
    def flags(df: DataFrame, source: str) -> DataFrame:
        return (df.select(F.lit(source).alias("source"), "fetch_id", "http_status",
                          jf.is_json_object("body").alias("is_json"))
                .dropDuplicates(["fetch_id"]))
    return (flags(src.station_payloads(spark, root), "station")
            .unionByName(flags(src.observation_payloads(spark, root), "observation")))


def station_source(spark: SparkSession, root: str) -> DataFrame:
    """Landed station responses read into one typed row per distinct landing."""
    use_utc(spark)
    docs = pl.station_documents(src.station_payloads(spark, root))
    return docs.select("fetch_id", "run_at", "requested_id", "http_status", "body_ok",
                       "station_identifier", "name", "time_zone", "coordinates")


def observation_source(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landing: body check, feature count and features inside the request window."""
    use_utc(spark)
    landed = src.observation_payloads(spark, root)
    landings = pl.observation_landings(landed)
    feats = pl.observation_features(landed)
    in_range = (feats.where(F.col("observation_timestamp").between(F.col("query_start_at"),
                                                                  F.col("query_end_at")))
                .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_in")))
    ok = (F.col("http_status") == 200) & F.col("body_ok")
    return (landings.join(in_range, "fetch_id", "left")
            .select("fetch_id", "requested_id", "run_at", ok.alias("body_ok"),
                    F.when(ok, F.col("n_features")).cast("int").alias("n_features"),
                    F.when(ok, F.coalesce("_in", F.lit(0))).cast("int").alias("n_in_range")))


def explode_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per feature of each distinct, successful JSON landing."""
    use_utc(spark)
    feats = pl.observation_features(src.observation_payloads(spark, root))
    return (feats.where(F.col("http_status") == 200)
            .select("fetch_id", "requested_id", "run_at", "position", "has_properties",
                    "timestamp_text"))


def extract_station(spark: SparkSession, root: str) -> DataFrame:
    """Dimension-shaped rows of successful landings that carry a non-empty identifier."""
    use_utc(spark)
    docs = pl.station_documents(src.station_payloads(spark, root))
    ok = docs.where((F.col("http_status") == 200) & F.col("body_ok")
                    & (F.coalesce(F.col("station_identifier"), F.lit("")) != ""))
    return pl.station_rows(ok).select("fetch_id", "run_at", "requested_id", "station_id",
                                      "station_name", "station_timezone", "longitude", "latitude")


def extract_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """How each JSON station document's coordinates resolve to longitude and latitude."""
    docs = pl.station_documents(src.station_payloads(spark, root)).where(F.col("body_ok"))
    lon, lat = pl.coordinate_parts(F.col("coordinates"))
    return docs.select("fetch_id", F.col("n_coordinates").cast("int").alias("n_coordinates"),
                       F.coalesce(F.col("n_coordinates") >= 2, F.lit(False)).alias("complete"),
                       lon.alias("longitude"), lat.alias("latitude"))


def extract_observation(spark: SparkSession, root: str) -> DataFrame:
    """Typed, rounded fact-shaped rows of every usable landed feature."""
    use_utc(spark)
    feats = pl.observation_features(src.observation_payloads(spark, root))
    usable = feats.where((F.col("http_status") == 200) & F.col("has_properties")
                         & F.col("observation_timestamp").isNotNull())
    return usable.select("fetch_id", "position", "requested_id", "observation_timestamp",
                         "temperature", "wind_speed", "humidity",
                         (~(pl.any_bad_value() | pl.any_overflow())).alias("valid"))


def round_measure(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric landed measurement with its stored two-decimal rounding."""
    feats = pl.observation_features(src.observation_payloads(spark, root)).where(
        F.col("http_status") == 200)
    per_measure = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"{out}_raw").alias("raw"))
        for name, out in pl.MEASURES]))
    return (feats.select("fetch_id", "position", per_measure.alias("m"))
            .where(F.col("m.raw").isNotNull())
            .select("fetch_id", "position", F.col("m.measure").alias("measure"),
                    F.col("m.raw").alias("raw"), nf.round2_binary(F.col("m.raw")).alias("rounded")))


def parse_iso_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each feature timestamp text with its UTC instant, and whether it is a full ISO date-time."""
    use_utc(spark)
    feats = pl.observation_features(src.observation_payloads(spark, root))
    return (feats.where((F.col("http_status") == 200) & F.col("timestamp_is_string"))
            .select("fetch_id", "position", "timestamp_text",
                    F.col("observation_timestamp").alias("parsed"),
                    F.col("observation_timestamp").isNotNull().alias("ok")))


def validate_station(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accept or reject each distinct station landing, with the first failed check.

    With ``quarantine``, rejected landings and their reasons are written there
    (partitioned by run) before the verdicts are returned.
    """
    use_utc(spark)
    checked = pl.validated_stations(src.station_payloads(spark, root))
    out = checked.select("fetch_id", "requested_id", "run_at", "accepted", "reason")
    if quarantine is not None:
        out.where(~F.col("accepted")).write.mode("errorifexists").partitionBy("run_at").parquet(quarantine)
    return out


def quality_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Non-fatal notices counted by station and reason."""
    docs = pl.station_documents(src.station_payloads(spark, root))
    ok_docs = docs.where((F.col("http_status") == 200) & F.col("body_ok")
                         & (F.coalesce(F.col("station_identifier"), F.lit("")) != ""))
    station_reasons = F.array_compact(F.array(
        F.when(~F.col("name_present"), F.lit("name_missing")),
        F.when(F.col("name") == "", F.lit("name_empty")),
        F.when(~F.col("time_zone_present") | (F.col("time_zone") == ""), F.lit("timezone_missing")),
        F.when(~F.coalesce(F.col("n_coordinates") >= 2, F.lit(False)), F.lit("coordinates_incomplete")),
    ))
    from_stations = ok_docs.select(F.col("station_identifier").alias("station_id"),
                                   F.explode(station_reasons).alias("reason"))
    feats = pl.observation_features(src.observation_payloads(spark, root)).where(
        (F.col("http_status") == 200) & F.col("has_properties"))
    feature_reasons = F.array_compact(F.array(*[
        F.when(F.col(f"{out}_missing"), F.lit(f"{out}_missing")) for _, out in pl.MEASURES]))
    from_features = feats.select(F.col("requested_id").alias("station_id"),
                                 F.explode(feature_reasons).alias("reason"))
    return (from_stations.unionByName(from_features)
            .groupBy("station_id", "reason").agg(F.count(F.lit(1)).alias("n")))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Landed values that would not fit the stored column types."""
    docs = pl.station_documents(src.station_payloads(spark, root)).where(
        (F.col("http_status") == 200) & F.col("body_ok"))
    ident = F.col("station_identifier")
    limit = schemas.STATION_TEXT_MAX_CHARS
    station_problems = F.array_compact(F.array(
        F.when(ident.isNull() | (ident == ""),
               F.struct(F.lit("station_id").alias("c"), F.lit("missing").alias("p")))
        .when(F.length(ident) > schemas.STATION_ID_MAX_CHARS,
              F.struct(F.lit("station_id").alias("c"), F.lit("too_long").alias("p"))),
        F.when(F.length("name") > limit,
               F.struct(F.lit("station_name").alias("c"), F.lit("too_long").alias("p"))),
        F.when(F.length("time_zone") > limit,
               F.struct(F.lit("station_timezone").alias("c"), F.lit("too_long").alias("p"))),
    ))
    from_docs = docs.select("fetch_id", F.lit(None).cast("int").alias("position"),
                            F.explode(station_problems).alias("x"))
    feats = pl.observation_features(src.observation_payloads(spark, root)).where(
        (F.col("http_status") == 200) & F.col("has_properties"))
    feature_problems = F.array_compact(F.array(*[
        F.when(F.col(f"{out}_overflow"),
               F.struct(F.lit(out).alias("c"), F.lit("overflow").alias("p")))
        for _, out in pl.MEASURES]))
    from_feats = feats.select("fetch_id", "position", F.explode(feature_problems).alias("x"))
    return (from_docs.unionByName(from_feats)
            .select("fetch_id", "position", F.col("x.c").alias("column_name"),
                    F.col("x.p").alias("problem")))


def requested_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Successful station fetches whose returned identifier differs from the requested id."""
    docs = pl.station_documents(src.station_payloads(spark, root))
    ident = F.col("station_identifier")
    hits = docs.where((F.col("http_status") == 200) & F.col("body_ok") & ident.isNotNull()
                      & (ident != "") & (ident != F.col("requested_id")))
    return hits.select("fetch_id", "requested_id", ident.alias("station_identifier"),
                       (F.lower(ident) == F.lower(F.col("requested_id"))).alias("case_only"))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landings stored more than once, per table and fetch."""
    def dups(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(source).alias("source"), "fetch_id", "copies"))
    return (dups(src.station_payloads(spark, root).select("fetch_id"), "station")
            .unionByName(dups(src.observation_payloads(spark, root).select("fetch_id"), "observation")))


def fetch_outcome_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed fetches per run, endpoint and final status: retries and non-JSON bodies."""
    use_utc(spark)
    def outcome(df: DataFrame, endpoint: str) -> DataFrame:
        rows = (df.select("fetch_id", "run_at", "http_status", "attempts",
                          jf.is_json_object("body").alias("is_json"))
                .dropDuplicates(["fetch_id"]))
        return (rows.groupBy("run_at", "http_status")
                .agg(F.count(F.lit(1)).alias("n_fetches"),
                     F.count(F.when(F.col("attempts") > 1, 1)).alias("n_retried"),
                     F.max("attempts").alias("max_attempts"),
                     F.count(F.when((F.col("http_status") == 200) & ~F.col("is_json"), 1))
                     .alias("n_not_json"))
                .select(F.lit(endpoint).alias("endpoint"), "run_at", "http_status", "n_fetches",
                        "n_retried", F.col("max_attempts").cast("int"), "n_not_json"))
    return (outcome(src.station_payloads(spark, root), "station")
            .unionByName(outcome(src.observation_payloads(spark, root), "observations")))


def extract_measure(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement of every usable landed feature: how it reads and what is stored.

    ``kind`` is 'number', 'missing' (absent, {}, null object or null value) or
    'bad' (a string such as "12.5" or "NaN", or another non-number); ``value``
    is the stored ``DECIMAL(5,2)`` (NULL when missing, bad or out of range).
    """
    feats = pl.observation_features(src.observation_payloads(spark, root)).where(
        (F.col("http_status") == 200) & F.col("has_properties"))
    per_measure = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 F.when(F.col(f"{out}_missing"), "missing").when(F.col(f"{out}_bad"), "bad")
                 .otherwise("number").alias("kind"),
                 F.col(out).alias("value"))
        for name, out in pl.MEASURES]))
    return (feats.select("fetch_id", "position", per_measure.alias("m"))
            .select("fetch_id", "position", "m.measure", "m.kind", "m.value"))
