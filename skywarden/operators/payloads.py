"""Landed API responses parsed into typed rows.

Each body is parsed once into VARIANT (``functions.jsonfns``). Landings that
repeat a ``fetch_id`` are exact copies; they are removed on the small parsed
rows (landing metadata, one row per feature), so response bodies never cross
a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions import jsonfns as jf
from ..functions import numeric as nf
from ..functions import timefns as tf
from ..session import materialize, use_utc

# Measurement objects read from each observation feature, and their columns.
MEASURES = [("temperature", "temperature"), ("windSpeed", "wind_speed"),
            ("relativeHumidity", "humidity")]

_LANDING_META = ["fetch_id", "request_id", "run_at", "requested_id", "http_status", "attempts"]


# --- station documents ---------------------------------------------------------

def station_documents(landed: DataFrame) -> DataFrame:
    """One row per distinct landing of the station endpoint, with typed fields.

    Columns: landing metadata, ``body_ok`` (the body is one JSON object),
    ``properties_ok`` (``properties`` is an object), ``station_identifier``,
    ``name``, ``time_zone`` (string values, NULL otherwise), ``name_present`` /
    ``time_zone_present`` (a non-null value is there), ``coordinates``
    (``array<double>``, NULL when geometry or coordinates is absent or null)
    and ``n_coordinates``.
    """
    use_utc(landed.sparkSession)
    doc = F.col("_doc")
    props = jf.get(doc, "$.properties")
    name_v = jf.get(doc, "$.properties.name")
    tz_v = jf.get(doc, "$.properties.timeZone")
    coords = jf.get(doc, "$.geometry.coordinates", "array<variant>")
    parsed = landed.select(*_LANDING_META, jf.parse_object("body").alias("_doc"))
    typed = parsed.select(
        *_LANDING_META,
        doc.isNotNull().alias("body_ok"),
        jf.is_object(props).alias("properties_ok"),
        jf.string_value(jf.get(doc, "$.properties.stationIdentifier")).alias("station_identifier"),
        jf.string_value(name_v).alias("name"),
        jf.string_value(tz_v).alias("time_zone"),
        (~jf.is_null_or_absent(name_v)).alias("name_present"),
        (~jf.is_null_or_absent(tz_v)).alias("time_zone_present"),
        F.transform(coords, lambda c: F.try_variant_get(c, "$", "double")).alias("coordinates"),
        F.size(coords).alias("n_coordinates"),
    )
    # size() of a NULL array is -1 without ANSI mode; keep NULL either way.
    typed = typed.withColumn("n_coordinates",
                             F.when(F.col("coordinates").isNotNull(), F.col("n_coordinates")))
    # Repeated landings are exact copies: distinct rows are distinct landings.
    return typed.distinct()


def station_rejection(docs: DataFrame) -> Column:
    """First failing check of a station document, NULL when it is accepted."""
    ident = F.col("station_identifier")
    return (F.when(F.col("http_status") != 200, "http_status")
            .when(~F.col("body_ok"), "not_json")
            .when(~F.col("properties_ok"), "no_properties")
            .when(ident.isNull() | (ident == ""), "no_identifier")
            .when(F.length(ident) > schemas.STATION_ID_MAX_CHARS, "identifier_too_long")
            .when(F.coalesce(F.length("name"), F.lit(0)) > schemas.STATION_TEXT_MAX_CHARS, "name_too_long")
            .when(F.coalesce(F.length("time_zone"), F.lit(0)) > schemas.STATION_TEXT_MAX_CHARS,
                  "timezone_too_long"))


def validated_stations(landed: DataFrame) -> DataFrame:
    """Station documents with ``reason`` (first failed check) and ``accepted``."""
    docs = station_documents(landed)
    return (docs.withColumn("reason", station_rejection(docs))
            .withColumn("accepted", F.col("reason").isNull()))


def coordinate_parts(coordinates: Column) -> tuple[Column, Column]:
    """(longitude, latitude) doubles when there are two or more elements, else both NULL."""
    complete = F.coalesce(F.size(coordinates) >= 2, F.lit(False))
    return (F.when(complete, F.get(coordinates, 0)), F.when(complete, F.get(coordinates, 1)))


def station_rows(accepted_docs: DataFrame) -> DataFrame:
    """Dimension-shaped rows of accepted documents.

    Coordinates are rounded half away from zero to the stored 8 decimals.
    """
    lon, lat = coordinate_parts(F.col("coordinates"))
    return accepted_docs.select(
        "fetch_id", "request_id", "run_at", "requested_id",
        F.col("station_identifier").alias("station_id"),
        F.col("name").alias("station_name"),
        F.col("time_zone").alias("station_timezone"),
        lon.try_cast("decimal(12,8)").alias("longitude"),
        lat.try_cast("decimal(12,8)").alias("latitude"),
    )


# --- observation collections -------------------------------------------------

def observation_bodies(landed: DataFrame, *more: str) -> DataFrame:
    """Landings of the observations endpoint with ``body_ok`` and ``_features``.

    Only ``features`` is read, as VARIANT, which keeps the JSON type of every
    value the jobs inspect and lets each feature be judged on its own; the rest
    of each body is syntax-checked and skipped. ``features`` that is no array
    counts as absent. Not deduplicated: callers reduce to small rows first,
    then deduplicate. ``more`` names further columns of the landing to keep.
    """
    use_utc(landed.sparkSession)
    parsed, ok = jf.parse_with("body", "features variant")
    return landed.select(
        *_LANDING_META, *more,
        tf.parse_iso_instant("query_start").alias("query_start_at"),
        tf.parse_iso_instant("query_end").alias("query_end_at"),
        ok.alias("body_ok"),
        F.when(ok, jf.get(parsed["features"], "$", "array<variant>")).alias("_features"))


def observation_landings(landed: DataFrame) -> DataFrame:
    """One row per distinct landing: metadata, ``body_ok``, ``n_features``."""
    bodies = observation_bodies(landed)
    n = F.coalesce(F.size("_features"), F.lit(0))
    return (bodies.select(
        *_LANDING_META, "query_start_at", "query_end_at", "body_ok",
        F.when(F.col("body_ok"), F.when(n < 0, 0).otherwise(n)).alias("n_features"))
        .distinct())


# Fields of a feature's properties the loader reads; leaves stay VARIANT so a
# number can be told from a string and an explicit null from an absent key.
_MEASURE = "struct<value: variant>"
_PROPERTIES = (f"struct<timestamp: variant, temperature: {_MEASURE}, windSpeed: {_MEASURE}, "
               f"relativeHumidity: {_MEASURE}>")


def _each_measure(rows: DataFrame, columns) -> DataFrame:
    """Add ``columns(name, out)`` of every measurement, as a projection of its own.

    Within a single one for several steps, Spark would work out a value anew at
    each of the many places that use it.
    """
    return rows.withColumns({name: value for m in MEASURES for name, value in columns(*m).items()})


def _with_measures(rows: DataFrame) -> DataFrame:
    """Add the columns of each measurement in ``_p``."""
    rows = _each_measure(rows, lambda name, out: {f"_{out}_value": F.col("_p")[name]["value"]})
    rows = _each_measure(rows, lambda name, out: {f"_{out}_type": jf.json_type(F.col(f"_{out}_value"))})
    rows = _each_measure(rows, lambda name, out: {
        f"_{out}_number": F.coalesce(F.col(f"_{out}_type").rlike(jf.NUMBER_TYPES), F.lit(False)),
        f"{out}_missing": F.col(f"_{out}_value").isNull() | F.coalesce(F.col(f"_{out}_type") == F.lit("VOID"), F.lit(False))})
    rows = _each_measure(rows, lambda name, out: {
        f"{out}_raw": F.when(F.col(f"_{out}_number"), F.try_variant_get(f"_{out}_value", "$", "double")),
        f"{out}_bad": ~F.col(f"{out}_missing") & ~F.col(f"_{out}_number")})
    return with_stored_values(_with_cents(rows))


def _with_cents(rows: DataFrame) -> DataFrame:
    """Add ``<m>_cents``, each ``<m>_raw`` rounded to whole hundredths."""
    return _each_measure(rows, lambda name, out: {f"{out}_cents": nf.round2_binary_cents(F.col(f"{out}_raw"))})


def with_stored_values(rows: DataFrame) -> DataFrame:
    """Add the stored value of each ``<m>_cents``, and whether it overflows."""
    return _each_measure(rows, lambda name, out: {
        f"{out}_overflow": F.coalesce(F.abs(f"{out}_cents") > F.lit(99999.0), F.lit(False)),
        out: F.when(F.abs(f"{out}_cents") <= F.lit(99999.0), nf.cents_to_decimal(F.col(f"{out}_cents"), 5))})


def decoded_observations(spark: SparkSession, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct landings, and the features of all, from one decoding of the bodies.

    ``landing`` numbers the landings and ties features to them. Repeated
    landings are told by their metadata and text, and only the first is kept
    among the landings; a join on ``landing`` drops the features of the others.
    So neither bodies nor features are moved to find copies. Features have only
    what a load judges, and their values as hundredths (``with_stored_values``
    makes decimals of them): with that step too, the code that decodes would pass
    the 8,000 bytes up to which the JVM compiles a method, and run much slower.
    """
    numbered = landed.withColumns({"landing": F.monotonically_increasing_id(), "_text": F.xxhash64("body")})
    rows = typed_features(observation_bodies(numbered, "landing", "_text"), "landing", "_text")
    overflow = F.greatest(*(F.abs(f"{out}_cents") for _, out in MEASURES)) > 99_999  # greatest() skips NULLs
    rows = materialize(spark, _with_cents(rows).select(
        *_LANDING_META, "_text", "body_ok", "landing", "position", "has_properties", "observation_timestamp",
        any_bad_value().alias("bad_value"), overflow.alias("overflow"), *(f"{out}_cents" for _, out in MEASURES)), "observations")
    # Every landing has one row that is its first feature, or stands for none.
    landings = (rows.where("position is null or position = 0")
                .groupBy(*_LANDING_META, "_text", "body_ok").agg(F.min("landing").alias("landing")).drop("_text"))
    features = rows.where("position is not null").drop(*_LANDING_META, "_text", "body_ok", "position")
    return materialize(spark, landings, "landings"), features


def observation_features(landed: DataFrame) -> DataFrame:
    """One row per feature of every distinct landing with a JSON-object body.

    Columns: landing metadata, ``position`` (0-based), ``has_properties``
    (a properties object with at least one key), ``timestamp_is_string``,
    ``timestamp_text``, ``observation_timestamp`` (UTC instant of a full ISO
    date-time with offset, else NULL) and, per measurement, ``<m>_raw``
    (JSON number as double), ``<m>_missing``, ``<m>_bad`` (present but not a
    number), ``<m>_overflow`` and ``<m>`` (stored ``DECIMAL(5,2)`` value).

    Repeated landings of a ``fetch_id`` are exact copies, so their features
    are identical rows and ``distinct`` removes them with a hash aggregate
    (partial aggregation first, on compact rows).
    """
    rows = _feature_rows(observation_bodies(landed).where(F.col("body_ok")))
    return rows.where("position is not null").drop("body_ok")


def _feature_rows(bodies: DataFrame) -> DataFrame:
    """Distinct feature rows; a body without features gives one row whose ``position`` is NULL."""
    return typed_features(bodies).distinct()


def typed_features(bodies: DataFrame, *more: str) -> DataFrame:
    """Feature rows as in ``observation_features``, with those of repeated landings and the landing's columns ``more``.

    A body without features gives one row whose ``position`` is NULL.
    """
    landing = [*_LANDING_META, *more, "query_start_at", "query_end_at", "body_ok"]
    exploded = bodies.select(
        *landing,
        F.posexplode_outer("_features").alias("position", "_f"))
    shaped = exploded.withColumn("_p", F.try_variant_get("_f", "$.properties", _PROPERTIES))
    ts_v = F.col("_p")["timestamp"]
    # Keys are counted only where no timestamp shows that there are some.
    n_keys = jf.object_size(jf.get(F.col("_f"), "$.properties"))
    texts = shaped.select(
        *landing, "_p",
        F.col("position").cast("int").alias("position"),
        (ts_v.isNotNull() | F.coalesce(n_keys > 0, F.lit(False))).alias("has_properties"),
        jf.is_string(ts_v).alias("timestamp_is_string"))
    texts = texts.withColumn("timestamp_text", F.when(F.col("timestamp_is_string"), F.try_variant_get(ts_v, "$", "string")))
    return _with_measures(texts.withColumn("observation_timestamp", tf.parse_iso_instant("timestamp_text"))).select(
        *landing, "position", "has_properties",
        "timestamp_is_string", "timestamp_text", "observation_timestamp",
        *(f"{out}{part}" for _, out in MEASURES for part in ("_raw", "_missing", "_bad", "_overflow", "")))


def any_bad_value() -> Column:
    return F.col("temperature_bad") | F.col("wind_speed_bad") | F.col("humidity_bad")


def any_overflow() -> Column:
    return F.col("temperature_overflow") | F.col("wind_speed_overflow") | F.col("humidity_overflow")
