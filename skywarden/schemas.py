"""Declared schemas of the stored tables and the landed responses.

Every read uses these; nothing is inferred.
"""

from pyspark.sql import types as T

DIM_STATION = T.StructType([
    T.StructField("station_sk", T.LongType(), False),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("station_timezone", T.StringType(), True),
    T.StructField("latitude", T.DecimalType(12, 8), True),
    T.StructField("longitude", T.DecimalType(12, 8), True),
    T.StructField("last_observation_at", T.TimestampType(), True),
])

FACT_OBSERVATION = T.StructType([
    T.StructField("station_sk", T.LongType(), False),
    T.StructField("observation_timestamp", T.TimestampType(), False),
    T.StructField("temperature", T.DecimalType(5, 2), True),
    T.StructField("wind_speed", T.DecimalType(5, 2), True),
    T.StructField("humidity", T.DecimalType(5, 2), True),
])

LOAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("origin", T.StringType(), False),
])

STATION_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("request_id", T.LongType(), False),
    T.StructField("run_at", T.TimestampType(), False),
    T.StructField("requested_id", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("attempts", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

OBSERVATION_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("request_id", T.LongType(), False),
    T.StructField("run_at", T.TimestampType(), False),
    T.StructField("requested_id", T.StringType(), False),
    T.StructField("query_start", T.StringType(), False),
    T.StructField("query_end", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("attempts", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

TABLES = {
    "dim_station": DIM_STATION,
    "fact_observation": FACT_OBSERVATION,
    "load_requests": LOAD_REQUESTS,
    "station_payloads": STATION_PAYLOADS,
    "observation_payloads": OBSERVATION_PAYLOADS,
}

# Stored column limits (characters) and measurement bound after rounding.
STATION_ID_MAX_CHARS = 100
STATION_TEXT_MAX_CHARS = 500
MEASURE_LIMIT = "999.99"
