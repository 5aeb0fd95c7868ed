"""Decoding of odd response bodies, unique keys, and a stream batch that runs twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skywarden.functions import jsonfns as jf
from skywarden.functions import numeric as nf
from skywarden.functions import timefns as tf
from skywarden.operators import keys
from skywarden.operators import payloads as pl
from skywarden.sources import tables as src
from skywarden.streaming import loads

# Made-up bodies: what is one JSON object, and what only looks like one.
BODIES = {
    '{"a":1}': True, ' \n{"a":[{}]}\t': True, "{}": True, '{"a":1,"a":2}': True,
    '{"a":1}{"b":2}': False, '{"a":1} x }': False, '{"a":1}] [{"b":1}': False, '{"a":1}} {"b":{"c":1}': False,
    '{"a":1},"y":{"b":2}': False, '{"a":1},{"b":2}': False, '[{"a":1}]': False, "null": False, "": False,
    '{"a":NaN}': False, '{"a":[1}': False,
}


def test_only_one_whole_object_is_json(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = rows.select("body", jf.is_json_object("body").alias("ok"), jf.parse_object("body").isNotNull().alias("read"))
    assert {r.body: r.ok for r in got.collect()} == BODIES
    assert {r.body: r.read for r in got.collect()} == BODIES


@pytest.mark.parametrize("features, n, good", [
    ('[5, {"properties": {"timestamp": "2024-03-01T00:00:00Z"}}, null]', 3, [1]),
    ('[{"properties": {"timestamp": "x", "timestamp": "2024-03-01T00:00:00Z"}}]', 1, [0]),
    ('{"properties": {"timestamp": "x"}}', 0, []), ('"text"', 0, []), ("null", 0, [])])
def test_each_feature_is_judged_alone(spark, data_dir, features, n, good):
    # A stored landing with a made-up body.
    landed = (src.observation_payloads(spark, f"{data_dir}/sf0.001").limit(1)
              .withColumn("body", F.lit('{"features": %s}' % features)).withColumn("http_status", F.lit(200)))
    assert [r.n_features for r in pl.observation_landings(landed).collect()] == [n]
    found = pl.observation_features(landed).collect()
    assert len(found) == n
    assert sorted(r.position for r in found if r.observation_timestamp is not None) == good


def test_the_type_of_a_value_is_worked_out_once(spark, data_dir):
    """For the timestamp and three measurements; a use that works it out again costs more than reading the body."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        found = pl.observation_features(src.observation_payloads(spark, f"{data_dir}/sf0.001"))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.lower().count("schemaofvariant(") == 4


def test_keys_are_unique_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = spark.range(2_000_000).select(F.sha1(F.col("id").cast("string")).alias("station_id"))
        dim = spark.createDataFrame([(7, "A")], "station_sk long, station_id string")
        got = keys.assign_surrogate_keys(ids, dim, 16).agg(
            F.count_distinct("station_sk").alias("n"), F.min("station_sk").alias("low"), F.max("station_sk").alias("high")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (2_000_000, 8, 2_000_007)


def test_large_measure_and_trailing_newline(spark):
    row = spark.range(1).select(nf.round2_binary(F.lit(1e17)).cast("string").alias("large"),
                                tf.parse_iso_instant(F.lit("2024-03-01T00:00:00Z\n")).alias("late")).first()
    assert row.large == "100000000000000000.00" and row.late is None


def test_an_observation_batch_that_runs_twice_changes_nothing(spark, data_dir, scratch):
    root, state = f"{data_dir}/sf0.001", f"{scratch}/state"
    once = loads.stream_observation_load(spark, root, state).collect()
    facts = src.fact_observation(spark, state).count()
    dim = sorted(src.dim_station(spark, state).collect())
    loads.observation_stream_handler(spark, root, state)(src.observation_payloads(spark, root), 0)
    assert sorted(loads.stream_observation_load(spark, root, state).collect()) == sorted(once) and once
    assert src.fact_observation(spark, state).count() == facts
    assert sorted(src.dim_station(spark, state).collect(), key=str) == sorted(dim, key=str)
