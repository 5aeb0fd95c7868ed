"""Column functions: rounding rules, calendar bounds, ISO text, ids and URLs."""

from __future__ import annotations

import decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from skywarden.functions import numeric as nf
from skywarden.functions import text as tx
from skywarden.functions import timefns as tf


def test_measure_rounding_uses_exact_binary_value(spark):
    cases = {2.675: "2.67", 2.665: "2.67", 0.125: "0.12", 0.375: "0.38", 1.005: "1.00",
             0.005: "0.01", -2.675: "-2.67", 0.0: "0.00", 999.994: "999.99"}
    df = spark.createDataFrame([(x,) for x in cases], "x double")
    got = {r.x: str(r.r) for r in df.select("x", nf.round2_binary(F.col("x")).alias("r")).collect()}
    assert got == cases


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200))
def test_measure_rounding_matches_python_round(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.c for r in df.select(nf.round2_binary_cents(F.col("x")).alias("c")).collect()]
    want = [float(round(decimal.Decimal(repr(round(x, 2))) * 100)) for x in xs]
    assert got == want


def test_rounding_is_symmetric(spark):
    xs = [i / 1000 for i in range(-3000, 3000, 7)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(nf.round2_binary_cents(F.col("x")).alias("a"),
                     nf.round2_binary_cents(-F.col("x")).alias("b")).collect()
    assert all(r.a == -r.b for r in rows)


def test_mean_rounds_half_away_from_integer_cents(spark):
    rows = [(-1, 2, "-0.01"), (1, 2, "0.01"), (10000, 20001, "0.00"), (0, 0, None), (7000, 3, "23.33")]
    df = spark.createDataFrame(rows, "s long, n long, want string")
    got = df.select(nf.mean_half_away(F.col("s"), F.col("n")).cast("string").alias("g"), "want").collect()
    assert all(r.g == r.want for r in got)


def test_exact_mean_is_nearest_double(spark):
    df = spark.createDataFrame([(-1, 2), (7000, 3)], "s long, n long")
    got = [r.m for r in df.select(nf.exact_mean(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [-0.005, 70.0 / 3]


def test_week_bounds_are_utc_and_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start, end = tf.last_week_bounds("2024-01-24 12:00:00")
        row = spark.range(1).select(tf.micros(start).alias("s"), tf.micros(end).alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == tf.to_micros("2024-01-15 00:00:00")
    assert row.e == tf.to_micros("2024-01-22 00:00:00")


def test_monday_midnight_maps_to_itself(spark):
    row = spark.range(1).select(tf.micros(tf.monday_of(tf.instant("2024-01-22 00:00:00"))).alias("m")).first()
    assert row.m == tf.to_micros("2024-01-22 00:00:00")


def test_iso_parsing_accepts_only_full_date_times_with_offset(spark):
    texts = ["2024-01-18T07:00:00-05:00", "2024-01-18T12:00:00Z", "2024-01-18T12:00:00.5+00:00",
             "", "nope", "2024", "2024-01-18T12:00:00", "2024-01-18T12:00:00.1234567Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(tf.micros(tf.parse_iso_instant("t")).alias("p")).collect()]
    noon = tf.to_micros("2024-01-18 12:00:00")
    assert got == [noon, noon, noon + 500_000, None, None, None, None, None]


def test_iso_text_drops_zero_fraction(spark):
    df = spark.createDataFrame([(tf.to_micros("2024-03-04 11:00:01"),), (tf.to_micros("2024-03-04 11:00:01") + 5,)],
                               "u long")
    got = [r.t for r in df.select(tf.iso_utc_text(F.timestamp_micros("u")).alias("t")).collect()]
    assert got == ["2024-03-04T11:00:01+00:00", "2024-03-04T11:00:01.000005+00:00"]


def test_strip_space_removes_unicode_white_space_only_at_the_ends(spark):
    raw = ["  QAB12\t", " q ab ", "\n", "X", "　Y　"]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r.t for r in df.select(tx.strip_space("s").alias("t")).collect()]
    assert got == ["QAB12", "q ab", "", "X", "Y"]
    again = spark.createDataFrame([(s,) for s in got], "s string").select(tx.strip_space("s").alias("t"))
    assert [r.t for r in again.collect()] == got


def test_url_parameters_are_percent_encoded(spark):
    from skywarden.plans.ingest import observation_url
    df = spark.createDataFrame([("ST001", tf.to_micros("2024-01-17 12:00:00"), tf.to_micros("2024-01-24 12:00:00"))],
                               "sid string, s long, e long")
    url = df.select(observation_url(F.col("sid"), F.timestamp_micros("s"), F.timestamp_micros("e"),
                                    "https://api.test/").alias("u")).first().u
    assert url == ("https://api.test/stations/ST001/observations?start=2024-01-17T12%3A00%3A00%2B00%3A00"
                   "&end=2024-01-24T12%3A00%3A00%2B00%3A00")
