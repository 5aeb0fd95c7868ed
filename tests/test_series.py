"""The skew-safe previous-row operator equals a plain per-key lag, whatever the bucket size."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from skywarden.functions import timefns as tf
from skywarden.operators import series

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20_000), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=120, unique_by=lambda r: (r[0], r[1])),
       st.sampled_from([60, 3600, 86400]))
def test_with_previous_matches_lag(spark, rows, bucket_seconds):
    data = [(k, BASE + dt.timedelta(minutes=m), v) for k, m, v in rows]
    df = spark.createDataFrame(data, "k long, ts timestamp, v int")
    got = series.with_previous(df, "k", "ts", ["v"], bucket_micros=bucket_seconds * tf.MICROS_PER_SECOND)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", "v", F.lag("ts").over(w).alias("previous_ts"), F.lag("v").over(w).alias("previous_v"))
    assert sorted(map(tuple, got.select("k", "ts", "v", "previous_ts", "previous_v").collect()),
                  key=str) == sorted(map(tuple, want.collect()), key=str)


def test_wind_change_window_is_split_by_time_bucket(spark, data_dir):
    from skywarden.plans import insights
    plan = insights.max_wind_speed_change(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(station_sk" in plan and "_bucket" in plan
