"""Approximate dashboards stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from skywarden.functions import timefns as tf
from skywarden.plans import history, insights
from skywarden.sources import tables as src


def test_reporting_stations_per_day_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {r.d: r.n for r in src.fact_observation(spark, root)
             .groupBy(tf.utc_date("observation_timestamp").alias("d"))
             .agg(F.countDistinct("station_sk").alias("n")).collect()}
    approx = {r.obs_date: r.n_stations for r in history.approx_reporting_stations_per_day(spark, root).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        bound = 0.05 * n if n >= 100 else 2
        assert abs(approx[day] - n) <= bound


def test_temperature_quantiles_rank_within_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    as_of = "2024-03-06 12:00:00"
    start, end = tf.last_week_bounds(as_of)
    values = {}
    for r in (src.fact_observation(spark, root).where(F.col("observation_timestamp").between(start, end))
              .where(F.col("temperature").isNotNull()).select("station_sk", "temperature").collect()):
        values.setdefault(r.station_sk, []).append(r.temperature)
    rows = insights.approx_temperature_quantiles(spark, root, as_of).collect()
    assert {r.station_sk for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.station_sk])
        n = len(vs)
        assert r.n_values == n
        for q, got in [(0.5, r.p50), (0.95, r.p95)]:
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_top_reporting_stations_include_heavy_and_exclude_light(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = {r.station_sk: r["count"] for r in src.fact_observation(spark, root).groupBy("station_sk").count().collect()}
    total = sum(counts.values())
    got = {r.station_sk: r.share_estimate for r in history.approx_top_reporting_stations(spark, root).collect()}
    for sk, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert sk in got and abs(got[sk] - share) <= 0.001
        if share < 0.005:
            assert sk not in got
