"""Station monitoring against plain Python over the odd sample and made-up places."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median, median_low

import landing_rules as R
from skywarden.operators import medians
from skywarden.plans import monitoring
from skywarden.sources import tables as src


def distance(a, b):
    la, lb, dlon = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(dlon / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_lower_median(spark):
    draw = random.Random(5)
    values = {1: [draw.randrange(1 << 50) for _ in range(500)], 2: [7] * 9, 3: [0, 1 << 62], 4: [5, None, 3]}
    rows = [(key, value) for key, found in values.items() for value in found] + [(9, None)]
    got = {r.key: r.median for r in medians.lower_median(spark.createDataFrame(rows, "key int, value long"), "key", "value").collect()}
    assert got == {key: median_low([v for v in found if v is not None]) for key, found in values.items()}


def test_reporting_completeness(spark, data_dir):
    root, readings = f"{data_dir}/odd", {}
    for r in src.fact_observation(spark, root).collect():
        readings.setdefault(r.station_sk, []).append(r.observation_timestamp)
    want = {}
    for sk, times in readings.items():
        times.sort()
        days = (times[-1].date() - times[0].date()).days
        for n in range(1, days):
            day = times[0].date() + dt.timedelta(days=n)
            gap = median_low([b - a for a, b in zip(times, times[1:])]).total_seconds()
            want[sk, day] = (sum(t.date() == day for t in times), gap)
    got = {(r.station_sk, r.obs_date): r for r in monitoring.station_reporting_completeness(spark, root).collect()}
    assert {key: (r.n_readings, r.usual_gap_seconds) for key, r in got.items()} == want
    assert all(math.isclose(r.share * 86400, r.n_readings * r.usual_gap_seconds) for r in got.values())


def test_neighbour_check_uses_the_means_of_others(spark, data_dir):
    from skywarden.plans import insights
    root = f"{data_dir}/odd"
    means = {r.station_id: r.avg_temperature for r in insights.avg_temperature_last_week(spark, root).collect() if r.avg_temperature is not None}
    known = {r.station_sk: (r.station_id, (float(r.latitude), float(r.longitude))) for r in src.dim_station(spark, root).collect()
             if r.station_id in means and r.latitude is not None and abs(r.latitude) <= 90 and r.longitude is not None and abs(r.longitude) <= 180}
    got = {r.station_sk: r for r in monitoring.neighbour_temperature_check(spark, root).collect()}
    assert set(got) == set(known) and len(got) > 5
    for sk, (sid, place) in known.items():
        near = sorted((distance(place, other), j) for j, (_, other) in known.items() if j != sk)[:5]
        assert math.isclose(got[sk].farthest_km, near[-1][0], rel_tol=1e-9)
        assert math.isclose(got[sk].neighbour_median, median(means[known[j][0]] for _, j in near), rel_tol=1e-12)


def test_cursor_lag(spark, data_dir):
    root = f"{data_dir}/odd"
    batches = {(run, sk): (ok, rows) for run, sk, ok, rows in R.observation_batches(root)}
    keys = {sid: v[0] for sid, v in R.load_stations(root).items()}
    got = sorted(monitoring.cursor_lag_history(spark, root).collect(), key=lambda r: r.run_at)
    assert {(r.run_at, keys[r.station_id]) for r in got} == set(batches) and len(got) == len(batches)
    cursors = {}
    for r in got:
        ok, rows = batches[r.run_at, keys[r.station_id]]
        assert r.station_id not in cursors or r.cursor_before == cursors[r.station_id]
        assert r.cursor_after == (max(row[1] for row in rows) if rows else r.cursor_before)
        cursors[r.station_id] = r.cursor_after
        if r.lag_seconds is not None:
            assert r.lag_seconds == max(0, (r.latest_landed - r.cursor_after) // dt.timedelta(seconds=1)) and r.latest_landed <= r.run_at


def test_medians_never_send_readings_to_the_driver(spark):
    """Regular gaps take next to no room in files, so their size there doesn't tell that they are few."""
    rows = spark.range(20_000).selectExpr("id % 4 as key", "3600 + id % 3 as value")
    found = medians.lower_median(rows, "key", "value")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.key, r.median) for r in found.collect()} == {(key, 3601) for key in range(4)}
