"""Station and observation loads: simulation over samples, and a five-run sequence."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import landing_rules as R
import tables
from skywarden.plans import ingest, pipeline
from skywarden.sources import tables as src
from skywarden.sources.store import Change, read_stored


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_load_stations_matches_run_by_run_simulation(spark, root):
    want = {k: v[:5] for k, v in R.load_stations(root).items()}
    got = {r.station_id: [r.station_sk, r.station_name, r.station_timezone, r.latitude, r.longitude]
           for r in ingest.load_stations(spark, root).collect()}
    assert got == want


def test_stored_keys_and_cursors_never_change(spark, root):
    before = {r.station_id: (r.station_sk, r.last_observation_at) for r in src.dim_station(spark, root).collect()}
    after = {r.station_id: (r.station_sk, r.last_observation_at)
             for r in ingest.load_stations(spark, root).collect()}
    assert all(after[k] == v for k, v in before.items())
    new_keys = [after[k][0] for k in after if k not in before]
    assert len(set(new_keys)) == len(new_keys)
    assert not set(new_keys) & {v[0] for v in before.values()}


def test_load_observations_matches_run_by_run_simulation(spark, root):
    want = R.load_observations(root)
    got = {tuple(r) for r in ingest.load_observations(spark, root).collect()}
    assert got == want


def test_surrogate_keys_are_dense_after_the_largest_key(spark, root):
    dim = src.dim_station(spark, root)
    top = dim.agg(F.max("station_sk")).first()[0]
    rows = ingest.assign_surrogate_keys(spark, root).collect()
    ids = sorted(r.station_id for r in rows)
    assert sorted(r.station_sk for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    assert [r.station_id for r in sorted(rows, key=lambda r: r.station_sk)] == ids


def test_upsert_is_idempotent(spark, root, scratch):
    first = ingest.upsert_returning(spark, root, target=f"{scratch}/dim1")
    again = sorted(tuple(r) for r in first.collect())
    assert sorted(tuple(r) for r in ingest.upsert_returning(spark, root).collect()) == again


def test_cursors_only_move_forward(spark, root):
    before = {r.station_sk: r.last_observation_at for r in src.dim_station(spark, root).collect()}
    after = {r.station_sk: r.last_observation_at for r in ingest.advance_cursor(spark, root).collect()}
    for sk, old in before.items():
        assert old is None or (after[sk] is not None and after[sk] >= old)


def test_repaired_cursor_is_never_behind_stored_readings(spark, root):
    fixed = {r.station_sk: r.new_cursor for r in ingest.repair_station_cursors(spark, root).collect()}
    latest = {r.station_sk: r.m for r in src.fact_observation(spark, root).groupBy("station_sk")
              .agg(F.max("observation_timestamp").alias("m")).collect()}
    for r in src.dim_station(spark, root).collect():
        cursor = fixed.get(r.station_sk, r.last_observation_at)
        if r.station_sk in latest:
            assert cursor is not None and cursor >= latest[r.station_sk]


# --- five runs against a store, one landed run at a time ------------------------

def station_body(name=...):
    props = {"stationIdentifier": "ST001", "timeZone": "America/New_York"}
    if name is not ...:
        props["name"] = name
    return json.dumps({"properties": props, "geometry": {"coordinates": [-84.1787, 30.53099]}})


def obs_body(readings):
    feats = []
    for stamp, temp in readings:
        props = {"temperature": {"value": temp}, "windSpeed": {"value": 10}}
        if stamp is not None:
            props["timestamp"] = stamp
        feats.append({"properties": props})
    return json.dumps({"features": feats})


def land(spark, root, run_no, run_at, station, observations):
    run = tables.ts(run_at)
    tables.write(spark, root, "load_requests", [(run_no, run - dt.timedelta(minutes=5), "ST001", "schedule")])
    tables.write(spark, root, "station_payloads", [
        (100 + run_no, run_no, run, "ST001", "u", 200, 1, run, station)])
    tables.write(spark, root, "observation_payloads", [
        (200 + run_no, run_no, run, "ST001", "", "", "u", 200, 1, run, observations)])


def test_five_run_sequence(spark, tmp_path):
    empty, store = str(tmp_path / "empty"), str(tmp_path / "store")
    tables.write(spark, empty, "dim_station", [])
    tables.write(spark, empty, "fact_observation", [])
    pipeline.create_store(spark, empty, store)

    def state():
        dim = src.dim_station(spark, store).collect()
        facts = sorted(r.observation_timestamp for r in src.fact_observation(spark, store).collect())
        return dim, facts

    first = [("2024-01-23T10:00:00Z", 1.0), ("2024-01-23T11:00:00Z", 2.0)]
    land(spark, str(tmp_path / "r1"), 1, "2024-01-24 12:00:00", station_body("Alpha"), obs_body(first))
    pipeline.run_ingest(spark, str(tmp_path / "r1"), store)
    dim, facts = state()
    assert [(r.station_sk, r.station_name) for r in dim] == [(1, "Alpha")]
    assert dim[0].last_observation_at == tables.ts("2024-01-23 11:00:00").replace(tzinfo=None)
    assert len(facts) == 2

    land(spark, str(tmp_path / "r2"), 2, "2024-01-24 13:00:00", station_body(), obs_body(first))
    out = pipeline.run_ingest(spark, str(tmp_path / "r2"), store)
    dim, facts = state()
    assert (dim[0].station_sk, dim[0].station_name) == (1, None) and len(facts) == 2
    assert out["appended"] == 0

    later = first + [("2024-01-23T10:30:00Z", 3.0), ("2024-01-23T11:00:00.5Z", 4.0),
                     ("2024-01-23T11:00:01Z", 5.0)]
    land(spark, str(tmp_path / "r3"), 3, "2024-01-24 14:00:00", station_body(), obs_body(later))
    pipeline.run_ingest(spark, str(tmp_path / "r3"), store)
    dim, facts = state()
    assert facts[-1] == tables.ts("2024-01-23 11:00:01").replace(tzinfo=None) and len(facts) == 3
    assert dim[0].last_observation_at == facts[-1]

    bad = [("2024-01-23T12:00:00Z", 6.0), (None, 7.0)]
    land(spark, str(tmp_path / "r4"), 4, "2024-01-24 15:00:00", station_body("Beta"), obs_body(bad))
    out = pipeline.run_ingest(spark, str(tmp_path / "r4"), store)
    dim, facts = state()
    assert dim[0].station_name == "Beta" and len(facts) == 3 and out["rejected_batches"] == 1
    quarantined = read_stored(spark, store, "rejected_batches").collect()
    assert [r.reason for r in quarantined] == ["bad_timestamp"]

    # A stop after the append left the cursor behind; the next run repairs it.
    change = Change(spark, store)
    change.replace("dim_station", src.dim_station(spark, store).withColumn(
        "last_observation_at", F.lit(tables.ts("2024-01-23 11:00:00"))))
    change.commit()
    good = [("2024-01-23T12:00:00Z", 6.0)]
    land(spark, str(tmp_path / "r5"), 5, "2024-01-24 16:00:00", station_body("Beta"), obs_body(good))
    pipeline.run_ingest(spark, str(tmp_path / "r5"), store)
    dim, facts = state()
    assert len(facts) == 4 and facts[-1] == tables.ts("2024-01-23 12:00:00").replace(tzinfo=None)
    assert dim[0].last_observation_at == facts[-1]
    temps = {r.temperature for r in src.fact_observation(spark, store).collect()}
    assert temps == {Decimal("1.00"), Decimal("2.00"), Decimal("5.00"), Decimal("6.00")}


def test_ingest_run_reports_each_run_at_its_own_instant(spark, data_dir):
    from skywarden.functions import timefns as tf
    from skywarden.operators import insights as ops
    root = f"{data_dir}/odd"
    got = {}
    for r in pipeline.station_ingest_run(spark, root).collect():
        got.setdefault(r.run_at, set()).add(tuple(r)[1:])
    inputs = ingest._observation_inputs(spark, root)
    _, appended, _ = ingest.observation_load(*inputs)
    dim_after = inputs[0]
    stored = src.fact_observation(spark, root)
    requests = src.load_requests(spark, root)
    assert got
    for run_at, rows in got.items():
        run = tf.instant(run_at)
        asked = requests.where(F.col("requested_at").between(tf.shift(run, seconds=-600), run))
        seen = stored.unionByName(appended.where(F.col("run_at") <= run).select(*stored.columns))
        want = {tuple(r) for r in ops.insight_report(asked, dim_after, seen, run_at).collect()}
        assert rows == want
