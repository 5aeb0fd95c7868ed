"""Loads that write: the ledger, stops at any write, daily sums, request outcomes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import landing_rules as R
import tables
from skywarden.plans import insights, pipeline, store_loads as sl
from skywarden.sources import store as st
from skywarden.sources import tables as src


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    root, store = f"{data_dir}/odd", str(tmp_path_factory.mktemp("store") / "s")
    sl.create_store(spark, root, store)
    return root, store, sl.commit_landed_runs(spark, root, store).collect()


def test_ledger_matches_the_simulation_and_stays(spark, loaded):
    root, store, ledger = loaded
    assert {r.run_at: tuple(r)[1:] for r in ledger} == R.ledger(root)
    assert sorted(sl.commit_landed_runs(spark, root, store).collect()) == sorted(ledger)
    stored = {tuple(r) for r in src.fact_observation(spark, root).collect()}
    assert {tuple(r) for r in src.fact_observation(spark, store).collect()} == stored | R.load_observations(root)


def test_daily_sums_equal_the_facts(spark, loaded):
    root, store, _ = loaded
    assert sorted(sl.avg_temperature_from_days(spark, store).collect()) == sorted(insights.avg_temperature_last_week(spark, store).collect())
    days = st.read_stored(spark, store, "daily_temperature").select(*sl.DAY, *sl.SUMS)
    facts = sl.daily_temperature(src.fact_observation(spark, store)).select(*sl.DAY, *sl.SUMS)
    assert days.exceptAll(facts).isEmpty() and facts.exceptAll(days).isEmpty()
    changes = sl.refresh_daily_summaries(spark, root, store)
    last = changes.groupBy("station_id", "obs_date").agg(F.max_by(F.struct(*sl.SUMS), "run_at").alias("v")).select("station_id", "obs_date", "v.*")
    known = days.join(src.dim_station(spark, store), "station_sk").select(*last.columns)
    assert last.exceptAll(known).isEmpty() and last.count() > 0


def test_outcomes_of_every_request(spark, loaded):
    root = loaded[0]
    got = sl.request_outcomes(spark, root).collect()
    assert len(got) == src.load_requests(spark, root).count() == len({r.request_id for r in got})
    by_batch = {(run, sk): (ok, len(rows)) for run, sk, ok, rows in R.observation_batches(root)}
    keys = {sid: v[0] for sid, v in R.load_stations(root).items()}
    docs = {}
    for _, request, run, sid, _ in R.accepted_station_docs(f"{root}/station_payloads.parquet"):
        docs.setdefault(request, []).append((sid, run.tz_convert("UTC").tz_localize(None)))
    for r in got:
        assert r.failed == (r.outcome not in ("loaded", "nothing_new")) and (r.n_loaded > 0) == (r.outcome == "loaded")
        if r.outcome in ("loaded", "nothing_new", "observations_rejected"):
            sid, run = min(docs[r.request_id])
            ok, n = by_batch[run, keys[sid]]
            assert (ok, n) == (r.outcome != "observations_rejected", r.n_loaded)
        if r.outcome == "station_rejected" or r.outcome == "not_landed":
            assert r.request_id not in docs


def land(spark, root):
    """Two runs of a new station; the second one also fails for another request. Bodies are made up."""
    runs = [tables.ts("2024-01-24 12:00:00"), tables.ts("2024-01-25 12:00:00")]
    station = json.dumps({"properties": {"stationIdentifier": "ST001"}})
    bodies = [json.dumps({"features": [{"properties": {"timestamp": f"2024-01-{day}T10:00:00Z", "temperature": {"value": day}}}]}) for day in (24, 25)]
    tables.write(spark, root, "dim_station", [])
    tables.write(spark, root, "fact_observation", [])
    tables.write(spark, root, "load_requests", [(1, runs[0], "ST001", "schedule"), (2, runs[1], "ST001", "schedule"), (3, runs[1], "ST009", "manual")])
    tables.write(spark, root, "station_payloads", [(i, i, run, "ST001", "u", 200, 1, run, station) for i, run in enumerate(runs, 1)])
    tables.write(spark, root, "observation_payloads", [(i, i, run, "ST001", "", "", "u", 200, 1, run, body) for i, (run, body) in enumerate(zip(runs, bodies), 1)])


@pytest.mark.parametrize("writes", [2, 8])
def test_a_stop_loses_and_repeats_nothing(spark, scratch, monkeypatch, writes):
    root, store = f"{scratch}/landed", f"{scratch}/store"
    land(spark, root)
    sl.create_store(spark, root, store)
    write, done = st.Change._write, []

    def stopping(self, *args):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(args[0])
        return write(self, *args)
    monkeypatch.setattr(st.Change, "_write", stopping)
    with pytest.raises(KeyboardInterrupt):
        pipeline.run_ingest(spark, root, store)
    assert src.fact_observation(spark, store).count() == src.dim_station(spark, store).count() == 0
    monkeypatch.setattr(st.Change, "_write", write)
    with pytest.raises(pipeline.RequestsFailed):
        pipeline.run_ingest(spark, root, store, raise_failed=True)
    assert src.fact_observation(spark, store).count() == 2
    assert [tuple(r)[1:] for r in sl.commit_landed_runs(spark, root, store).orderBy("run_at").collect()] == [(1, 0, 1, 0, 1), (0, 0, 1, 0, 1)]
    outcome = {r.request_id: r.outcome for r in st.read_stored(spark, store, "request_outcomes").collect()}
    assert outcome == {1: "loaded", 2: "loaded", 3: "not_landed"}


def test_a_later_run_reports_its_own_requests(spark, scratch):
    both, first, store = f"{scratch}/both", f"{scratch}/first", f"{scratch}/store"
    land(spark, both)
    day = tables.ts("2024-01-24 23:00:00")
    for name in ("station_payloads", "observation_payloads"):
        src.read_table(spark, both, name).where(F.col("run_at") < F.lit(day)).write.parquet(f"{first}/{name}.parquet")
    tables.write(spark, first, "load_requests", [(1, day, "ST001", "schedule"), (9, day, "  ", "manual")])
    sl.create_store(spark, both, store)
    assert pipeline.run_ingest(spark, first, store)["failed_requests"] == 1
    src.load_requests(spark, both).unionByName(src.load_requests(spark, first).where("request_id = 9")).write.parquet(f"{scratch}/queue")
    spark.read.parquet(f"{scratch}/queue").write.mode("overwrite").parquet(f"{both}/load_requests.parquet")
    out = pipeline.run_ingest(spark, both, store)
    assert (out["failed_requests"], out["appended"]) == (1, 1)  # request 3 never landed
    outcome = {r.request_id: r.outcome for r in st.read_stored(spark, store, "request_outcomes").collect()}
    assert outcome == {1: "loaded", 2: "loaded", 3: "not_landed", 9: "blank_id"}


def test_changes_of_a_store(spark, scratch):
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "part string, n int")
    change = st.Change(spark, scratch)
    change.replace("t", rows(("a", 1), ("b", 1)), by="part")
    other = st.Change(spark, scratch)
    other.replace("t", rows(("c", 9)), by="part")
    assert not st.has_table(spark, scratch, "t")
    change.commit()
    with pytest.raises(Exception, match="already exists"):
        other.commit()
    files = set(st.read_stored(spark, scratch, "t").where("part = 'b'").inputFiles())
    change = st.Change(spark, scratch)
    change.replace_parts("t", rows(("a", 2)), by="part")
    change.append("t", rows(("b", 3)), by="part")
    change.commit()
    table = st.read_stored(spark, scratch, "t")
    assert sorted((r.part, r.n) for r in table.collect()) == [("a", 2), ("b", 1), ("b", 3)]
    assert files & set(table.inputFiles())
    (st._files(spark, f"{scratch}/_log/{9:012d}")[0].create(st._files(spark, f"{scratch}/_log/{9:012d}")[1])).close()
    assert st.read_stored(spark, scratch, "t").count() == 3  # a record that was cut off doesn't count
    assert st.Change(spark, scratch).number == 9
