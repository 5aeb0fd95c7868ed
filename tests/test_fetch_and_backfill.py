"""Landing queued requests across a stop, and merging landed readings. All answers are made up."""

from __future__ import annotations

import decimal
import json

import pytest

import landing_rules as R
import tables
from skywarden.plans import backfill, fetching, pipeline, store_loads as sl
from skywarden.sources import fetch, store as st
from skywarden.sources import tables as src


def made_up_service():
    """Transport factory that knows stations ST... only, and needs a second try each time."""
    def service():
        tries = {}

        def get(request, timeout):
            url = request["url"]
            tries[url] = tries.get(url, 0) + 1
            if tries[url] < 2 or "/ST" not in url:
                return 503, "busy"
            if "observations" in url:
                return 200, json.dumps({"features": [{"properties": {"timestamp": "2024-01-24T10:00:00Z", "temperature": {"value": 1}}}]})
            return 200, json.dumps({"properties": {"stationIdentifier": url.rpartition("/")[2]}})
        return get
    return service


def test_requests_land_once_and_load(spark, scratch):
    source, store, run = f"{scratch}/source", f"{scratch}/store", tables.ts("2024-01-24 12:00:00")
    tables.write(spark, source, "dim_station", [(7, "ST1", None, None, None, None, tables.ts("2024-01-20 00:00:00"))])
    tables.write(spark, source, "fact_observation", [(7, tables.ts("2024-01-21 00:00:00"), None, None, None)])
    ids = [" ST1\t", "ST2", "ST3", "XX", "  ", "ST1"]
    tables.write(spark, source, "load_requests", [(i, run, sid, "manual") for i, sid in enumerate(ids)])
    asked = []

    def ask(requests, endpoint):
        asked.append((endpoint, {r.request_id for r in requests.collect()}))
        if len(asked) == 4:
            raise KeyboardInterrupt  # in the second round, between its two endpoints
        return fetch.bulk_fetch(requests, 2, transport_factory=made_up_service(), sleep=lambda seconds: None)

    with pytest.raises(KeyboardInterrupt):
        fetching.land_requests(spark, source, store, ask, run, at_once=3)
    first = {r.request_id for r in fetching.landed_answers(spark, store).collect()}
    fetching.land_requests(spark, source, store, ask, run, at_once=3)
    landed = fetching.landed_answers(spark, store).collect()
    assert sorted((r.request_id, r.endpoint) for r in landed) == sorted(
        [(i, "station") for i in (0, 1, 2, 3, 5)] + [(i, "observations") for i in (0, 1, 2, 5)])
    assert first and not first & set.union(*(ids for _, ids in asked[4:]))
    assert {(r.http_status, r.attempts) for r in landed} == {(200, 2), (503, 3)}
    starts = {r.request_id: r.query_start for r in st.read_stored(spark, store, "observation_payloads").collect()}
    assert starts[0].startswith("2024-01-21T00:00:01") and starts[1].startswith("2024-01-17T12:00:00")
    # The landed tables feed the load, whose store is another folder here.
    sl.create_store(spark, source, f"{scratch}/facts")
    tables.write(spark, source, "station_payloads", [])
    src.load_requests(spark, source).write.parquet(f"{store}/load_requests")
    out = pipeline.run_ingest(spark, store, f"{scratch}/facts")
    assert (out["appended"], out["failed_requests"]) == (3, 2)


def test_backfill_equals_a_plain_merge(spark, data_dir, scratch):
    root, store = f"{data_dir}/odd", f"{scratch}/store"
    sl.create_store(spark, root, store)
    before = st._record(spark, store)[1]["fact_observation"]["folders"]
    named = {}
    for row in R.distinct(f"{root}/station_payloads.parquet").itertuples(index=False):
        doc = R.as_object(row.body)
        sid = (doc.get("properties") or {}).get("stationIdentifier") if row.http_status == 200 and doc else None
        if isinstance(sid, str) and sid:
            named.setdefault(row.request_id, set()).add(sid)
    stations, landed = R.load_stations(root), {}
    for row, position, feature in R.features(f"{root}/observation_payloads.parquet"):
        props = R.props_of(feature)
        at = R.parse_instant(props.get("timestamp")) if props else None
        sid = min(named.get(row.request_id, {""}))
        read = [R.measure(props, name) for name, _ in R.MEASURES] if props else []
        if row.http_status != 200 or at is None or sid not in stations or any(
                bad or raw is not None and abs(round(raw, 2)) > 999.99 for raw, _, bad in read):
            continue
        values = tuple(None if raw is None else decimal.Decimal(repr(round(raw, 2))).quantize(decimal.Decimal("0.01")) for raw, *_ in read)
        landed.setdefault((sid, at), []).append(((row.fetched_at, row.fetch_id, -position), values))
    stored = {(r.station_sk, r.observation_timestamp): tuple(r)[2:] for r in src.fact_observation(spark, root).collect()}
    want = set()
    for (sid, at), found in landed.items():
        values, old = max(found)[1], stored.get((stations[sid][0], at))
        if values != old:
            want.add((sid, at, *values, "changed" if old else "inserted"))
        stored[stations[sid][0], at] = values
    got = backfill.merge_landed_readings(spark, root, store)
    assert {tuple(r) for r in got.collect()} == want
    assert {(r.station_sk, r.observation_timestamp): tuple(r)[2:] for r in src.fact_observation(spark, store).collect()} == stored
    after = st._record(spark, store)[1]["fact_observation"]["folders"]
    dates = {f"obs_date={at.date()}" for _, at, *_ in want}
    assert all((after[part] == folders) == (part not in dates) for part, folders in before.items())
    assert backfill.merge_landed_readings(spark, root, store).isEmpty()
    days = st.read_stored(spark, store, "daily_temperature").select(*sl.DAY, *sl.SUMS)
    assert days.exceptAll(sl.daily_temperature(src.fact_observation(spark, store)).select(*days.columns)).isEmpty()


def test_a_merge_moves_every_reading_once(spark):
    at, one, two = tables.ts("2024-01-24 12:00:00"), decimal.Decimal("1.00"), decimal.Decimal("2.00")
    shape = "station_sk long, observation_timestamp timestamp, temperature decimal(5,2), wind_speed decimal(5,2), humidity decimal(5,2)"
    stored = spark.createDataFrame([(1, at, one, None, two), (2, at, one, None, None), (3, at, one, one, one)], shape)
    landed = spark.createDataFrame([(1, at, one, None, two), (2, at, None, None, None), (4, at, None, two, None)], shape)
    merged = backfill.merged_readings(landed, stored)
    assert sorted(tuple(r) for r in merged.drop("obs_date", "observation_timestamp").collect()) == [
        (1, one, None, two, None), (2, None, None, None, "changed"), (3, one, one, one, None), (4, None, two, None, "inserted")]
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert merged._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange ") == 1
