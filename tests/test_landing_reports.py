"""Landing reports checked against plain-Python statements of their rules."""

from __future__ import annotations

import decimal
from collections import Counter

import pandas as pd
import pytest

import landing_rules as R
from skywarden.plans import batches, landing


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def station_docs(root):
    for r in R.distinct(f"{root}/station_payloads.parquet").itertuples():
        yield r, R.as_object(r.body)


def string(v):
    return v if isinstance(v, str) else None


def coords_of(doc):
    g = doc.get("geometry")
    c = g.get("coordinates") if isinstance(g, dict) else None
    return [float(x) for x in c] if isinstance(c, list) else None


def test_station_source(spark, root):
    want = {}
    for r, doc in station_docs(root):
        p = doc.get("properties") if doc else None
        p = p if isinstance(p, dict) else {}
        want[r.fetch_id] = (doc is not None, string(p.get("stationIdentifier")), string(p.get("name")),
                            string(p.get("timeZone")), coords_of(doc) if doc else None)
    got = {r.fetch_id: (r.body_ok, r.station_identifier, r.name, r.time_zone, r.coordinates)
           for r in landing.station_source(spark, root).collect()}
    assert got == want


def test_extract_station_and_coordinates(spark, root):
    q = decimal.Decimal("0.00000001")
    want, coords = {}, {}
    for r, doc in station_docs(root):
        if doc is None:
            continue
        c = coords_of(doc)
        complete = c is not None and len(c) >= 2
        coords[r.fetch_id] = (None if c is None else len(c), complete,
                              c[0] if complete else None, c[1] if complete else None)
        p = doc.get("properties")
        sid = p.get("stationIdentifier") if isinstance(p, dict) else None
        if r.http_status != 200 or not isinstance(sid, str) or not sid:
            continue
        dec = (lambda x: decimal.Decimal(repr(x)).quantize(q, rounding=decimal.ROUND_HALF_UP))
        want[r.fetch_id] = (sid, string(p.get("name")), string(p.get("timeZone")),
                            dec(c[0]) if complete else None, dec(c[1]) if complete else None)
    got = {r.fetch_id: (r.station_id, r.station_name, r.station_timezone, r.longitude, r.latitude)
           for r in landing.extract_station(spark, root).collect()}
    assert got == want
    got_c = {r.fetch_id: (r.n_coordinates, r.complete, r.longitude, r.latitude)
             for r in landing.extract_coordinates(spark, root).collect()}
    assert got_c == coords


def test_quality_warnings(spark, root):
    want = Counter()
    for r, doc in station_docs(root):
        p = doc.get("properties") if doc else None
        sid = p.get("stationIdentifier") if isinstance(p, dict) else None
        if r.http_status != 200 or not isinstance(sid, str) or not sid:
            continue
        if p.get("name") is None:
            want[(sid, "name_missing")] += 1
        if p.get("name") == "":
            want[(sid, "name_empty")] += 1
        if p.get("timeZone") in (None, ""):
            want[(sid, "timezone_missing")] += 1
        c = coords_of(doc)
        if c is None or len(c) < 2:
            want[(sid, "coordinates_incomplete")] += 1
    for row, _, f in R.features(f"{root}/observation_payloads.parquet"):
        p = R.props_of(f)
        if row.http_status != 200 or p is None:
            continue
        for name, out in R.MEASURES:
            _, missing, _ = R.measure(p, name)
            if missing:
                want[(row.requested_id, f"{out}_missing")] += 1
    got = {(r.station_id, r.reason): r.n for r in landing.quality_warnings(spark, root).collect()}
    assert got == dict(want)


def test_conform_types(spark, root):
    want = set()
    for r, doc in station_docs(root):
        if r.http_status != 200 or doc is None:
            continue
        p = doc.get("properties") if isinstance(doc.get("properties"), dict) else {}
        sid = p.get("stationIdentifier")
        if not isinstance(sid, str) or sid == "":
            want.add((r.fetch_id, None, "station_id", "missing"))
        elif len(sid) > 100:
            want.add((r.fetch_id, None, "station_id", "too_long"))
        for key, col in [("name", "station_name"), ("timeZone", "station_timezone")]:
            if isinstance(p.get(key), str) and len(p[key]) > 500:
                want.add((r.fetch_id, None, col, "too_long"))
    for row, i, f in R.features(f"{root}/observation_payloads.parquet"):
        p = R.props_of(f)
        if row.http_status != 200 or p is None:
            continue
        for name, out in R.MEASURES:
            raw, _, _ = R.measure(p, name)
            if raw is not None and abs(round(raw, 2)) > 999.99:
                want.add((row.fetch_id, i, out, "overflow"))
    got = {tuple(r) for r in landing.conform_types(spark, root).collect()}
    assert got == want


def test_requested_id_mismatch(spark, root):
    want = {}
    for r, doc in station_docs(root):
        p = doc.get("properties") if doc else None
        sid = p.get("stationIdentifier") if isinstance(p, dict) else None
        if r.http_status == 200 and isinstance(sid, str) and sid and sid != r.requested_id:
            want[r.fetch_id] = (r.requested_id, sid, sid.lower() == r.requested_id.lower())
    got = {r.fetch_id: (r.requested_id, r.station_identifier, r.case_only)
           for r in landing.requested_id_mismatch(spark, root).collect()}
    assert got == want


def test_fetch_outcome_report(spark, root):
    want = {}
    for endpoint, table in [("station", "station_payloads"), ("observations", "observation_payloads")]:
        for r in R.distinct(f"{root}/{table}.parquet").itertuples():
            key = (endpoint, r.run_at.tz_convert("UTC").tz_localize(None).to_pydatetime(), r.http_status)
            n, retried, mx, nj = want.get(key, (0, 0, 0, 0))
            not_json = r.http_status == 200 and R.as_object(r.body) is None
            want[key] = (n + 1, retried + (r.attempts > 1), max(mx, r.attempts), nj + not_json)
    got = {(r.endpoint, r.run_at, r.http_status): (r.n_fetches, r.n_retried, r.max_attempts, r.n_not_json)
           for r in landing.fetch_outcome_report(spark, root).collect()}
    assert got == want


def test_skip_late_observations(spark, root):
    groups = {}
    for r in R.distinct(f"{root}/observation_payloads.parquet").itertuples():
        doc = R.as_object(r.body)
        if r.http_status != 200 or doc is None:
            continue
        groups.setdefault((r.requested_id, r.run_at.tz_convert("UTC").tz_localize(None).to_pydatetime()), []).append(
            (r, doc))
    want = {}
    for (sid, run_at), items in groups.items():
        start = min(R.parse_instant(r.query_start) for r, _ in items)
        late = inside = after = 0
        for r, doc in items:
            feats = doc.get("features") if isinstance(doc.get("features"), list) else []
            for f in feats:
                p = f.get("properties") if isinstance(f, dict) else None
                ts = R.parse_instant(p.get("timestamp")) if isinstance(p, dict) else None
                if ts is None:
                    continue
                late += ts < start
                inside += start <= ts <= run_at
                after += ts > run_at
        want[(sid, run_at)] = (late, inside, after)
    got = {(r.requested_id, r.run_at): (r.n_late, r.n_in_window, r.n_after)
           for r in batches.skip_late_observations(spark, root).collect()}
    assert got == want


def test_check_unique_keys_and_station_keys(spark, root):
    dim = pd.read_parquet(f"{root}/dim_station.parquet")
    sk = dict(zip(dim.station_id, dim.station_sk))
    landed = Counter()
    for row, _, f in R.features(f"{root}/observation_payloads.parquet"):
        p = f.get("properties") if isinstance(f, dict) else None
        ts = R.parse_instant(p.get("timestamp")) if isinstance(p, dict) else None
        if row.http_status == 200 and ts is not None and row.requested_id in sk:
            landed[(sk[row.requested_id], ts)] += 1
    fact = pd.read_parquet(f"{root}/fact_observation.parquet")
    stored = Counter((s, t.tz_convert("UTC").tz_localize(None).to_pydatetime())
                     for s, t in zip(fact.station_sk, fact.observation_timestamp))
    want = {}
    for key in set(landed) | set(stored):
        if landed[key] > 1 or stored[key] > 1 or (landed[key] and stored[key]):
            want[key] = (landed[key], stored[key] > 0)
    got = {(r.station_sk, r.observation_timestamp): (r.n_landed, r.stored)
           for r in batches.check_unique_keys(spark, root).collect()}
    assert got == want
