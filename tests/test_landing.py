"""Landing jobs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import decimal

import pytest

import landing_rules as R
from skywarden.plans import batches, landing

CENT = decimal.Decimal("0.01")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def stored(x):
    return decimal.Decimal(repr(round(x, 2))).quantize(CENT)


def test_extract_observation(spark, root):
    want = {}
    for row, i, f in R.features(f"{root}/observation_payloads.parquet"):
        p = R.props_of(f)
        ts = R.parse_instant(p.get("timestamp")) if p else None
        if row.http_status != 200 or p is None or ts is None:
            continue
        vals, valid = [], True
        for name, _ in R.MEASURES:
            raw, missing, bad = R.measure(p, name)
            if bad or (raw is not None and abs(round(raw, 2)) > 999.99):
                valid = False
                vals.append(None)
            else:
                vals.append(None if raw is None else stored(raw))
        want[(row.fetch_id, i)] = (row.requested_id, ts, *vals, valid)
    got = {(r.fetch_id, r.position): (r.requested_id, r.observation_timestamp, r.temperature, r.wind_speed,
                                      r.humidity, r.valid)
           for r in landing.extract_observation(spark, root).collect()}
    assert got == want


def test_round_measure(spark, root):
    want = {}
    for row, i, f in R.features(f"{root}/observation_payloads.parquet"):
        p = f.get("properties") if isinstance(f, dict) else None
        if row.http_status != 200 or not isinstance(p, dict):
            continue
        for name, _ in R.MEASURES:
            raw, _, _ = R.measure(p, name)
            if raw is not None:
                want[(row.fetch_id, i, name)] = (raw, stored(raw))
    got = {(r.fetch_id, r.position, r.measure): (r.raw, r.rounded)
           for r in landing.round_measure(spark, root).collect()}
    assert got == want


def station_reason(row):
    doc = R.as_object(row.body)
    if row.http_status != 200:
        return "http_status"
    if doc is None:
        return "not_json"
    p = doc.get("properties")
    if not isinstance(p, dict):
        return "no_properties"
    sid = p.get("stationIdentifier")
    if not isinstance(sid, str) or not sid:
        return "no_identifier"
    if len(sid) > 100:
        return "identifier_too_long"
    if isinstance(p.get("name"), str) and len(p["name"]) > 500:
        return "name_too_long"
    if isinstance(p.get("timeZone"), str) and len(p["timeZone"]) > 500:
        return "timezone_too_long"
    return None


def test_validate_station(spark, root):
    want = {r.fetch_id: station_reason(r) for r in R.distinct(f"{root}/station_payloads.parquet").itertuples()}
    got = {r.fetch_id: r.reason for r in landing.validate_station(spark, root).collect()}
    assert got == want
    assert all((r.reason is None) == r.accepted for r in landing.validate_station(spark, root).collect())


def test_parse_payload(spark, root):
    want = {}
    for source, table in [("station", "station_payloads"), ("observation", "observation_payloads")]:
        for r in R.distinct(f"{root}/{table}.parquet").itertuples():
            want[(source, r.fetch_id)] = R.as_object(r.body) is not None
    got = {(r.source, r.fetch_id): r.is_json for r in landing.parse_payload(spark, root).collect()}
    assert got == want


def test_explode_features_positions(spark, root):
    want = set()
    for row, i, f in R.features(f"{root}/observation_payloads.parquet"):
        if row.http_status != 200:
            continue
        p = f.get("properties") if isinstance(f, dict) else None
        ts = p.get("timestamp") if isinstance(p, dict) else None
        want.add((row.fetch_id, i, isinstance(p, dict) and len(p) > 0, ts if isinstance(ts, str) else None))
    got = {(r.fetch_id, r.position, r.has_properties, r.timestamp_text)
           for r in landing.explode_features(spark, root).collect()}
    assert got == want


def batch_reason(rows, end=None):
    """First failing reason of one (requested_id, run_at) batch.

    The window runs from the smallest requested start to ``end``, by default
    the largest requested end.
    """
    start = min(R.parse_instant(r.query_start) for r in rows)
    end = end or max(R.parse_instant(r.query_end) for r in rows)
    flags, seen, n = set(), {}, 0
    for r in rows:
        if r.http_status != 200:
            flags.add(0)
        doc = R.as_object(r.body)
        if doc is None:
            flags.add(1)
            continue
        feats = doc.get("features")
        for f in feats if isinstance(feats, list) else []:
            p = R.props_of(f)
            if p is None:
                flags.add(2)
                continue
            ts = R.parse_instant(p.get("timestamp"))
            if ts is None:
                flags.add(3)
                continue
            inside = start <= ts <= end
            for name, _ in R.MEASURES:
                raw, _, bad = R.measure(p, name)
                if bad:
                    flags.add(4)
                if raw is not None and abs(round(raw, 2)) > 999.99 and inside:
                    flags.add(5)
            if inside:
                n += 1
                seen[ts] = seen.get(ts, 0) + 1
    if any(c > 1 for c in seen.values()):
        flags.add(6)
    names = ["http_status", "not_json", "no_properties", "bad_timestamp", "bad_value", "overflow",
             "duplicate_instant"]
    reason = names[min(flags)] if flags else None
    return reason, (n if reason is None else 0)


def test_validate_observations(spark, root):
    groups = {}
    for r in R.distinct(f"{root}/observation_payloads.parquet").itertuples():
        groups.setdefault((r.requested_id, r.run_at.tz_convert("UTC").tz_localize(None)), []).append(r)
    want = {k: batch_reason(v) for k, v in groups.items()}
    got = {(r.requested_id, r.run_at): (r.reason, r.n_rows)
           for r in batches.validate_observations(spark, root).collect()}
    assert got == want


def test_observation_source_counts(spark, root):
    want = {}
    for r in R.distinct(f"{root}/observation_payloads.parquet").itertuples():
        doc = R.as_object(r.body)
        ok = r.http_status == 200 and doc is not None
        if not ok:
            want[r.fetch_id] = (False, None, None)
            continue
        feats = doc.get("features") if isinstance(doc.get("features"), list) else []
        lo, hi = R.parse_instant(r.query_start), R.parse_instant(r.query_end)
        inside = 0
        for f in feats:
            p = f.get("properties") if isinstance(f, dict) else None
            ts = R.parse_instant(p.get("timestamp")) if isinstance(p, dict) else None
            if ts is not None and lo <= ts <= hi:
                inside += 1
        want[r.fetch_id] = (True, len(feats), inside)
    got = {r.fetch_id: (r.body_ok, r.n_features, r.n_in_range)
           for r in landing.observation_source(spark, root).collect()}
    assert got == want


def test_quarantine_report(spark, root):
    from collections import Counter
    want = Counter()
    for r in R.distinct(f"{root}/station_payloads.parquet").itertuples():
        reason = station_reason(r)
        if reason:
            want[(r.run_at.tz_convert("UTC").tz_localize(None).to_pydatetime(), "station", reason)] += 1
    groups = {}
    for r in R.distinct(f"{root}/observation_payloads.parquet").itertuples():
        run = r.run_at.tz_convert("UTC").tz_localize(None).to_pydatetime()
        groups.setdefault((r.requested_id, run), []).append(r)
    for (_, run), rows in groups.items():
        reason, _ = batch_reason(rows, end=run)
        if reason:
            want[(run, "observations", reason)] += 1
    got = {(r.run_at, r.kind, r.reason): r.n_rejected for r in batches.quarantine_report(spark, root).collect()}
    assert got == dict(want)
