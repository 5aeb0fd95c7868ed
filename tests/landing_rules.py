"""Plain-Python statements of the landing rules, used to check the Spark jobs.

They read the landed tables with pandas and decode each body with ``json``,
one landing at a time; small inputs only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
MEASURES = [("temperature", "temperature"), ("windSpeed", "wind_speed"),
            ("relativeHumidity", "humidity")]


def distinct(path: str) -> pd.DataFrame:
    return pd.read_parquet(path).drop_duplicates("fetch_id")


def as_object(body: str):
    """The decoded body when it is one JSON object, else None."""
    try:
        v = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def measure(props: dict, name: str):
    """(raw, missing, bad) for one measurement object."""
    obj = props.get(name)
    value = obj.get("value") if isinstance(obj, dict) else None
    if value is None:
        return None, True, False
    if is_number(value) and not (isinstance(value, float) and math.isnan(value)):
        return float(value), False, False
    return None, False, True


def features(path: str):
    """Yield (landing row, position, feature) for distinct JSON-object landings."""
    for row in distinct(path).itertuples(index=False):
        doc = as_object(row.body)
        if doc is None:
            continue
        feats = doc.get("features")
        if not isinstance(feats, list):
            continue
        for i, f in enumerate(feats):
            yield row, i, f


def props_of(f):
    p = f.get("properties") if isinstance(f, dict) else None
    return p if isinstance(p, dict) and p else None


# --- run-by-run simulation of the loads ----------------------------------------

def _station_values(doc):
    p = doc["properties"]
    name = p.get("name") if isinstance(p.get("name"), str) else None
    tz = p.get("timeZone") if isinstance(p.get("timeZone"), str) else None
    g = doc.get("geometry")
    coords = g.get("coordinates") if isinstance(g, dict) else None
    lon = lat = None
    if isinstance(coords, list) and len(coords) >= 2:
        import decimal as d
        q = d.Decimal("0.00000001")
        lon = d.Decimal(repr(float(coords[0]))).quantize(q, rounding=d.ROUND_HALF_UP)
        lat = d.Decimal(repr(float(coords[1]))).quantize(q, rounding=d.ROUND_HALF_UP)
    return (name, tz, lat, lon)


def accepted_station_docs(path: str):
    """(fetch_id, request_id, run_at, identifier, values) of accepted station documents."""
    out = []
    for row in distinct(path).itertuples(index=False):
        doc = as_object(row.body)
        if row.http_status != 200 or doc is None or not isinstance(doc.get("properties"), dict):
            continue
        p = doc["properties"]
        sid = p.get("stationIdentifier")
        if not isinstance(sid, str) or not sid or len(sid) > 100:
            continue
        if any(isinstance(p.get(k), str) and len(p[k]) > 500 for k in ("name", "timeZone")):
            continue
        out.append((row.fetch_id, row.request_id, row.run_at, sid, _station_values(doc)))
    return out


def load_stations(root: str) -> dict:
    """station_id -> [sk, name, tz, lat, lon, cursor] after every landed run."""
    dim = pd.read_parquet(f"{root}/dim_station.parquet")
    table = {r.station_id: [r.station_sk, r.station_name, r.station_timezone, r.latitude,
                            r.longitude, r.last_observation_at] for r in dim.itertuples(index=False)}
    per_run = {}
    for _, _, run_at, sid, values in accepted_station_docs(f"{root}/station_payloads.parquet"):
        per_run.setdefault((sid, run_at), set()).add(values)
    latest = {}
    for (sid, run_at), values in sorted(per_run.items(), key=lambda kv: kv[0][1]):
        if len(values) == 1:
            latest[sid] = next(iter(values))
    base = int(dim.station_sk.max()) if len(dim) else 0
    for i, sid in enumerate(sorted(s for s in latest if s not in table), start=1):
        table[sid] = [base + i, None, None, None, None, None]
    for sid, (name, tz, lat, lon) in latest.items():
        table[sid][1:5] = [name, tz, lat, lon]
    return table


def observation_batches(root: str) -> list:
    """(run_at, sk, accepted, appended fact rows) of every batch, runs in order."""
    import decimal as d
    stations = load_stations(root)
    sk_of = {sid: v[0] for sid, v in stations.items()}
    by_request = {}
    for _, request_id, _, sid, _ in accepted_station_docs(f"{root}/station_payloads.parquet"):
        by_request.setdefault(request_id, set()).add(sid)
    fact = pd.read_parquet(f"{root}/fact_observation.parquet")
    latest = fact.groupby("station_sk").observation_timestamp.max().to_dict()
    cursor = {}
    for sid, v in stations.items():
        c = v[5]
        stored = latest.get(v[0])
        vals = [x for x in (c, stored) if x is not None and not pd.isna(x)]
        cursor[v[0]] = max(vals).tz_convert("UTC").tz_localize(None) if vals else None
    batches = {}
    for row in distinct(f"{root}/observation_payloads.parquet").itertuples(index=False):
        ids = by_request.get(row.request_id)
        if not ids:
            continue
        sk = sk_of[min(ids)]
        run_at = row.run_at.tz_convert("UTC").tz_localize(None)
        batches.setdefault((sk, run_at), []).append(row)
    out = []
    week = dt.timedelta(days=7)
    for (sk, run_at), rows in sorted(batches.items(), key=lambda kv: kv[0][1]):
        c = cursor.get(sk)
        start = c + dt.timedelta(seconds=1) if c is not None else run_at - week
        ok = True
        got = set()
        reasons = []
        for row in rows:
            own = []
            doc = as_object(row.body)
            if row.http_status != 200:
                reasons.append(0)
            if doc is None:
                reasons.append(1)
                continue
            feats = doc.get("features")
            for f in feats if isinstance(feats, list) else []:
                p = props_of(f)
                if p is None:
                    reasons.append(2)
                    continue
                ts = parse_instant(p.get("timestamp"))
                if ts is None:
                    reasons.append(3)
                    continue
                vals = []
                for name, _ in MEASURES:
                    raw, missing, bad = measure(p, name)
                    if bad:
                        reasons.append(4)
                    if raw is None:
                        vals.append(None)
                        continue
                    r = round(raw, 2)
                    if abs(r) > 999.99:
                        if start <= ts <= run_at:
                            reasons.append(5)
                        vals.append(None)
                    else:
                        vals.append(d.Decimal(repr(r)).quantize(d.Decimal("0.01")))
                if start <= ts <= run_at:
                    own.append((sk, ts, *vals))
            if len({g[1] for g in own}) != len(own):
                reasons.append(6)
            got.update(own)
        if len({g[1] for g in got}) != len(got):
            reasons.append(7)
        ok = not reasons
        if ok and got:
            cursor[sk] = max(g[1] for g in got)
        out.append((run_at, sk, ok, got if ok else set()))
    return out


def load_observations(root: str) -> set:
    """Fact rows (sk, instant, t, w, h) appended by running every landed run in order."""
    return {row for *_, rows in observation_batches(root) for row in rows}


def ledger(root: str) -> dict:
    """run_at -> stations added and changed, batches loaded and rejected, readings appended."""
    tables = [distinct(f"{root}/{name}_payloads.parquet") for name in ("station", "observation")]
    runs = sorted({t.tz_convert("UTC").tz_localize(None) for table in tables for t in table.run_at})
    dim = pd.read_parquet(f"{root}/dim_station.parquet").astype(object)
    dim = dim.where(dim.notna(), None)
    known = {r.station_id: (r.station_name, r.station_timezone, r.latitude, r.longitude) for r in dim.itertuples(index=False)}
    said = {}
    for _, _, run_at, sid, values in accepted_station_docs(f"{root}/station_payloads.parquet"):
        said.setdefault((run_at.tz_convert("UTC").tz_localize(None), sid), set()).add(values)
    out = {run: [0] * 5 for run in runs}
    for (run, sid), values in sorted(said.items(), key=lambda item: item[0]):
        if len(values) == 1:
            value, = values
            out[run][0] += sid not in known
            out[run][1] += sid in known and known[sid] != value
            known[sid] = value
    for run, _, ok, rows in observation_batches(root):
        out[run][2] += bool(rows)
        out[run][3] += not ok
        out[run][4] += len(rows)
    return {run: tuple(counts) for run, counts in out.items()}
