"""Storage rewrites, name-change audit and measurement reading."""

from __future__ import annotations

import decimal

import landing_rules as R
from skywarden.plans import history, ingest, landing, pipeline
from skywarden.sources import tables as src


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rebuilt_fact_table_keeps_every_row(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = history.rebuild_fact_by_date(spark, root, target=f"{scratch}/fact")
    assert rows(out.drop("obs_date")) == rows(src.fact_observation(spark, root))
    assert "obs_date" in spark.read.parquet(f"{scratch}/fact").columns


def test_created_store_reads_like_the_source(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    report = pipeline.create_tables(spark, root, target=f"{scratch}/store")
    assert rows(report) == rows(history.table_scan(spark, root))
    assert rows(src.fact_observation(spark, f"{scratch}/store")) == rows(src.fact_observation(spark, root))


def test_name_changes_replay_the_accepted_runs(spark, data_dir):
    root = f"{data_dir}/odd"
    import pandas as pd
    dim = pd.read_parquet(f"{root}/dim_station.parquet")
    current = {r.station_id: [r.station_name, r.station_timezone] for r in dim.itertuples()}
    per_run = {}
    for _, _, run_at, sid, values in R.accepted_station_docs(f"{root}/station_payloads.parquet"):
        per_run.setdefault((sid, run_at), set()).add(values[:2])
    want = set()
    for (sid, run_at), values in sorted(per_run.items(), key=lambda kv: kv[0][1]):
        if len(values) != 1:
            continue
        new = list(next(iter(values)))
        old = current.get(sid, [None, None])
        for col, o, n in zip(["station_name", "station_timezone"], old, new):
            if o != n:
                want.add((sid, run_at.tz_convert("UTC").tz_localize(None).to_pydatetime(), col, o, n))
        current[sid] = new
    got = {tuple(r) for r in ingest.station_name_changes(spark, root).collect()}
    assert got == want


def test_extract_measure_kinds(spark, data_dir):
    root = f"{data_dir}/odd"
    want = {}
    for row, i, f in R.features(f"{root}/observation_payloads.parquet"):
        p = R.props_of(f)
        if row.http_status != 200 or p is None:
            continue
        for name, _ in R.MEASURES:
            raw, missing, bad = R.measure(p, name)
            kind = "missing" if missing else "bad" if bad else "number"
            value = None
            if raw is not None and abs(round(raw, 2)) <= 999.99:
                value = decimal.Decimal(repr(round(raw, 2))).quantize(decimal.Decimal("0.01"))
            want[(row.fetch_id, i, name)] = (kind, value)
    got = {(r.fetch_id, r.position, r.measure): (r.kind, r.value)
           for r in landing.extract_measure(spark, root).collect()}
    assert got == want


def test_time_bounds_prune_date_partitions_of_a_store(spark, data_dir, scratch):
    from skywarden.plans import insights
    root, store = f"{data_dir}/sf0.001", f"{scratch}/store"
    pipeline.create_store(spark, root, store)
    for name in ["load_requests", "station_payloads", "observation_payloads"]:
        src.read_table(spark, root, name).write.parquet(f"{store}/{name}")
    df = insights.avg_temperature_last_week(spark, store)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_date" in plan and "obs_date#" in plan
    assert rows(df) == rows(insights.avg_temperature_last_week(spark, root))
