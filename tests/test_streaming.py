"""Streaming loads: same result as the batch jobs however the landing is split, and restartable."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from skywarden.plans import ingest
from skywarden.sources import tables as src
from skywarden.streaming import loads


def split_landing(spark, data_dir, scratch, name, parts):
    """Copy a landed table into a folder of ``parts`` files, as landings arrive over time."""
    root = f"{data_dir}/odd"
    folder = f"{scratch}/landing"
    df = src.read_table(spark, root, name).orderBy("run_at", "fetch_id")
    df.repartitionByRange(parts, "run_at", "fetch_id").write.mode("overwrite").parquet(f"{folder}/{name}")
    for other in ["dim_station", "fact_observation", "station_payloads", "load_requests"]:
        if other != name:
            src.read_table(spark, root, other).write.mode("overwrite").parquet(f"{folder}/{other}")
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_station_stream_equals_batch_load_for_any_split(spark, data_dir, scratch):
    want = rows(ingest.load_stations(spark, f"{data_dir}/odd").drop("station_sk"))
    landing = split_landing(spark, data_dir, scratch, "station_payloads", 5)
    got = loads.stream_station_load(spark, landing, f"{scratch}/state", max_files=1)
    assert rows(got.drop("station_sk")) == want
    quarantined = spark.read.parquet(f"{scratch}/state/quarantine/stations").count()
    assert quarantined > 0


def test_station_stream_resumes_after_a_stop(spark, data_dir, scratch):
    landing = split_landing(spark, data_dir, scratch, "station_payloads", 4)
    state = f"{scratch}/state"
    first = loads.stream_station_load(spark, landing, state, max_files=2)
    before = rows(first)
    # Restarting with nothing new changes nothing and re-reads no file.
    again = loads.stream_station_load(spark, landing, state, max_files=2)
    assert rows(again) == before
    n_batches = len({r.batch_id for r in spark.read.parquet(f"{state}/accepted_stations").collect()})
    assert n_batches == 2


def test_hourly_counts_count_each_reading_once(spark, data_dir, scratch):
    landing = split_landing(spark, data_dir, scratch, "observation_payloads", 3)
    got = loads.stream_hourly_reading_counts(spark, landing, f"{scratch}/state", max_files=1)
    import landing_rules as R
    from collections import Counter
    seen = set()
    for row, _, f in R.features(f"{data_dir}/odd/observation_payloads.parquet"):
        p = R.props_of(f)
        ts = R.parse_instant(p.get("timestamp")) if p else None
        if row.http_status == 200 and ts is not None:
            seen.add((row.requested_id, ts))
    want = Counter((sid, ts.replace(minute=0, second=0, microsecond=0)) for sid, ts in seen)
    assert {(r.requested_id, r.hour_start): r.n_readings for r in got.collect()} == dict(want)


def land_in_turn(spark, data_dir, folder, parts, wanted):
    """Land the observation responses in files one after the other, which split every run."""
    landed = src.read_table(spark, f"{data_dir}/odd", "observation_payloads")
    place = Window.orderBy("run_at", "fetch_id")
    # A repeated landing may come with a later file than the first one.
    parted = landed.withColumn("_part", F.floor((F.row_number().over(place) - 1) * parts / landed.count()))
    for part in wanted:
        parted.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/observation_payloads")


def other_tables(spark, data_dir, folder):
    for name in ["dim_station", "fact_observation", "station_payloads", "load_requests"]:
        src.read_table(spark, f"{data_dir}/odd", name).write.parquet(f"{folder}/{name}")


def test_observation_stream_appends_what_the_batch_load_appends(spark, data_dir, scratch):
    """One file at a time, with a stop in the middle of a run and another between deciding and doing."""
    root, state = f"{scratch}/landing", f"{scratch}/state"
    want = rows(ingest.load_observations(spark, f"{data_dir}/odd"))
    other_tables(spark, data_dir, root)
    land_in_turn(spark, data_dir, root, 5, [0, 1])
    loads.stream_observation_load(spark, root, state, max_files=1, last_run_complete=False)
    land_in_turn(spark, data_dir, root, 5, [2, 3, 4])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loads.mg, "update_cursors", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            loads.stream_observation_load(spark, root, state, max_files=1)
    got = loads.stream_observation_load(spark, root, state, max_files=1)
    assert rows(got) == want
    stored = src.fact_observation(spark, state)
    assert stored.count() == stored.select("station_sk", "observation_timestamp").distinct().count()
    assert rows(got.join(stored, got.columns[:2], "left_anti")) == []
    assert rows(loads.stream_observation_load(spark, root, state)) == want
