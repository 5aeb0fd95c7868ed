"""Batches of several response bodies: agreeing, disputed and repeating ones. All bodies are made up."""

from __future__ import annotations

import json

import pytest

import tables
from skywarden.operators import payloads as pl
from skywarden.plans import ingest
from skywarden.session import materialize
from skywarden.sources import tables as src

FIRST = [("2024-01-23T10:00:00Z", 1.004), ("2024-01-23T11:00:00Z", None)]


def body(readings):
    return json.dumps({"features": [{"properties": {"timestamp": at, "temperature": {"value": value}}} for at, value in readings]})


@pytest.mark.parametrize("second, reason, n_rows", [
    (FIRST, None, 2),
    ([("2024-01-23T05:00:00-05:00", 1.0), ("2024-01-23T12:00:00Z", 3)], None, 3),  # the same instant and rounded value
    ([("2024-01-23T11:00:00Z", 5)], "disputed_instant", 0),
    ([("2024-01-23T12:00:00Z", 1), ("2024-01-23T12:00:00Z", 1)], "duplicate_instant", 0),
    ([("2024-01-01T12:00:00Z", 1), ("2024-01-01T12:00:00Z", 2)], None, 2),  # before the window
])
def test_bodies_of_one_batch(spark, scratch, second, reason, n_rows):
    run = tables.ts("2024-01-24 12:00:00")
    station = json.dumps({"properties": {"stationIdentifier": "ST001"}})
    tables.write(spark, scratch, "dim_station", [])
    tables.write(spark, scratch, "fact_observation", [])
    tables.write(spark, scratch, "station_payloads", [(i, i, run, "ST001", "u", 200, 1, run, station) for i in (1, 2)])
    tables.write(spark, scratch, "observation_payloads", [
        (10 + i, i, run, "ST001", "", "", "u", 200, 1, run, body(r)) for i, r in ((1, FIRST), (2, second))])
    decisions, appended, _ = ingest.observation_load(*ingest._observation_inputs(spark, scratch))
    assert [r.reason for r in decisions.collect()] == [reason]
    assert appended.count() == n_rows


def test_repeated_landings_keep_one_set_of_features(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(pl, "materialize", lambda spark, df, name: plans.append(tables.plan(df)) or materialize(spark, df, name))
    run = tables.ts("2024-01-24 12:00:00")
    landing = (11, 1, run, "ST001", "", "", "u", 200, 1, run, body(FIRST))
    tables.write(spark, scratch, "observation_payloads", [landing, landing, (12, 2, *landing[2:10], "{}")])
    landings, features = pl.decoded_observations(spark, src.observation_payloads(spark, scratch))
    assert sorted(r.fetch_id for r in landings.collect()) == [11, 12]
    kept = features.join(landings, "landing").orderBy("observation_timestamp").collect()
    assert [(r.fetch_id, r.temperature_cents) for r in kept] == [(11, 100.0), (11, None)]
    assert "Aggregate" not in plans[0]  # decoded rows are stored where they are, not moved to find copies
