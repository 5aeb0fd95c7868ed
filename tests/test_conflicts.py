"""Landed readings against stored ones, and request-to-station resolution, on built rows."""

from __future__ import annotations

import json
from decimal import Decimal

import tables
from skywarden.plans import batches


def body(readings):
    return json.dumps({"features": [
        {"properties": {"timestamp": ts, "temperature": {"value": t}, "windSpeed": {"value": None},
                        "relativeHumidity": {}}} for ts, t in readings]})


def station(ident):
    return json.dumps({"properties": {"stationIdentifier": ident, "name": "Alpha"}})


def test_conflicts_compare_rounded_values_null_safely(spark, tmp_path):
    root = str(tmp_path)
    run = tables.ts("2024-01-24 12:00:00")
    tables.write(spark, root, "dim_station", [(1, "ST001", "Alpha", None, None, None, None)])
    tables.write(spark, root, "fact_observation", [
        (1, tables.ts("2024-01-23 10:00:00"), Decimal("1.00"), None, None)])
    # Two landings of the same station; made up for the test.
    tables.write(spark, root, "observation_payloads", [
        (10, 1, run, "ST001", "", "", "u", 200, 1, run,
         body([("2024-01-23T05:00:00-05:00", 1.004), ("2024-01-23T11:00:00Z", 3.0)])),
        (11, 2, run, "ST001", "", "", "u", 200, 1, run, body([("2024-01-23T10:00:00Z", 2.0)])),
        (12, 3, run, "st001", "", "", "u", 200, 1, run, body([("2024-01-23T10:00:00Z", 1.0)])),
    ])
    got = {(r.fetch_id, r.position): r.same_values for r in batches.landed_reading_conflicts(spark, root).collect()}
    assert got == {(10, 0): True, (11, 0): False}


def test_features_resolve_through_the_returned_identifier(spark, tmp_path):
    root = str(tmp_path)
    run = tables.ts("2024-01-24 12:00:00")
    tables.write(spark, root, "dim_station", [(7, "ST001", "Alpha", None, None, None, None)])
    # A lower-case request whose station document names the upper-case station; made up for the test.
    tables.write(spark, root, "station_payloads", [
        (1, 100, run, "st001", "u", 200, 1, run, station("ST001")),
        (2, 101, run, "ZZ9", "u", 404, 3, run, '{"title": "Not Found"}'),
    ])
    tables.write(spark, root, "observation_payloads", [
        (10, 100, run, "st001", "", "", "u", 200, 1, run, body([("2024-01-23T10:00:00Z", 1.0)])),
        (11, 101, run, "ZZ9", "", "", "u", 200, 1, run, body([("2024-01-23T10:00:00Z", 1.0)])),
    ])
    got = {(r.fetch_id, r.position): r.station_sk for r in batches.attach_station_key(spark, root).collect()}
    assert got == {(10, 0): 7, (11, 0): None}
