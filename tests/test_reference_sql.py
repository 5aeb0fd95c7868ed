"""Jobs compared with the DuckDB statements that state their results."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from skywarden.plans import batches, climate, history, ingest, insights, landing, monitoring, pipeline, reference_sql

TABLES = ["dim_station", "fact_observation", "load_requests", "station_payloads", "observation_payloads"]
MODULES = [insights, history, ingest, landing, batches, pipeline, monitoring, climate]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def duck(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(reference_sql.available()))
def test_job_matches_reference_sql(spark, duck, name):
    root, con = duck
    got = sorted((tuple(norm(x) for x in r) for r in job(name)(spark, root).collect()), key=key)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(reference_sql.statement(name)).fetchall()),
                  key=key)
    assert got == want
