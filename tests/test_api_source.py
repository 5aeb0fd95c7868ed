"""The observation endpoint as a data source, fed by a made-up transport in place of the service."""

from __future__ import annotations

import datetime as dt
from urllib.parse import parse_qs, urlsplit

from skywarden.sources import api

DAY = {"stations": "ST001, B/2,,ST001", "start": "2024-03-01T00:00:00+00:00", "hours": "10", "base": "https://wx.test/"}


def service():
    """A transport factory whose service knows ST001 only and answers with the query it got."""
    def connect():
        def get(request, timeout):
            url = urlsplit(request["url"])
            query = parse_qs(url.query)
            return (200, f"{query['start'][0]} {query['end'][0]}") if "/ST001/" in url.path else (404, "unknown")
        return get
    return connect


def rows(df):
    return sorted((r.station_id, r.query_start, r.query_end, r.http_status, r.attempts, r.error, r.body) for r in df.collect())


def expected(hours):
    out = []
    for first, last in zip(hours, hours[1:]):
        start, end = (dt.datetime(2024, 3, 1) + dt.timedelta(hours=h) for h in (first, last))
        out.append(("ST001", start, end, 200, 1, None, f"{start.isoformat()}+00:00 {end.isoformat()}+00:00"))
        out.append(("B/2", start, end, 404, 3, "HTTP 404", "unknown"))
    return sorted(out)


def test_batch_read_asks_for_each_station_and_slice(spark):
    api.register(spark, service(), lambda seconds: None)
    df = spark.read.format("station_observations").options(**DAY, end="2024-03-02T01:00:00+01:00").load()
    assert rows(df) == expected([0, 10, 20, 24])
    assert df.rdd.getNumPartitions() == 6
    assert all("/stations/B%2F2/" in r.url for r in df.where("station_id = 'B/2'").collect())
    assert rows(spark.read.format("station_observations").options(**DAY, end=DAY["start"]).load()) == []


def test_stream_goes_on_where_it_stopped(spark, scratch):
    api.register(spark, service(), lambda seconds: None)
    for end, hours in (("2024-03-01T12:00:00+00:00", [0, 10, 12]), ("2024-03-01T15:00:00+00:00", [0, 10, 12, 15])):
        stream = spark.readStream.format("station_observations").options(**DAY, end=end).load()
        query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
                 .trigger(availableNow=True).start(f"{scratch}/landed"))
        query.awaitTermination()
        assert rows(spark.read.parquet(f"{scratch}/landed")) == expected(hours)
