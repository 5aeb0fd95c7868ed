"""The observation endpoint as a Spark data source, for batch and streaming reads.

``register(spark)`` makes the format known; then::

    spark.read.format("station_observations").options(
        stations="QHMX01,KXYZ", start="2024-03-01T00:00:00+00:00", end="2024-03-02T00:00:00+00:00").load()

Options:

* ``stations`` - ids, separated by commas;
* ``start``    - first instant asked for (ISO-8601 with offset);
* ``end``      - last one. A stream without it follows the clock;
* ``hours``    - length of the time slices that are asked for, 24 if not given;
* ``base``     - address of the service.

Each station and slice is one request and one partition, so Spark asks for them
in parallel and repeats only what was lost. Requests are retried as everywhere
(see ``fetch``), and those that fail come as rows. A reading on the border of
two slices comes with both. A stream's offset is the instant up to which it has
asked, so a restart goes on from there.

This suits the stations someone watches. ``fetch.bulk_fetch`` answers a table of
requests of any size.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, quote_plus

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from .. import defaults
from .fetch import fetch_one, http_transport

SCHEMA = ("station_id string, query_start timestamp, query_end timestamp, url string, "
          "http_status int, attempts int, error string, body string")


@dataclass
class Slice(InputPartition):
    """One request: a station's readings between two instants."""

    station_id: str
    start: dt.datetime
    end: dt.datetime


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        raise ValueError(f"{text!r} has no offset from UTC")
    return value.astimezone(dt.timezone.utc)


class _Requests:
    """What the options ask for, cut into slices, and how a slice is read."""

    def __init__(self, options, transport_factory, sleep):
        self.stations = list(dict.fromkeys(filter(None, (name.strip() for name in options["stations"].split(",")))))
        self.start = _instant(options["start"])
        self.end = _instant(options["end"]) if "end" in options else None
        self.length = dt.timedelta(hours=float(options.get("hours", 24)))
        if self.length <= dt.timedelta(0):
            raise ValueError("hours must be above 0")
        self.base = options.get("base", defaults.API_BASE).rstrip("/")
        self.transport_factory, self.sleep = transport_factory, sleep

    def slices(self, start: dt.datetime, end: dt.datetime) -> list[Slice]:
        out = []
        while start < end:
            upto = min(start + self.length, end)
            out += [Slice(name, start, upto) for name in self.stations]
            start = upto
        return out

    def answer(self, part: Slice) -> Iterator[tuple]:
        bounds = f"start={quote_plus(part.start.isoformat())}&end={quote_plus(part.end.isoformat())}"
        url = f"{self.base}/stations/{quote(part.station_id, safe='')}/observations?{bounds}"
        status, body, attempts, error = fetch_one(self.transport_factory(), {"url": url}, self.sleep)
        yield part.station_id, part.start, part.end, url, status, attempts, error, body


class _Batch(DataSourceReader):
    def __init__(self, requests: _Requests):
        self.requests = requests

    def partitions(self) -> list[Slice]:
        return self.requests.slices(self.requests.start, self.requests.end or dt.datetime.now(dt.timezone.utc))

    def read(self, partition: Slice | None) -> Iterator[tuple]:
        return self.requests.answer(partition) if partition else iter(())


class _Stream(DataSourceStreamReader):
    def __init__(self, requests: _Requests):
        self.requests = requests

    def initialOffset(self) -> dict:
        return {"asked_to": self.requests.start.isoformat()}

    def latestOffset(self) -> dict:
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        end = min(now, self.requests.end or now)
        return {"asked_to": max(end, self.requests.start).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        return self.requests.slices(_instant(start["asked_to"]), _instant(end["asked_to"]))

    def read(self, partition: Slice) -> Iterator[tuple]:
        return self.requests.answer(partition)


def register(spark: SparkSession, transport_factory: Callable = http_transport, sleep: Callable = time.sleep,
             name: str = "station_observations") -> None:
    """Make the format ``name`` known to ``spark``; ``transport_factory`` is as in ``fetch.bulk_fetch``."""

    class StationObservations(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _Batch(_Requests(self.options, transport_factory, sleep))

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _Stream(_Requests(self.options, transport_factory, sleep))

    spark.dataSource.register(StationObservations)
