"""Bulk HTTP fetch of API endpoints with retries, as a Spark job.

A table of requests (``request_id``, ``url`` and any other columns, which are
passed through) is spread over ``partitions`` tasks; each task opens one
transport and fetches its rows in turn, so the partition count caps the
number of concurrent connections. Each request gets up to three attempts,
waiting 1 s and then 2 s between them; any failure is retried, HTTP errors
(4xx and 5xx) and transport errors alike. Failures come back as rows
(status, body, attempts, error) instead of failing the task, so a task retry
by Spark does not multiply HTTP retries for rows that were already answered.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

RESULT_FIELDS = "http_status int, body string, attempts int, error string"
HELD_CHARS = 8_000_000  # a task passes its answers on once their bodies are this long together


def http_transport() -> Callable[[dict, float], tuple[int, str]]:
    """A transport over ``urllib``: GET ``request['url']``, return (status, text)."""
    def get(request: dict, timeout: float) -> tuple[int, str]:
        req = urllib.request.Request(request["url"], headers={"Accept": "application/geo+json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return get


def fetch_one(transport, request: dict, sleep=time.sleep, max_attempts: int = 3,
              delay: float = 1.0, backoff: float = 2.0, timeout: float = 30.0):
    """(status, body, attempts, error) after up to ``max_attempts`` tries.

    Waits ``delay``, then ``delay * backoff``, ... between attempts.
    """
    status, body, error = None, None, None
    wait = delay
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(request, timeout)
            if status < 400:
                return status, body, attempt, None
            error = f"HTTP {status}"
        except Exception as exc:  # any transport failure is retried, then reported as a row
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt < max_attempts:
            sleep(wait)
            wait *= backoff
    return status, body, max_attempts, error


def _fetch_batches(batches: Iterator[pd.DataFrame], transport_factory, sleep, max_attempts,
                   delay, backoff, timeout) -> Iterator[pd.DataFrame]:
    transport = transport_factory()
    for pdf in batches:
        results, held = [], 0
        for n, row in enumerate(pdf.to_dict("records"), 1):
            results.append(fetch_one(transport, row, sleep, max_attempts, delay, backoff, timeout))
            held += len(results[-1][1] or "")
            if held >= HELD_CHARS or n == len(pdf):
                yield _answered(pdf.iloc[n - len(results):n], results)
                results, held = [], 0


def _answered(asked: pd.DataFrame, results: list[tuple]) -> pd.DataFrame:
    out = asked.copy()
    out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
    out["body"] = [r[1] for r in results]
    out["attempts"] = pd.array([r[2] for r in results], dtype="Int32")
    out["error"] = [r[3] for r in results]
    return out


def bulk_fetch(requests: DataFrame, partitions: int, transport_factory=http_transport,
               sleep=time.sleep, max_attempts: int = 3, delay: float = 1.0,
               backoff: float = 2.0, timeout: float = 30.0) -> DataFrame:
    """Fetch every request row; returns the input columns plus status, body, attempts, error.

    ``transport_factory()`` is called once per task and returns a function
    ``(request_row: dict, timeout) -> (status, body)``.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields)
    spread = requests.repartition(partitions)

    def run(batches):
        return _fetch_batches(batches, transport_factory, sleep, max_attempts, delay, backoff,
                              timeout)
    return spread.mapInPandas(run, f"{schema}, {RESULT_FIELDS}")


def station_requests(requests: DataFrame, base: str) -> DataFrame:
    """Station-endpoint request rows (``request_id``, ``requested_id``, ``url``) for typed ids."""
    from ..functions.text import join_url, strip_space
    sid = strip_space("station_id")
    return (requests.select("request_id", sid.alias("requested_id"))
            .where(F.col("requested_id") != "")
            .select("request_id", "requested_id",
                    join_url(base, F.concat(F.lit("stations/"), F.col("requested_id"))).alias("url")))
