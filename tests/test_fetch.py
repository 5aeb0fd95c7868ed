"""Bulk fetch retries, with an injected transport and sleep (no network)."""

from __future__ import annotations

import pandas as pd

from skywarden.sources import fetch


class Script:
    """Answers each request from a scripted list of responses; made up for the test."""

    def __init__(self, responses):
        self.responses = list(responses)
        self.calls = 0

    def __call__(self, request, timeout):
        self.calls += 1
        item = self.responses.pop(0)
        if isinstance(item, Exception):
            raise item
        return item


def run(responses):
    waits = []
    transport = Script(responses)
    result = fetch.fetch_one(transport, {"url": "u"}, sleep=waits.append)
    return result, waits, transport.calls


def test_success_needs_one_attempt():
    (status, body, attempts, error), waits, calls = run([(200, "{}")])
    assert (status, body, attempts, error, waits, calls) == (200, "{}", 1, None, [], 1)


def test_timeout_then_503_then_success_waits_one_then_two_seconds():
    (status, body, attempts, _), waits, calls = run([TimeoutError("slow"), (503, "busy"), (200, "ok")])
    assert (status, body, attempts, waits, calls) == (200, "ok", 3, [1.0, 2.0], 3)


def test_client_errors_are_retried_and_reported():
    (status, _, attempts, error), waits, calls = run([(404, "nf")] * 3)
    assert (status, attempts, error, waits, calls) == (404, 3, "HTTP 404", [1.0, 2.0], 3)


def test_bulk_fetch_returns_rows_for_every_request(spark):
    reqs = spark.createDataFrame([(i, f"https://api.test/stations/S{i}") for i in range(20)],
                                 "request_id long, url string")

    def factory():
        def get(request, timeout):
            return (200, request["url"]) if request["request_id"] % 2 else (503, "busy")
        return get

    out = fetch.bulk_fetch(reqs, 4, transport_factory=factory, sleep=lambda s: None).collect()
    assert len(out) == 20
    for r in out:
        assert (r.http_status, r.attempts) == ((200, 1) if r.request_id % 2 else (503, 3))


def test_answers_are_passed_on_before_many_are_held():
    body = "x" * 3_000_000
    asked = pd.DataFrame({"request_id": range(10), "url": "u"})
    frames = list(fetch._fetch_batches(iter([asked]), lambda: lambda request, timeout: (200, body), None, 3, 1.0, 2.0, 30.0))
    assert [len(f) for f in frames] == [3, 3, 3, 1]
    assert [i for f in frames for i in f.request_id] == list(range(10))
