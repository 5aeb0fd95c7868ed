"""The interval join against a comparison of every instant with every interval."""

from __future__ import annotations

import datetime as dt
import random

from skywarden.functions import timefns as tf
from skywarden.operators.intervals import join_intervals

START = dt.datetime(1969, 12, 30)


def test_equals_comparing_all_with_all(spark):
    rng = random.Random(5)
    hour = lambda: START + dt.timedelta(hours=rng.randrange(24 * 9))
    points = [(i, rng.choice("aab"), hour()) for i in range(300)] + [(300, "a", None), (301, None, START)]
    spans = [(i, rng.choice("ab"), *sorted([hour(), hour()])) for i in range(40)]
    # Bounds on one instant, on a bin's edge, a repeated interval, a reversed one, and missing bounds.
    spans += [(40, "a", points[0][2], points[0][2]), (41, "a", START, START + dt.timedelta(days=9)), (41, "a", START, START + dt.timedelta(days=9)),
              (42, "a", START + dt.timedelta(days=3), START), (43, "a", None, START), (44, "b", START, None)]
    left = spark.createDataFrame(points, "p int, k string, at timestamp_ntz").selectExpr("p", "k", "cast(at as timestamp) at")
    right = spark.createDataFrame(spans, "s int, k string, lo timestamp_ntz, hi timestamp_ntz").selectExpr(
        "s", "k", "cast(lo as timestamp) lo", "cast(hi as timestamp) hi")

    def holds(at, lo, hi):
        return None not in (at, lo, hi) and lo <= at <= hi

    keyed = join_intervals(left, right, "at", "lo", "hi", tf.MICROS_PER_DAY, ["k"])
    assert sorted((r.p, r.s) for r in keyed.collect()) == sorted(
        (p, s) for p, a, at in points for s, b, lo, hi in spans if a == b and a and holds(at, lo, hi))
    plain = join_intervals(left.drop("k"), right.drop("k"), "at", "lo", "hi", tf.MICROS_PER_HOUR * 7)
    assert sorted((r.p, r.s) for r in plain.collect()) == sorted(
        (p, s) for p, _, at in points for s, _, lo, hi in spans if holds(at, lo, hi))
    assert "NestedLoop" not in plain._jdf.queryExecution().toString()
